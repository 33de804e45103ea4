SELECT seq, date_text, $wall_clock AS ts FROM (SELECT *, date_text AS cell FROM history_rows)
