SELECT seq, date_text, $utc_time AS ts FROM (SELECT *, date_text AS cell FROM history_rows)
