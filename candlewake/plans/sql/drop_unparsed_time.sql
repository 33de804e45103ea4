SELECT seq, date_text, $plain_time AS ts FROM (SELECT *, date_text AS cell FROM history_rows) WHERE ts IS NOT NULL
