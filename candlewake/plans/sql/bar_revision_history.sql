WITH sendings AS (SELECT * FROM ($candles) QUALIFY pos = max(pos) OVER (PARTITION BY payload_id, ts)),
openings AS (
    SELECT * FROM sendings
    QUALIFY [o, h, l, c, v] IS DISTINCT FROM lag([o, h, l, c, v]) OVER (PARTITION BY symbol, ts ORDER BY payload_id)
)
SELECT symbol, ts, (row_number() OVER w)::INT AS version, o, h, l, c, v,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY symbol, ts ORDER BY payload_id)
