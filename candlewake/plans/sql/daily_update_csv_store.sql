WITH store AS (SELECT *, row_no AS seq FROM ($csv_by_header) WHERE ts IS NOT NULL),
unreadable AS (SELECT symbol FROM ($csv_headers) WHERE NOT list_contains(header, 'time')),
incoming AS (
    SELECT * REPLACE (date_trunc('second', a.ts) AS ts) FROM ($accepted_candles) a ANTI JOIN unreadable USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('second', a.ts) ORDER BY payload_id DESC, pos DESC) = 1
)
SELECT * FROM ($merged_store) SEMI JOIN incoming USING (symbol)
