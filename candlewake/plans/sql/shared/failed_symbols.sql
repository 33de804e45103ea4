SELECT symbol, 'payload ' || min(payload_id) || ': ' || arg_min(reason, payload_id) AS error
FROM ($checked_payloads)
WHERE reason IS NOT NULL
GROUP BY symbol
