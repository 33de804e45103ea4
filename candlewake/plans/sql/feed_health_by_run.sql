SELECT batch_id, asset_class, count(*) AS payloads, count(reason) AS bad_payloads,
    count(*) FILTER (reason IS NULL AND candles IS NULL) AS empty_payloads,
    coalesce(sum(candles), 0)::BIGINT AS bar_count, count(DISTINCT symbol) FILTER (reason IS NOT NULL) AS failed_symbols
FROM ($checked_payloads)
JOIN ($feed_names) USING (symbol)
LEFT JOIN (SELECT payload_id, count(*) AS candles FROM ($candles) GROUP BY payload_id) USING (payload_id)
GROUP BY batch_id, asset_class
