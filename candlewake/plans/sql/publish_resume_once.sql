WITH runs AS (SELECT unnest(['2025-05-30', '2025-05-31', '2025-06-01'])::TIMESTAMP AS ingested_at)
SELECT * FROM ($nightly_records)
QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY symbol, ts)
