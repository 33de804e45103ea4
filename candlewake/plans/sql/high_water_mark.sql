SELECT symbol, max(ts) AS last_ts, epoch(date_trunc('second', max(ts)))::BIGINT AS last_epoch FROM bars GROUP BY symbol
