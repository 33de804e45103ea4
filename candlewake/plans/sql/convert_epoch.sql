SELECT tick_id, ts, epoch(date_trunc('second', ts))::BIGINT AS epoch, date_trunc('second', ts) AS whole_second
FROM ticks
