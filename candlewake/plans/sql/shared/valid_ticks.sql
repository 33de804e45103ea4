SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL AND isfinite(price) AND price > 0
