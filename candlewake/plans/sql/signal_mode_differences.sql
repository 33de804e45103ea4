WITH series AS ($timed_series)
SELECT seq, s.symbol, s.ts, s.direction AS strict_direction, p.direction AS partial_direction,
    if(s.n <= 50, 'warm_up', 'missing_close') AS cause
FROM ($signals) s JOIN ($partial_signals) p USING (seq)
WHERE s.direction <> p.direction
