WITH jumps AS (
    SELECT *, c / prev_close AS ratio FROM ($daily_series) WHERE c / prev_close >= 1.8 OR c / prev_close <= 0.55
)
SELECT symbol, bar_date, prev_close, c, ratio,
    if(
        EXISTS (FROM jumps b WHERE b.symbol = a.symbol AND abs(b.n - a.n) = 1 AND (b.ratio > 1) <> (a.ratio > 1)),
        'spike', 'level_shift'
    ) AS kind
FROM jumps a
