WITH ruled AS (SELECT *, 20 AS short_win, 50 AS long_win, true AS is_partial FROM series)
$rule_signals
