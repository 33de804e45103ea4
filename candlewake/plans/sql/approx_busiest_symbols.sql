SELECT ts::DATE AS bar_date, feed_symbol, count(*) AS trades,
    (sum(count(*)) OVER (PARTITION BY ts::DATE))::BIGINT AS day_trades
FROM ($valid_ticks)
GROUP BY ts::DATE, feed_symbol
QUALIFY trades * 200 >= day_trades
