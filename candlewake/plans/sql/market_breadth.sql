WITH series AS ($daily_series)
SELECT bar_date, asset_class, count(*) AS symbols, count(*) FILTER (side > 0) AS above,
    count(*) FILTER (buy_signal) AS buys, count(*) FILTER (sell_signal) AS sells, above / symbols AS above_share
FROM ($signals) JOIN ($feed_names) USING (symbol)
WHERE side IS NOT NULL
GROUP BY bar_date, asset_class
