SELECT symbol, feed_symbol, asset_class, 'D' AS resolution, last_ts, from_epoch, to_epoch
FROM ($fetch_ranges) JOIN ($feed_names) USING (symbol)
