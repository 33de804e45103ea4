SELECT symbol, asset_class FROM ($feed_names) SEMI JOIN bars USING (symbol)
