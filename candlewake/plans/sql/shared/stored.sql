-- The stored bars, with null for NaN.
SELECT seq, symbol, ts, if(isnan(COLUMNS('^[ohlcv]$')), NULL, COLUMNS('^[ohlcv]$')) AS "\0" FROM bars
