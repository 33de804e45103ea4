SELECT * FROM ($candles)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY payload_id DESC, pos DESC) = 1
