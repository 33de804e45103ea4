SELECT payload_id, symbol, json_array_length(arrays[1])::INT AS candles
FROM ($checked_payloads)
WHERE reason IS NULL AND offers_bars
