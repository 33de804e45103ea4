SELECT symbol, if(symbol IN (SELECT symbol FROM bars WHERE ts IS NOT NULL), 'ok', 'no_data') AS status FROM ($tracked)
