WITH series AS ($timed_series)
SELECT seq, symbol, ts, direction FROM ($signals)
