SELECT * FROM ($stored) WHERE ts IS NOT NULL AND isfinite(c)
