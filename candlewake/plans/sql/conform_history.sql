SELECT * EXCLUDE (is_latest) FROM ($downloaded_bars)
