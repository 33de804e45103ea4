"""Schema definitions. All timestamps are `timestamp_ntz` values in UTC."""

OHLCV = ("o", "h", "l", "c", "v")
BAR_COLUMNS = ("symbol", "ts", *OHLCV)
SIGNAL_COLUMNS = ("sma_s", "sma_l", "buy_signal", "sell_signal", "direction")

OHLCV_FIELDS = "o double, h double, l double, c double, v double"
SIGNAL_FIELDS = "sma_s double, sma_l double, buy_signal boolean, sell_signal boolean, direction string"

WATCHLIST_SCHEMA = "symbol string"
ALIASES_SCHEMA = "symbol string, feed_symbol string"
BARS_SCHEMA = f"seq bigint, symbol string, ts timestamp_ntz, {OHLCV_FIELDS}"
PAYLOADS_SCHEMA = (
    "payload_id bigint, symbol string, batch_id bigint, fetched_at timestamp_ntz, "
    "http_status int, payload string"
)
FILE_ARCHIVE_SCHEMA = "file_path string, file_text string"
HISTORY_FRAMES_SCHEMA = "frame_id bigint, symbol string, headers array<array<string>>, cells array<array<string>>"
HISTORY_ROWS_SCHEMA = (
    "seq bigint, symbol string, date_text string, open_text string, high_text string, low_text string, "
    "close_text string, adj_close_text string, volume_text string"
)
TICKS_SCHEMA = (
    "tick_id bigint, feed_symbol string, ts timestamp_ntz, price double, qty double, "
    "received_at timestamp_ntz"
)

LATEST_SIGNALS_SCHEMA = (
    f"symbol string, ts timestamp_ntz, close double, {SIGNAL_FIELDS}"
)
SIGNAL_RECORDS_SCHEMA = f"{LATEST_SIGNALS_SCHEMA}, ingested_at timestamp_ntz"
