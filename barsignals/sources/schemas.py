"""Declared schemas of the input tables. All timestamps are in exchange local time, without a time zone."""

PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
SIGNAL_KEY = ("ticker", "trade_date")
SIGNAL_VALUE_COLUMNS = (
    "price",
    "stoch_k",
    "macd_black",
    "macd_red",
    "nvi_black",
    "nvi_red",
)
DAILY, INTRADAY = "1d", "15m"

PRICE_FIELDS = ", ".join(f"{name} double" for name in PRICE_COLUMNS)
SIGNAL_FIELDS = ", ".join(f"{name} double" for name in SIGNAL_VALUE_COLUMNS)

INPUT_SCHEMAS = {
    "symbol_lists": "download_id bigint, list_id bigint, fetched_at timestamp_ntz, http_status int, csv_text string",
    "daily_bars": (
        f"row_id bigint, ticker string, bar_date date, {PRICE_FIELDS}, adj_close double, volume bigint, "
        "fetched_at timestamp_ntz"
    ),
    "intraday_bars": (
        f"row_id bigint, ticker string, bar_ts timestamp_ntz, {PRICE_FIELDS}, volume bigint, fetched_at timestamp_ntz"
    ),
    "bar_files": "file_id bigint, ticker string, bar_size string, fetched_at timestamp_ntz, csv_text string",
    "trade_ticks": (
        "trade_id bigint, ticker string, traded_at timestamp_ntz, price double, quantity bigint, "
        "received_at timestamp_ntz"
    ),
    "daily_signals": f"ticker string, {SIGNAL_FIELDS}, trade_date date, updated_at timestamp_ntz",
    "signal_batches": (
        f"row_id bigint, batch_id bigint, ticker string, {SIGNAL_FIELDS}, trade_date date, sent_at timestamp_ntz"
    ),
    "index_quotes": "quote_id bigint, index_ticker string, bar_date date, close_px double, polled_at timestamp_ntz",
    "world_indices": "index_ticker string, index_name string, display_order int",
}
