"""Schemas, keys and partitioning of the output tables."""

from dataclasses import replace

from barsignals.sources.schemas import (
    DAILY,
    INPUT_SCHEMAS,
    PRICE_FIELDS,
    SIGNAL_FIELDS,
    SIGNAL_KEY,
)
from barsignals.sources.tables import Layout


def _year_partition(time: str) -> str:
    return f"year({time})"


def _month_partition(time: str) -> str:
    return f"{_year_partition(time)} * 100 + month({time})"


def day_partition(time: str) -> str:
    return f"({_month_partition(time)}) * 100L + day({time})"


_BAR_FIELDS = f"{PRICE_FIELDS}, volume bigint"
_BAR_KEY = ("ticker", "bar_size", "bar_ts")
_BAR_KEY_FIELDS = "ticker string, bar_size string, bar_ts timestamp_ntz"
_BAR_PARTITION = f"if(bar_size = '{DAILY}', {_year_partition('bar_ts')}, {_month_partition('bar_ts')})"
# Table versions of the upserts that inserted and last wrote the row; null for rows from the initial load.
_VERSION_FIELDS = "created_in bigint, changed_in bigint"
_PICK_FIELDS = "price double, stoch_k double, nvi_black double, macd_black double"
_TRADE_TYPE = "struct<traded_at: timestamp_ntz, trade_id: bigint, price: double>"
_MACD_STATE_FIELDS = "ema_fast double, ema_slow double, macd_signal double"
_NVI_STATE_FIELDS = "nvi struct<level: double, average: double>, volume bigint"
_RSI_SUMS_TYPE = "array<struct<rises: double, falls: double>>"

LIST_ENTRIES = Layout(
    "list_entries",
    "download_id bigint, entry_no int, list_id bigint, fetched_at timestamp_ntz, ticker string",
    key=("download_id", "entry_no"),
)
REJECTED_LISTS = Layout(
    "rejected_lists",
    "download_id bigint, list_id bigint, fetched_at timestamp_ntz, outcome string",
    ("download_id",),
)
FALLBACK_LISTS = Layout("fallback_lists", REJECTED_LISTS.schema, key=("list_id",))

ADJUSTED_DAILY_BARS = Layout(
    "adjusted_daily_bars",
    f"ticker string, bar_date date, {_BAR_FIELDS}, factor double",
    key=("ticker", "bar_date"),
    period=_year_partition("bar_date"),
)
CLEAN_INTRADAY_BARS = Layout(
    "clean_intraday_bars",
    f"ticker string, bar_ts timestamp_ntz, {_BAR_FIELDS}, row_id bigint",
    key=("ticker", "bar_ts"),
    period=_month_partition("bar_ts"),
)
FILE_BARS = Layout(
    "file_bars",
    f"{_BAR_KEY_FIELDS}, {_BAR_FIELDS}, file_id bigint",
    _BAR_KEY,
    _BAR_PARTITION,
)
REJECTED_BAR_LINES = Layout(
    "rejected_bar_lines",
    "file_id bigint, ticker string, bar_size string, line_no int, line string, reason string",
    key=("file_id", "line_no"),
)
BAR_STORE = Layout(
    "bar_store",
    f"{_BAR_KEY_FIELDS}, {_BAR_FIELDS}, {_VERSION_FIELDS}",
    _BAR_KEY,
    _BAR_PARTITION,
)
DAILY_DELIVERIES = Layout(
    "daily_deliveries",
    "ticker string, bar_date date, close double, volume bigint, row_id bigint",
    key=("ticker", "bar_date"),
    period=_year_partition("bar_date"),
)
INTRADAY_DELIVERIES = Layout(
    "intraday_deliveries",
    "ticker string, bar_ts timestamp_ntz, close double, volume bigint, row_id bigint",
    key=("ticker", "bar_ts"),
    period=_month_partition("bar_ts"),
)

DAILY_TRADE_BARS = Layout(
    "daily_trade_bars",
    f"ticker string, bar_date date, {_BAR_FIELDS}, trades bigint",
    key=("ticker", "bar_date"),
    period=_year_partition("bar_date"),
)
INTRADAY_TRADE_BARS = Layout(
    "intraday_trade_bars",
    f"ticker string, bar_ts timestamp_ntz, {_BAR_FIELDS}, trades bigint",
    key=("ticker", "bar_ts"),
    period=_month_partition("bar_ts"),
)
LIVE_BARS = Layout(
    "live_bars",
    f"ticker string, bar_ts timestamp_ntz, first_trade {_TRADE_TYPE}, last_trade {_TRADE_TYPE}, high_px double, "
    "low_px double, volume bigint, trades bigint",
    key=("ticker", "bar_ts"),
    period=day_partition("bar_ts"),
)
SESSION_BARS = replace(LIVE_BARS, name="session_bars")

INDICATOR_HISTORY = Layout(
    "indicator_history",
    f"{_BAR_KEY_FIELDS}, price double, macd_black double, macd_red double, rsi_2 double, rsi_14 double, "
    "stoch_k double, stoch_d double, nvi_black double, nvi_red double",
    key=_BAR_KEY,
    period=_BAR_PARTITION,
)
INDICATOR_STATES = Layout(
    "indicator_states",
    f"ticker string, bar_date date, bars bigint, price double, {_MACD_STATE_FIELDS}, rsi_2_sums {_RSI_SUMS_TYPE}, "
    f"rsi_14_sums {_RSI_SUMS_TYPE}, {_NVI_STATE_FIELDS}, fetched_on date",
    key=("ticker",),
)
OPENING_MACD = Layout(
    "opening_macd",
    f"ticker string, bar_ts timestamp_ntz, bars bigint, price double, {_MACD_STATE_FIELDS}",
    key=("ticker",),
)
LIVE_MACD = Layout(
    "live_macd",
    "ticker string, bar_ts timestamp_ntz, bars bigint, late_rows bigint, price double, macd_black double, "
    f"macd_red double, row_id bigint, {_MACD_STATE_FIELDS}",
    key=("ticker",),
)

SIGNALS = Layout(
    "signals",
    f"ticker string, trade_date date, {SIGNAL_FIELDS}, updated_at timestamp_ntz, {_VERSION_FIELDS}",
    key=SIGNAL_KEY,
    period=_month_partition("trade_date"),
    sort_by=("trade_date",),
)
BACKFILLED_SIGNALS = replace(SIGNALS, name="backfilled_signals")
REPLAYED_SIGNALS = Layout(
    "replayed_signals",
    f"as_of date, ticker string, trade_date date, {SIGNAL_FIELDS}",
    key=("as_of", "ticker"),
    period=_year_partition("as_of"),
)
LIVE_SIGNALS = replace(SIGNALS, name="live_signals")
REJECTED_SIGNALS = Layout(
    "rejected_signals", INPUT_SCHEMAS["signal_batches"], key=("row_id",)
)
BATCH_LOG = Layout(
    "batch_log",
    "batch_id bigint, sent_rows bigint, outcome string, inserted_rows bigint, updated_rows bigint, logged_in bigint",
    key=("batch_id",),
)
SCREEN_STATUS = Layout(
    "screen_status",
    "ticker string, bars_1d bigint, bars_15m bigint, status string",
    ("ticker",),
)
ALERTS = Layout(
    "alerts",
    "row_id bigint, ticker string, trade_date date, previous_verdict string, verdict string",
    ("row_id",),
)
SENT_VERDICTS = Layout(
    "sent_verdicts",
    "ticker string, trade_date date, verdict string",
    key=SIGNAL_KEY,
    period=_month_partition("trade_date"),
)
CURRENT_SIGNALS = Layout(
    "current_signals",
    f"ticker string, trade_date date, {SIGNAL_FIELDS}",
    key=SIGNAL_KEY,
)
LIVE_PICKS = Layout(
    "live_picks",
    f"side string, pick_rank int, trade_date date, ticker string, {_PICK_FIELDS}",
    key=("side", "pick_rank"),
)
LIVE_VERDICTS = Layout(
    "live_verdicts",
    f"ticker string, bar_ts timestamp_ntz, {SIGNAL_FIELDS}, verdict string",
    key=("ticker",),
)

LIVE_PULSE = Layout(
    "live_pulse",
    "index_ticker string, index_name string, bar_date date, price double, change_pct double",
    key=("index_ticker",),
)
