"""Indicator jobs: full per-bar series, and rounded values at each ticker's last bar."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import formulas
from barsignals.functions.recurrences import ALL_INDICATORS, MACD, SHORT_RSI, STOCH_RSI
from barsignals.operators import indicators, trades
from barsignals.operators.calendar import DateRange
from barsignals.operators.history import History
from barsignals.operators.last_bar import (
    compute_latest_values,
    compute_latest_states,
    with_indicator_values,
)
from barsignals.operators.roll_forward import roll_forward
from barsignals.operators.screen import METRIC_COLUMNS, compute_rounded_metrics
from barsignals.operators.series import Series
from barsignals.operators.skew import profile_key_distribution
from barsignals.operators.smoothing import with_rolling
from barsignals.plans.loading import (
    load_daily_and_intraday_bars,
    daily_bars,
    intraday_bars,
)
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources import layouts
from barsignals.sources.inputs import read_table
from barsignals.sources.scratch import (
    materialize,
    resolve_output_dir,
    temporary_results,
)

EMA_LENGTHS = (
    formulas.MACD_SIGNAL,
    formulas.MACD_FAST,
    formulas.MACD_SLOW,
    formulas.NVI_AVERAGE,
)
DAILY_KEY = ("ticker", "bar_date")


def ema_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the daily close at the four lengths that the screen uses."""
    averages = indicators.with_emas(_load_daily_closes(spark, data_dir), EMA_LENGTHS)
    return averages.rows.select(
        *DAILY_KEY, *(f"ema_{length}" for length in EMA_LENGTHS)
    )


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram for every 15-minute bar."""
    closes = intraday_bars(spark, data_dir).closes()
    return closes.select(
        indicators.with_macd, "ticker", "bar_ts", "macd_black", "macd_red", "histogram"
    )


def wilder_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI inputs: daily gains and losses and their 14-bar smoothed averages."""
    averages = indicators.with_wilder_averages(_load_daily_closes(spark, data_dir))
    return averages.rows.select(*DAILY_KEY, "gain", "loss", "avg_gain", "avg_loss")


def rsi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2-bar and 14-bar relative strength index for every daily bar."""
    return indicators.with_rsi(_load_daily_closes(spark, data_dir)).rows.select(
        *DAILY_KEY, "rsi_2", "rsi_14"
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, minimum and maximum of the daily close, over full windows only."""
    windows = {
        "mean_3": ("avg", "close", 3),
        "mean_14": ("avg", "close", 14),
        "min_14": ("min", "close", 14),
        "max_14": ("max", "close", 14),
    }
    return with_rolling(_load_daily_closes(spark, data_dir), **windows).rows.select(
        *DAILY_KEY, *windows
    )


def stoch_rsi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic RSI and its %K and %D lines for every daily bar."""
    stoch_rsi = indicators.with_stoch_rsi(_load_daily_closes(spark, data_dir))
    return stoch_rsi.rows.select(*DAILY_KEY, "stoch_raw", "stoch_k", "stoch_d")


def nvi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative volume index and its 255-bar average for every daily bar."""
    nvi = indicators.with_nvi(_load_daily_closes(spark, data_dir))
    return nvi.rows.select(*DAILY_KEY, "roc", "nvi_black", "nvi_red")


@temporary_results()
def indicator_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price and all indicator values for every daily and 15-minute bar. A rerun overwrites the table."""
    columns = (F.col("close").alias("price"), *indicators.INDICATOR_COLUMNS)
    indicator_dfs = [
        bars.closes().select(
            indicators.with_all_indicators, *bars.sized_key(), *columns
        )
        for bars in load_daily_and_intraday_bars(spark, data_dir)
    ]
    table = layouts.INDICATOR_HISTORY.within(
        spark, resolve_output_dir(spark, output_dir)
    )
    return table.replace(reduce(DataFrame.union, indicator_dfs)).read()


@temporary_results()
def indicator_roll_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the saved daily indicator states, and return each ticker's unrounded latest values.

    The first run saves the states as of the day before the latest delivery. Every run then applies all deliveries
    on or after the saved fetch date, which may have been only partly processed, so skipped days are caught up.
    """
    daily = daily_bars(spark, data_dir)
    table = layouts.INDICATOR_STATES.within(
        spark, resolve_output_dir(spark, output_dir)
    )
    fetch_date = F.col("fetched_at").cast("date")
    latest_date = daily.rows.agg(F.max(fetch_date)).first()[0]
    if table.exists:
        watermark = table.read().agg(F.max("fetched_on")).first()[0]
        new_bars = daily if watermark is None else daily.where(fetch_date >= watermark)
    else:
        prior_bars = daily.where(fetch_date < latest_date)
        table.replace(
            compute_latest_states(prior_bars.closes()).withColumn(
                "fetched_on", F.lit(latest_date)
            )
        )
        new_bars = daily.where(fetch_date >= latest_date)
    table.replace(
        roll_forward(table.read().drop("fetched_on"), new_bars, daily).withColumn(
            "fetched_on", F.lit(latest_date)
        )
    )
    return with_indicator_values(table.read(), ALL_INDICATORS).select(
        *DAILY_KEY, "bars", *METRIC_COLUMNS
    )


def tick_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD for every trade. The most traded tickers' series are split across tasks to handle skew."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    prices = trades.filter_valid_trades(ticks).selectExpr(
        "ticker", "traded_at", "trade_id", "price AS close"
    )
    key_stats = profile_key_distribution(ticks, "ticker")
    series = History(
        prices,
        ("ticker",),
        ("traded_at", "trade_id"),
        version="trade_id",
        census=key_stats,
    )
    return series.select(
        indicators.with_macd, "trade_id", "ticker", "macd_black", "macd_red"
    )


def metrics_1d(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the nine rounded screen metrics at the last daily bar of each ticker with enough lookback bars."""
    daily = daily_bars(spark, data_dir)
    recent = daily.within(
        DateRange.looking_back(daily.latest_day(), settings.daily_months)
    )
    return compute_rounded_metrics(recent.closes(), settings.min_bars).select(
        *DAILY_KEY, *METRIC_COLUMNS
    )


def metrics_15m(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the nine rounded screen metrics at the last 15-minute bar of each ticker with enough lookback bars."""
    daily, intraday = load_daily_and_intraday_bars(spark, data_dir)
    recent = intraday.within(
        DateRange.looking_back(daily.latest_day(), settings.intraday_months)
    )
    return compute_rounded_metrics(recent.closes(), settings.min_bars).select(
        "ticker", "bar_ts", *METRIC_COLUMNS
    )


def metrics_from_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, minutes: int = 1
) -> DataFrame:
    """Compute the nine rounded screen metrics on bars built from trades, at an interval the vendor doesn't supply."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    bars = trades.build_bars(ticks, trades.bar_start(minutes))
    closes = materialize(
        bars.selectExpr("ticker", "bar_ts", "close_px AS close", "volume"), "trade-bars"
    )
    series = History(closes, ("ticker",), ("bar_ts",))
    return compute_rounded_metrics(series, settings.min_bars).select(
        "ticker", "bar_ts", "bars", *METRIC_COLUMNS
    )


def quick_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview each ticker's latest daily momentum values, skipping the lookback filter, volumes and rounding."""
    metrics = compute_latest_values(
        daily_bars(spark, data_dir).closes(), (MACD, SHORT_RSI, STOCH_RSI)
    )
    return metrics.where(F.col("bars") >= settings.min_bars).drop("bars")


def _load_daily_closes(spark: SparkSession, data_dir: str) -> Series:
    return daily_bars(spark, data_dir).closes().series()
