"""Aggregate the trade feed into bars and compute feed metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.numbers import is_finite
from barsignals.functions.times import seconds_between
from barsignals.operators.skew import (
    aggregate_with_single_shuffle,
    profile_key_distribution,
)
from barsignals.settings import DEFAULTS, Settings

TRADE_COLUMNS = ("trade_id", "ticker", "traded_at", "price", "quantity")
QUARTER_HOUR_MINUTES = 15
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantile sketch has a relative rank error of at most 1/accuracy.
DELAY_ACCURACY = 5_000
# 2^14 registers: a standard error of 0.8% in 16 KB per sketch.
HLL_PRECISION = 14


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Keep trades with no nulls, a finite positive price and a positive quantity. Duplicates are not removed."""
    return ticks.dropna().where(is_finite("price")).where("price > 0 AND quantity > 0")


def is_late(settings: Settings = DEFAULTS) -> Column:
    """Check whether a trade arrived too late to be included in a live bar."""
    return F.expr(
        f"received_at - traded_at > INTERVAL {settings.max_trade_delay_minutes} MINUTES"
    )


def bar_start(minutes: int = QUARTER_HOUR_MINUTES) -> Column:
    """Return the start of a trade's bar as `bar_ts`. Bars include their start time and exclude their end time."""
    return F.window("traded_at", f"{minutes} minutes").start.alias("bar_ts")


def bar_day() -> Column:
    """Return the date of a trade as `bar_date`."""
    return F.col("traded_at").cast("date").alias("bar_date")


def build_partial_bars(trades: DataFrame, interval: Column) -> DataFrame:
    """Aggregate trades per ticker and interval, keeping the first and last trade so bars can be merged later."""
    trade = F.struct("traded_at", "trade_id", "price")
    return trades.groupBy("ticker", interval).agg(
        F.min(trade).alias("first_trade"),
        F.max(trade).alias("last_trade"),
        F.max("price").alias("high_px"),
        F.min("price").alias("low_px"),
        F.try_sum("quantity").alias("volume"),
        F.count("*").alias("trades"),
    )


def combine_partial_bars(some: DataFrame, others: DataFrame) -> DataFrame:
    """Merge partial intraday bars built from two disjoint sets of trades."""
    return (
        some.unionByName(others)
        .groupBy("ticker", "bar_ts")
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
            F.try_sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
        )
    )


def finalize_bars(partial_bars: DataFrame) -> DataFrame:
    """Convert partial bars to OHLCV bars."""
    ticker_col, time_col = partial_bars.columns[:2]
    price_exprs = [
        "first_trade.price AS open_px",
        "high_px",
        "low_px",
        "last_trade.price AS close_px",
    ]
    return partial_bars.selectExpr(
        ticker_col, time_col, *price_exprs, "volume", "trades"
    )


def build_bars(ticks: DataFrame, interval: Column) -> DataFrame:
    """Build one bar per ticker and interval from valid, deduplicated trades."""

    def aggregate(trades: DataFrame) -> DataFrame:
        return finalize_bars(build_partial_bars(trades.distinct(), interval))

    return aggregate_with_single_shuffle(
        filter_valid_trades(ticks).select(*TRADE_COLUMNS),
        "ticker",
        aggregate,
        profile_key_distribution(ticks, "ticker"),
    )


def compute_delay_quantiles(
    ticks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact trade and late-trade counts and approximate delay quantiles, in seconds, per ticker."""
    delay = seconds_between("traded_at", "received_at").cast("double")

    def aggregate(df: DataFrame) -> DataFrame:
        per_ticker = df.distinct().groupBy("ticker")
        return per_ticker.agg(
            F.count("*").alias("trades"),
            F.count_if(is_late(settings)).alias("late_trades"),
            F.percentile_approx(
                delay, list(DELAY_QUANTILES.values()), DELAY_ACCURACY
            ).alias("quantiles"),
        )

    arrivals = ticks.select("trade_id", "ticker", "traded_at", "received_at").dropna()
    stats = aggregate_with_single_shuffle(
        arrivals, "ticker", aggregate, profile_key_distribution(ticks, "ticker")
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(DELAY_QUANTILES)
    }
    return stats.withColumns(quantile_cols).drop("quantiles")


def estimate_active_tickers(ticks: DataFrame) -> DataFrame:
    """Estimate the distinct ticker count per 15-minute interval, and cumulatively within each day.

    The feed is scanned once to build a HyperLogLog sketch per interval; the cumulative count unions the sketches.
    """
    valid_ticks = ticks.dropna(subset=["ticker", "traded_at"])
    sketches = valid_ticks.groupBy(bar_start()).agg(
        F.hll_sketch_agg(F.xxhash64("ticker"), HLL_PRECISION).alias("sketch")
    )
    running_window = Window.partitionBy(F.col("bar_ts").cast("date")).orderBy("bar_ts")
    return sketches.select(
        "bar_ts",
        F.hll_sketch_estimate("sketch").alias("active_tickers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "tickers_so_far"
        ),
    )
