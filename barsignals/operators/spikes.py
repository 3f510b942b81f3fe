"""Detect trade price spikes with a rolling median filter that is robust to neighbouring outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.numbers import percent_change
from barsignals.functions.sql import evaluate_once, double_literal
from barsignals.operators import trades
from barsignals.operators.history import History
from barsignals.operators.series import Series
from barsignals.operators.skew import profile_key_distribution
from barsignals.sources.scratch import materialize

# Each trade is compared with up to this many same-day trades on either side, and needs at least this many in total.
NEIGHBOURS = 10
# A spike deviates from its neighbours' median by over this many median absolute deviations and this share of the median.
MAX_SPREADS = double_literal(5)
MAX_SHARE = double_literal(0.005)
ROUNDING_TOLERANCE = double_literal(1e-9)
BAR_KEY = ["ticker", "bar_ts"]


def find_spikes(ticks_df: DataFrame) -> DataFrame:
    """Return deduplicated valid trades that are spikes, with the neighbours' `median_px` and the `deviation_pct`."""
    prices_df = trades.filter_valid_trades(ticks_df).select(
        "ticker", trades.bar_day(), "traded_at", "trade_id", "price"
    )
    distribution = profile_key_distribution(ticks_df, "ticker")
    history = History(
        prices_df,
        ("ticker", "bar_date"),
        ("traded_at", "trade_id"),
        version="trade_id",
        census=distribution,
    )
    columns = ("trade_id", "ticker", "traded_at", "price")
    neighbours_df = history.select(
        lambda series: series.nearby(_with_neighbours, NEIGHBOURS, NEIGHBOURS),
        *columns,
        "around",
    )

    eligible_df = neighbours_df.where(F.size("around") >= NEIGHBOURS)
    sorted_prices_df = eligible_df.selectExpr(
        *columns, evaluate_once(px="sort_array(around)")
    )
    candidates_df = sorted_prices_df.withColumn(
        "median_px", F.expr(_median("px"))
    ).where(_deviation_exceeds(f"{MAX_SHARE} * median_px"))
    abs_deviations = evaluate_once(
        distances="sort_array(transform(px, other -> abs(other - median_px)))"
    )
    spikes_df = candidates_df.selectExpr("*", abs_deviations).where(
        _deviation_exceeds(f"{MAX_SPREADS} * {_median('distances')}")
    )
    deviation_pct = percent_change(F.col("price"), F.col("median_px"))
    return spikes_df.select(*columns, "median_px", deviation_pct.alias("deviation_pct"))


def with_bar_extremes(spikes_df: DataFrame, ticks_df: DataFrame) -> DataFrame:
    """Add each spike's 15-minute bar and that bar's high and low, both including and excluding spikes."""
    binned_df = materialize(spikes_df.select("*", trades.bar_start()), "spikes")
    prices_df = trades.filter_valid_trades(ticks_df).select(
        "trade_id", "ticker", "price", trades.bar_start()
    )
    spike_flags_df = binned_df.selectExpr("trade_id", "true AS is_spike")
    flagged_df = prices_df.join(binned_df, BAR_KEY, "left_semi").join(
        spike_flags_df, "trade_id", "left"
    )
    clean_price = F.when(F.isnull("is_spike"), F.col("price"))
    extremes_df = flagged_df.groupBy(BAR_KEY).agg(
        F.max("price").alias("high_px"),
        F.min("price").alias("low_px"),
        F.max(clean_price).alias("clean_high_px"),
        F.min(clean_price).alias("clean_low_px"),
    )
    return binned_df.join(extremes_df, BAR_KEY).select(
        *binned_df.columns, *extremes_df.columns[len(BAR_KEY) :]
    )


def _with_neighbours(near: Series) -> Series:
    frames = (
        f"{NEIGHBOURS} PRECEDING AND 1 PRECEDING",
        f"1 FOLLOWING AND {NEIGHBOURS} FOLLOWING",
    )
    price_arrays = (
        f"collect_list(price) {near.over(f'ROWS BETWEEN {frame}')}" for frame in frames
    )
    return near.with_columns(around=f"concat({', '.join(price_arrays)})")


def _median(sorted_col: str) -> str:
    return f"(get({sorted_col}, int((size({sorted_col}) - 1) / 2)) + get({sorted_col}, int(size({sorted_col}) / 2))) / 2"


def _deviation_exceeds(threshold: str) -> str:
    return f"abs(price - median_px) - {threshold} > {ROUNDING_TOLERANCE}"
