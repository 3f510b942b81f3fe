"""Data quality checks on delivered bars: rows dropped by cleaning, missing bars and vendor revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.operators.bars import BarDeliveries, roll_up_to_daily
from barsignals.operators.calendar import build_bar_time_index
from barsignals.operators.history import History
from barsignals.operators.skew import aggregate_with_single_shuffle
from barsignals.sources.schemas import OHLCV_COLUMNS
from barsignals.sources.scratch import materialize

# These bars pass the completeness check, so cleaning does not drop them.
ANOMALOUS_BAR_CONDITION = "high_px < low_px OR close_px <= 0 OR volume < 0"


def account_for_rows(deliveries: BarDeliveries) -> DataFrame:
    """Count duplicate rows, incomplete rows, superseded versions, retained bars and anomalous bars per ticker."""
    flags = (
        deliveries.is_complete().alias("complete"),
        F.expr(f"{ANOMALOUS_BAR_CONDITION} AS odd"),
    )

    def aggregate_counts(flagged_df: DataFrame) -> DataFrame:
        versions_df = flagged_df.groupBy(flagged_df.columns).count()
        bars_df = versions_df.groupBy("ticker", deliveries.time).agg(
            F.expr("sum(count) AS delivered"),
            F.expr("count(*) AS versions"),
            F.expr("count_if(complete) AS complete_versions"),
            F.expr("max_by(odd, if(complete, row_id, NULL)) AS odd"),
        )
        return bars_df.groupBy("ticker", F.lit(deliveries.size).alias("bar_size")).agg(
            F.expr("sum(delivered) AS total_rows"),
            F.expr("sum(delivered - versions) AS repeated_rows"),
            F.expr("sum(versions - complete_versions) AS incomplete_rows"),
            F.expr("sum(greatest(complete_versions - 1, 0)) AS superseded_rows"),
            F.expr("count_if(complete_versions > 0) AS bars"),
            F.expr("count_if(odd) AS odd_bars"),
        )

    df = deliveries.rows.select("ticker", deliveries.time, "row_id", *flags)
    return aggregate_with_single_shuffle(
        df, "ticker", aggregate_counts, deliveries.census
    )


def find_gaps(intraday: BarDeliveries) -> DataFrame:
    """Find gaps between a ticker's consecutive bars, counting the skipped timestamps that other tickers have."""
    timestamps_df = intraday.complete().select("ticker", "bar_ts")
    indexed_df = timestamps_df.join(
        materialize(build_bar_time_index(timestamps_df), "market-clock"), "bar_ts"
    )
    bar_pairs_df = History(
        indexed_df, ("ticker",), ("bar_ts",), version="bar_ts", census=intraday.census
    ).select(
        lambda series: series.shifted(-1, before_ts="bar_ts", before_no="time_no"),
        "ticker",
        "before_ts",
        F.col("bar_ts").alias("after_ts"),
        F.expr("time_no - before_no - 1 AS missing_bars"),
    )
    return bar_pairs_df.where("missing_bars > 0")


def find_revisions(daily: BarDeliveries) -> DataFrame:
    """Return complete bar versions whose close or volume differs from the previous complete version."""
    versions_df = daily.complete().selectExpr(
        "row_id",
        "ticker",
        "bar_date",
        "fetched_at",
        f"{daily.close} AS new_close",
        "volume AS new_volume",
    )
    lagged_df = History(
        versions_df,
        ("ticker",),
        ("bar_date", "row_id"),
        version="row_id",
        census=daily.census,
    ).select(
        lambda series: series.shifted(
            -1, old_date="bar_date", old_close="new_close", old_volume="new_volume"
        ),
        *("row_id", "ticker", "bar_date", "fetched_at"),
        *("old_date", "old_close", "new_close", "old_volume", "new_volume"),
    )
    revised_df = lagged_df.where(
        "old_date = bar_date AND (old_close != new_close OR old_volume != new_volume)"
    )
    return revised_df.drop("old_date")


def compare_with_daily(intraday: BarDeliveries, daily: BarDeliveries) -> DataFrame:
    """Roll up intraday bars by day and add their close and volume differences from the unadjusted daily bar."""
    start_date = intraday.rows.select(F.min("bar_ts").cast("date")).scalar()
    daily_df = daily.where(F.col("bar_date") >= start_date).current(
        "close_px", "volume"
    )
    daily_df = daily_df.withColumnsRenamed(
        {"close_px": "daily_close", "volume": "daily_volume"}
    )
    rollup_df = intraday.per_ticker(
        lambda bars: roll_up_to_daily(bars.current(*OHLCV_COLUMNS))
    )
    joined_df = rollup_df.join(daily_df, ["ticker", "bar_date"], "left")
    diffs = {
        "close_gap": F.expr("close_px - daily_close"),
        "volume_gap": F.try_subtract("volume", "daily_volume"),
    }
    return joined_df.withColumns(diffs).drop("daily_close", "daily_volume")
