"""Measure each ticker's coverage of the lookback window and find the downloads needed to complete it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.sql import columns
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.calendar import DateRange, build_bar_time_index
from barsignals.operators.history import History
from barsignals.operators.skew import aggregate_with_single_shuffle
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.scratch import materialize


def compute_history_coverage(
    daily: BarDeliveries, intraday: BarDeliveries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bar counts, latest bar times and eligibility within the lookbacks for every ticker with a delivery."""
    run_date = daily.latest_day()

    def compute_coverage(
        bars: BarDeliveries, months: int, last_bar_alias: str
    ) -> DataFrame:
        coverage_df = _summarize_coverage(
            bars, DateRange.looking_back(run_date, months)
        )
        return coverage_df.selectExpr(
            "ticker", f"bars AS bars_{bars.size}", f"last_bar AS {last_bar_alias}"
        )

    joined_df = compute_coverage(daily, settings.daily_months, "last_date").join(
        compute_coverage(intraday, settings.intraday_months, "last_ts"),
        "ticker",
        "full",
    )
    is_eligible = F.least("bars_1d", "bars_15m") >= settings.min_bars
    filled_df = joined_df.fillna(0, ["bars_1d", "bars_15m"])
    return filled_df.select(
        "ticker",
        "bars_1d",
        "bars_15m",
        "last_date",
        "last_ts",
        is_eligible.alias("eligible"),
    )


def find_required_downloads(
    tickers: DataFrame,
    daily: BarDeliveries,
    intraday: BarDeliveries,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the `bars` count, `reason` and `fetch_from` date for each ticker and bar size with missing data.

    The first matching reason is reported. 'no_bars' and 'short' request the full lookback, whose start date is null
    if there are no daily bars at all. 'incomplete' (every delivery of some bar had missing values), 'gap' (between
    two of its bars, the ticker lacks one that other tickers have) and 'stale' (no bar on the run date) request
    everything from the earliest affected date.
    """
    run_date = daily.latest_day()
    daily_requests = _build_download_requests(
        tickers, daily, run_date, settings.daily_months, settings.min_bars
    )
    return daily_requests.union(
        _build_download_requests(
            tickers, intraday, run_date, settings.intraday_months, settings.min_bars
        )
    )


def _build_download_requests(
    tickers: DataFrame,
    bars: BarDeliveries,
    run_date: date | None,
    months: int,
    min_bars: int,
) -> DataFrame:
    date_range = DateRange.looking_back(run_date, months)
    coverage_df = _summarize_coverage(bars, date_range).withColumns(
        columns(last_day="date(last_bar)", first_hole="date(first_hole)")
    )
    has_too_few_bars = F.col("bars") < min_bars
    reason = (
        F.when(F.col("bars") == 0, "no_bars")
        .when(has_too_few_bars, "short")
        .when(F.col("first_hole").isNotNull(), "incomplete")
        .when(F.col("first_gap").isNotNull(), "gap")
        .when(F.col("last_day") < run_date, "stale")
    )
    first_affected_date = F.least("first_hole", "first_gap", "last_day")
    fetch_from = F.when(
        has_too_few_bars, date_range.start if run_date else None
    ).otherwise(first_affected_date)
    joined_df = tickers.join(coverage_df, "ticker", "left").join(
        _find_first_gaps(bars, date_range), "ticker", "left"
    )
    filled_df = joined_df.fillna(0, ["bars"]).withColumn("bar_size", F.lit(bars.size))
    requests_df = filled_df.select(
        "ticker",
        "bar_size",
        "bars",
        reason.alias("reason"),
        fetch_from.alias("fetch_from"),
    )
    return requests_df.where("reason IS NOT NULL")


def _find_first_gaps(bars: BarDeliveries, date_range: DateRange) -> DataFrame:
    """Return `first_gap`, the date of the first skipped market bar time, for each ticker with a gap in the range."""
    times_df = (
        bars.within(DateRange(date.min, date_range.end))
        .complete()
        .select(*bars.sized_key())
    )
    time_index_df = materialize(
        build_bar_time_index(times_df.where(date_range.covers("bar_ts"))),
        "market-clock",
    )
    # All bars before the range map to index 0, just before its first bar time.
    indexed_df = times_df.join(time_index_df, "bar_ts", "left").selectExpr(
        "ticker", "coalesce(time_no, 0) AS time_no"
    )
    with_next_df = History(
        indexed_df, ("ticker",), ("time_no",), version="time_no", census=bars.census
    ).select(
        lambda series: series.shifted(1, next_no="time_no"),
        "ticker",
        "time_no",
        "next_no",
    )
    gaps_df = (
        with_next_df.where("next_no > time_no + 1")
        .groupBy("ticker")
        .agg(F.expr("min(time_no) + 1 AS time_no"))
    )
    return gaps_df.join(time_index_df, "time_no").selectExpr(
        "ticker", "date(bar_ts) AS first_gap"
    )


def _summarize_coverage(bars: BarDeliveries, date_range: DateRange) -> DataFrame:
    """Return `bars`, `last_bar` and `first_hole` (first incomplete bar) in the range for each delivered ticker."""

    def aggregate_coverage(df: DataFrame) -> DataFrame:
        per_bar_df = df.groupBy("ticker", "at").agg(
            F.bool_or("complete").alias("complete")
        )
        return per_bar_df.groupBy("ticker").agg(
            F.expr("count(at) FILTER (WHERE complete) AS bars"),
            F.expr("max(at) FILTER (WHERE complete) AS last_bar"),
            F.expr("min(at) FILTER (WHERE NOT complete) AS first_hole"),
        )

    time_in_range = F.when(date_range.covers(bars.time), F.col(bars.time))
    deliveries_df = bars.rows.select(
        "ticker", time_in_range.alias("at"), bars.is_complete().alias("complete")
    )
    return aggregate_with_single_shuffle(
        deliveries_df, "ticker", aggregate_coverage, bars.census
    )
