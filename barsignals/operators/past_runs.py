"""Compute historical runs of the screen in batches, for backfills and replays.

Runs on nearby dates read almost the same bars. Each ticker's bars are therefore shuffled and sorted once per batch,
and each run slices its own lookback from the shared array within the task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.functions import rules
from barsignals.functions.lockstep import Lookback, fold_lookbacks
from barsignals.functions.numbers import round_to_cents
from barsignals.functions.recurrences import Recurrence
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.calendar import EMPTY_DATE_RANGE, DateRange
from barsignals.operators.history import History
from barsignals.operators.last_bar import (
    compute_long_series_values,
    get_indicator_columns,
    with_indicator_values,
)
from barsignals.operators.screen import (
    DAILY_INDICATORS,
    DAILY_VALUES,
    INTRADAY_INDICATORS,
    INTRADAY_VALUES,
)
from barsignals.operators.series import PACKED, LongSeries
from barsignals.operators.signal_history import ABSENT
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.schemas import SIGNAL_KEY, SIGNAL_VALUE_COLUMNS

# About three months of trading sessions. Limits the work per task and how much an interrupted backfill must redo.
RUNS_PER_BATCH = 64
RUN_KEY = ("as_of", *SIGNAL_KEY)


@dataclass(frozen=True)
class Run:
    """A run whose lookbacks end on `trade_date`. If `known_on` is set, data fetched after that date is excluded."""

    trade_date: date
    known_on: date | None = None

    @property
    def as_of(self) -> date:
        return self.known_on or self.trade_date


def get_session_runs(daily: BarDeliveries) -> list[Run]:
    """Return one run per date on which any ticker has a daily bar, using all data regardless of fetch time."""
    trade_dates = daily.complete().select("bar_date").distinct().collect()
    return [Run(day) for (day,) in sorted(trade_dates)]


def get_delivery_runs(daily: BarDeliveries) -> list[Run]:
    """Return one point-in-time run per date on which daily bars were fetched, as of the end of that day."""
    latest_bar_date = F.max(F.when(daily.is_complete(), F.col("bar_date")))
    latest_by_fetch_date = dict(
        daily.rows.groupBy(F.col("fetched_at").cast("date"))
        .agg(latest_bar_date)
        .collect()
    )
    fetch_dates = sorted(latest_by_fetch_date)
    run_dates = accumulate(
        (latest_by_fetch_date[day] or date.min for day in fetch_dates), max
    )
    return [
        Run(run_date, known_on=day)
        for day, run_date in zip(fetch_dates, run_dates)
        if run_date > date.min
    ]


def filter_runs_with_enough_bars(
    runs: Sequence[Run], intraday: BarDeliveries, settings: Settings = DEFAULTS
) -> list[Run]:
    """Drop runs that cannot produce rows because their lookback has too few distinct bar times across all tickers."""
    times_df = intraday.rows.select("bar_ts").distinct()
    counts_by_day = times_df.groupBy(F.col("bar_ts").cast("date")).count().collect()

    def count_bar_times(run: Run) -> int:
        date_range = DateRange.looking_back(run.trade_date, settings.intraday_months)
        return sum(count for day, count in counts_by_day if day in date_range)

    return [run for run in runs if count_bar_times(run) >= settings.min_bars]


def batch_runs(
    runs: Sequence[Run], batch_size: int = RUNS_PER_BATCH
) -> Iterator[Sequence[Run]]:
    return (
        runs[start : start + batch_size] for start in range(0, len(runs), batch_size)
    )


def build_run_dates(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return each run's `as_of` and `trade_date`, with a broadcast hint since there is at most one run per day."""
    dates = {
        name: pa.array([getattr(run, name) for run in runs], pa.date32())
        for name in ("as_of", "trade_date")
    }
    return F.broadcast(spark.createDataFrame(pa.table(dates)))


def find_restatements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Find buy or sell signals that differ between two versions of past runs. Missing rows are marked ABSENT."""
    join_keys = ["replay_date", *SIGNAL_KEY]
    value_columns = [name for name in SIGNAL_VALUE_COLUMNS if name != "price"]
    joined_df = (
        old_df.alias("old")
        .join(new_df.alias("new"), join_keys, "full")
        .selectExpr(
            *join_keys,
            *(
                f"coalesce({side}.verdict, '{ABSENT}') AS {side}_verdict"
                for side in ("old", "new")
            ),
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in ("old", "new")
                for name in value_columns
            ),
        )
    )
    signal_labels = list(rules.SIGNAL_LABELS.values())
    has_signal = F.col("old_verdict").isin(signal_labels) | F.col("new_verdict").isin(
        signal_labels
    )
    return joined_df.where("old_verdict != new_verdict").where(has_signal)


def compute_signals_for_runs(
    daily: BarDeliveries,
    intraday: BarDeliveries,
    runs: Sequence[Run],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute signal rows for all tickers in one batch of runs, each tagged with its run's `as_of`."""
    daily_df = _compute_values_per_run(
        daily, runs, settings.daily_months, DAILY_INDICATORS, settings.min_bars
    )
    intraday_df = _compute_values_per_run(
        intraday, runs, settings.intraday_months, INTRADAY_INDICATORS, settings.min_bars
    )
    joined_df = daily_df.select(*RUN_KEY, *DAILY_VALUES).join(
        intraday_df.select(*RUN_KEY, *INTRADAY_VALUES), list(RUN_KEY)
    )
    return joined_df.withColumns(round_to_cents(*SIGNAL_VALUE_COLUMNS)).select(
        *RUN_KEY, *SIGNAL_VALUE_COLUMNS
    )


def _compute_values_per_run(
    deliveries: BarDeliveries,
    runs: Sequence[Run],
    months: int,
    indicators: Sequence[Recurrence],
    min_bars: int,
) -> DataFrame:
    """Compute unrounded indicator values at the last bar for each ticker and run with at least `min_bars` bars."""
    date_ranges = [DateRange.looking_back(run.trade_date, months) for run in runs]
    in_range = deliveries.within(
        DateRange(min(r.start for r in date_ranges), max(r.end for r in date_ranges))
        if runs
        else EMPTY_DATE_RANGE
    )
    cutoff_dates = [run.known_on for run in runs if run.known_on]
    if cutoff_dates:
        versions_df = in_range.per_ticker(
            partial(
                _get_versions_in_range,
                first_day=min(cutoff_dates),
                last_day=max(cutoff_dates),
            )
        )
        bars = History(
            versions_df,
            ("ticker",),
            (deliveries.time, "known_from"),
            census=in_range.census,
        )
    else:
        bars = in_range.closes()

    time_type = dict(bars.rows.dtypes)[deliveries.time]
    run_structs = ", ".join(
        f"struct(DATE'{run.as_of}', DATE'{run.trade_date}', DATE'{date_range.start}', DATE'{date_range.end}' + 1)"
        for run, date_range in zip(runs, date_ranges)
    )
    run_type = f"struct<as_of: date, trade_date: date, span_start: {time_type}, span_end: {time_type}>"
    explode_runs_expr = f"inline(CAST(array({run_structs}) AS array<{run_type}>))"
    columns = (*RUN_KEY, "price", *get_indicator_columns(indicators))
    run_filter = f"{deliveries.time} < span_end AND {deliveries.time} >= span_start"
    if cutoff_dates:
        run_filter += " AND known_from <= as_of AND known_until > as_of"

    def summarize_short_series(packed_df: DataFrame) -> DataFrame:
        lookbacks = [
            Lookback(run.as_of, date_range.start, date_range.end)
            for run, date_range in zip(runs, date_ranges)
        ]
        folds = [indicator.fold for indicator in indicators]
        schema_fields = [
            "as_of date, ticker string, trade_date date, bars bigint, price double",
            *(f.fields for f in folds),
        ]
        compute_states = partial(
            fold_lookbacks,
            time=deliveries.time,
            lookbacks=lookbacks,
            folds=folds,
            min_bars=min_bars,
        )
        states = packed_df.select("ticker", PACKED).mapInArrow(
            compute_states, ", ".join(schema_fields)
        )
        return with_indicator_values(states, indicators).select(*columns)

    def summarize_long_series(series: LongSeries) -> DataFrame:
        run_series = LongSeries(
            series.rows.selectExpr("*", explode_runs_expr).where(run_filter),
            RUN_KEY,
            (deliveries.time,),
        )
        return (
            compute_long_series_values(run_series, indicators)
            .where(F.col("bars") >= min_bars)
            .select(*columns)
        )

    return bars.summarize(summarize_short_series, summarize_long_series)


def _get_versions_in_range(
    deliveries: BarDeliveries, first_day: date, last_day: date
) -> DataFrame:
    """Return the bar versions current on any day in the range, with validity interval [`known_from`, `known_until`).

    Repeated deliveries are deduplicated to at most one version per bar per day of the range.
    """
    time = deliveries.time
    versions_df = deliveries.complete().withColumn(
        "known_from", F.expr(f"greatest(date(fetched_at), DATE'{first_day}')")
    )
    latest_per_day_df = (
        versions_df.where(F.col("known_from") <= last_day)
        .groupBy("ticker", time, "known_from")
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by(deliveries.close, "row_id").alias("close"),
            F.max_by("volume", "row_id").alias("volume"),
        )
    )
    newer_versions_window = (
        Window.partitionBy("ticker", time)
        .orderBy(F.desc("row_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known_until = F.coalesce(
        F.min("known_from").over(newer_versions_window), F.date_add(F.lit(last_day), 1)
    )
    return (
        latest_per_day_df.withColumn("known_until", known_until)
        .where("known_from < known_until")
        .drop("row_id")
    )
