"""Date ranges, and calendars derived from the data."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    @classmethod
    def looking_back(cls, end: date | None, months: int) -> DateRange:
        """Return the lookback range of `months` calendar months up to `end`, clamped to month end; empty for None."""
        if end is None:
            return EMPTY_DATE_RANGE
        year, month = divmod(end.year * 12 + end.month - 1 - months, 12)
        start = (
            date(year, month + 1, min(end.day, monthrange(year, month + 1)[1]))
            if year > 0
            else date.min
        )
        return cls(start, end)

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def periods(self, date_format: str) -> list[str]:
        """Return the range's sorted, distinct period labels for a `strftime` format, such as "%Y%m" for months."""
        ordinals = range(self.start.toordinal(), self.end.toordinal() + 1)
        return sorted(
            {date.fromordinal(ordinal).strftime(date_format) for ordinal in ordinals}
        )

    def covers(self, time: str) -> Column:
        """Return a range predicate on a date or timestamp column. The bounds are literals to allow data skipping."""
        return F.expr(f"{time} >= DATE'{self.start}' AND {time} < DATE'{self.end}' + 1")


EMPTY_DATE_RANGE = DateRange(date(1970, 1, 2), date(1970, 1, 1))


def build_run_calendar(signals: DataFrame) -> DataFrame:
    """Return the distinct trade dates, each with a 0-based `run_no`, the `next_date` and the number of `later_runs`.

    There is at most one row per calendar day, so the result is marked for broadcast.
    """
    dates = (
        signals.select("trade_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("trade_date")).alias("dates"))
    )
    numbered = dates.select(
        "dates", F.posexplode("dates").alias("run_no", "trade_date")
    )
    lookahead_exprs = (
        "get(dates, run_no + 1) AS next_date",
        "bigint(size(dates) - run_no - 1) AS later_runs",
    )
    return F.broadcast(numbered.selectExpr("trade_date", "run_no", *lookahead_exprs))


def build_bar_time_index(timestamps: DataFrame) -> DataFrame:
    """Return the distinct `bar_ts` values, each with its ascending rank as `time_no`.

    Timestamps are ranked within their day, so the unpartitioned running total only processes one count per day.
    """
    distinct_times = (
        timestamps.select("bar_ts")
        .distinct()
        .withColumn("day", F.col("bar_ts").cast("date"))
    )
    daily_counts = distinct_times.groupBy("day").count()
    day_offsets = daily_counts.select(
        "day",
        (F.sum("count").over(Window.orderBy("day")) - F.col("count")).alias(
            "times_before"
        ),
    )
    rank_in_day = F.row_number().over(Window.partitionBy("day").orderBy("bar_ts"))
    ranked = distinct_times.withColumn("within_day", rank_in_day).join(
        F.broadcast(day_offsets), "day"
    )
    return ranked.select(
        "bar_ts", (F.col("times_before") + F.col("within_day")).alias("time_no")
    )
