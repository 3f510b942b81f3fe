"""Clean and deduplicate delivered bar versions into one bar per ticker and time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.numbers import percent_change
from barsignals.functions.sql import double_literal
from barsignals.operators.calendar import DateRange
from barsignals.operators.history import History
from barsignals.operators.series import Series
from barsignals.operators.skew import (
    KeyDistribution,
    aggregate_with_single_shuffle,
    profile_key_distribution,
)
from barsignals.sources.schemas import OHLCV_COLUMNS, DAILY, INTRADAY
from barsignals.sources.scratch import materialize

# Delivery metadata rather than bar values. These columns are never null.
DELIVERY_COLUMNS = ("row_id", "fetched_at")
# An adjustment factor change of at least this ratio is more likely a split than a dividend.
SPLIT_RATIO = double_literal(1.2)


@dataclass(frozen=True)
class BarDeliveries:
    """All delivered bar versions for one bar size. A higher `row_id` indicates a newer version.

    Attributes:
        rows: The bar versions, including `ticker`, `row_id` and `volume`. Rows with the same `row_id` are duplicates.
        size: The name of the bar size.
        time: The name of the bar date or start timestamp column.
        close: The name of the adjusted close column.
    """

    rows: DataFrame
    size: str
    time: str
    close: str

    @classmethod
    def daily(cls, df: DataFrame) -> BarDeliveries:
        return cls(df, DAILY, "bar_date", "adj_close")

    @classmethod
    def intraday(cls, df: DataFrame) -> BarDeliveries:
        return cls(df, INTRADAY, "bar_ts", "close_px")

    @classmethod
    def from_store(cls, bars: DataFrame) -> tuple[BarDeliveries, BarDeliveries]:
        """Split a store of clean, adjusted bars into daily and 15-minute closes.

        `bars` may include superseded versions, which are ordered by `changed_in` and deduplicated like any older
        delivery. Unlike an incomplete delivery, an incomplete stored bar acts as a tombstone for its older versions.
        """
        key = ("ticker", "bar_size", "bar_ts")
        stored = cls.intraday(
            bars.selectExpr(*key, "close_px", "volume", "changed_in AS row_id")
        )
        incomplete = materialize(
            stored.rows.where(F.isnotnull("row_id") & ~stored.is_complete()),
            "incomplete-bars",
        )
        is_superseded = F.expr(
            " AND ".join(
                [
                    *(f"old.{name} = new.{name}" for name in key),
                    "old.row_id < new.row_id",
                ]
            )
        )
        bars = (
            stored.rows.fillna(0, "row_id")
            .alias("old")
            .join(incomplete.alias("new"), is_superseded, "left_anti")
        )
        common_cols = ("ticker", "close_px", "volume", "row_id")
        daily = bars.where(F.col("bar_size") == DAILY).selectExpr(
            *common_cols, "date(bar_ts) AS bar_date"
        )
        intraday = bars.where(F.col("bar_size") == INTRADAY).selectExpr(
            *common_cols, "bar_ts"
        )
        return cls(daily, DAILY, "bar_date", "close_px"), cls.intraday(intraday)

    def where(self, condition: Column) -> BarDeliveries:
        return replace(self, rows=self.rows.where(condition))

    def within(self, date_range: DateRange) -> BarDeliveries:
        return self.where(date_range.covers(self.time))

    def of(self, tickers: DataFrame) -> BarDeliveries:
        """Filter to the given tickers. Avoids a shuffle if Spark knows that `tickers` is small enough to broadcast."""
        return replace(self, rows=self.rows.join(tickers, "ticker", "left_semi"))

    def is_complete(self) -> Column:
        """Return a predicate that is true for bars with no null, NaN or infinite values."""
        checks = [
            f"{name} IS NOT NULL"
            for name in self.rows.columns
            if name not in DELIVERY_COLUMNS
        ]
        checks += [
            f"abs({name}) < double('infinity')"
            for name, dtype in self.rows.dtypes
            if dtype == "double"
        ]
        return F.expr(" AND ".join(checks))

    def complete(self) -> DataFrame:
        return self.rows.where(self.is_complete())

    @cached_property
    def census(self) -> KeyDistribution:
        return profile_key_distribution(self.rows, "ticker")

    def per_ticker(self, transform: Callable[[BarDeliveries], DataFrame]) -> DataFrame:
        """Apply `transform` with a single shuffle. Each of its groupings must include the ticker."""
        return aggregate_with_single_shuffle(
            self.rows,
            "ticker",
            lambda df: transform(replace(self, rows=df)),
            self.census,
        )

    def recent(self, count: int) -> BarDeliveries:
        """Keep at least the versions of each ticker's last `count` bars. Tasks drop older bars before the shuffle.

        Skewed tickers are not trimmed, as all duplicates of their last bars would land in one task; `current`
        deduplicates them.
        """
        complete = self.complete().select(
            "ticker", self.time, "row_id", self.close, "volume"
        )
        non_skewed, skewed = (
            (complete, complete.limit(0))
            if self.census.crowded is None
            else self.census.split(complete)
        )
        recency_rank = F.dense_rank().over(
            Window.partitionBy("ticker").orderBy(F.desc(self.time))
        )
        return replace(
            self,
            rows=non_skewed.withColumn("age", recency_rank)
            .where(F.col("age") <= count)
            .drop("age")
            .union(skewed),
        )

    def current(self, *value_cols: str) -> DataFrame:
        """Return the latest complete version of each bar, so an incomplete redelivery never overwrites a valid bar.

        Uses an aggregation rather than a ranking window, so that rows are deduplicated map-side before the shuffle.
        """
        latest_values = [
            F.expr(f"max_by({name}, row_id) AS {name}") for name in value_cols
        ]
        return self.complete().groupBy("ticker", self.time).agg(*latest_values)

    def current_in_order(self, *value_cols: str) -> DataFrame:
        """Return the same rows as `current`, ordered by ticker and time. Suited to full histories with few duplicates.

        The task count scales with the row count, and each task sorts its partition once, which avoids spills.
        """
        versions = self.complete().select(
            *dict.fromkeys(("ticker", self.time, "row_id", *value_cols))
        )
        history = History(
            versions, ("ticker",), (self.time,), version="row_id", census=self.census
        )
        return history.apply(
            lambda series: series.rows.select("ticker", self.time, *value_cols)
        )

    def current_closes(self) -> DataFrame:
        """Return the `close` and `volume` of each current bar."""
        return self.current(self.close, "volume").withColumnRenamed(self.close, "close")

    def closes(self) -> History:
        """Return the bars of `current_closes` as one time series per ticker."""
        versions = self.complete().selectExpr(
            "ticker", self.time, "row_id", f"{self.close} AS close", "volume"
        )
        return History(
            versions, ("ticker",), (self.time,), version="row_id", census=self.census
        )

    def latest_day(self) -> date | None:
        """Return the latest date on which any ticker has a complete bar.

        This is almost always the latest date overall, which can be found by scanning a single column.
        """
        max_date = self.rows.agg(F.max(self.time).cast("date")).first()[0]
        if (
            max_date is None
            or not self.within(DateRange.looking_back(max_date, months=0))
            .complete()
            .isEmpty()
        ):
            return max_date
        return self.complete().agg(F.max(self.time).cast("date")).first()[0]

    def sized_key(self) -> list[Column]:
        """Return the composite key for a table that holds both bar sizes. Daily bars start at midnight."""
        start_ts = F.col(self.time).cast("timestamp_ntz")
        return [
            F.col("ticker"),
            F.lit(self.size).alias("bar_size"),
            start_ts.alias("bar_ts"),
        ]


def adjust_bars(daily: BarDeliveries) -> DataFrame:
    """Return current daily bars with all prices scaled by `factor`, the ratio of adjusted to unadjusted close."""
    current = daily.current_in_order(*OHLCV_COLUMNS, "adj_close")
    bars = current.withColumn("factor", F.try_divide("adj_close", "close_px"))
    adjusted_prices = [
        f"{name} * factor AS {name}" for name in ("open_px", "high_px", "low_px")
    ]
    return bars.selectExpr(
        "ticker",
        "bar_date",
        *adjusted_prices,
        "adj_close AS close_px",
        "volume",
        "factor",
    )


def implied_actions(daily: BarDeliveries) -> DataFrame:
    """Infer corporate actions from adjustment factor changes too large to be explained by rounding to cents.

    `ratio` is the factor divided by its previous value. A small increase is a 'dividend', reported with its amount
    per share, and a large increase is a 'split'. A large decrease is a 'reverse_split'. A small decrease is
    'unexplained', for example when only part of a history was redelivered.
    """
    valid_closes = daily.current("close_px", "adj_close").where(
        "close_px > 0 AND adj_close > 0"
    )
    bars = Series(valid_closes, ("ticker",), ("bar_date",)).shifted(
        -1, close_before="close_px", adjusted_before="adj_close"
    )
    factor_changes = bars.with_columns(
        ratio="try_divide(adj_close / close_px, adjusted_before / close_before)"
    ).with_columns(
        action=f"""CASE WHEN ratio >= {SPLIT_RATIO} THEN 'split' WHEN ratio > 1 THEN 'dividend'
            WHEN ratio <= 1 / {SPLIT_RATIO} THEN 'reverse_split' ELSE 'unexplained' END"""
    )
    dividend_expr = (
        "if(action = 'dividend', close_before * (1 - 1 / ratio), NULL) AS dividend"
    )
    significant_changes = factor_changes.rows.where(
        "abs(ln(ratio)) > 0.01D / adj_close + 0.01D / adjusted_before"
    )
    return significant_changes.selectExpr(
        "ticker", "bar_date AS ex_date", "action", "ratio", dividend_expr
    )


def roll_up_to_daily(bars: DataFrame) -> DataFrame:
    """Aggregate intraday bars into one bar per ticker and day, with the input bar count in the `bars` column."""
    return bars.groupBy("ticker", F.col("bar_ts").cast("date").alias("bar_date")).agg(
        F.min_by("open_px", "bar_ts").alias("open_px"),
        F.max("high_px").alias("high_px"),
        F.min("low_px").alias("low_px"),
        F.max_by("close_px", "bar_ts").alias("close_px"),
        F.try_sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    )


def compute_latest_change(closes: DataFrame, key: str) -> DataFrame:
    """Return the last two daily closes and their percent change for each key that has at least two closes."""
    recency_rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("bar_date"))
    )
    last_two = closes.withColumn("age", recency_rank).where("age <= 2")
    close_pairs = last_two.groupBy(key).agg(
        F.max("bar_date").alias("bar_date"),
        F.max_by("close", "bar_date").alias("price"),
        F.min("bar_date").alias("previous_date"),
        F.min_by("close", "bar_date").alias("previous_price"),
    )
    change_pct = percent_change(F.col("price"), F.col("previous_price"))
    return close_pairs.where("previous_date < bar_date").withColumn(
        "change_pct", change_pct
    )
