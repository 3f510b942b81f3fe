"""Build ordered, deduplicated series from delivered rows, handling key skew.

Partitioning by ticker sends a ticker's whole history to one task, where a single sort serves both deduplication
and every window function. That is the fastest plan for nearly all tickers, but it fails for a hot key that holds a
third of all rows. Rows are therefore counted per key first. Hot keys are deduplicated before the shuffle and
processed as a `LongSeries`, which distributes each key across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions import sql
from barsignals.operators.series import PACKED, LongSeries, Series
from barsignals.operators.skew import (
    KeyDistribution,
    spread_by,
    profile_key_distribution,
)


class _SkewSplit(NamedTuple):
    """The short series' rows, partitioned by key but not yet deduplicated, and the long series."""

    short_rows: DataFrame
    most_rows: int | None
    long: LongSeries | None = None


@dataclass(frozen=True)
class History:
    """Rows that form one series, of any length, per value of `keys`.

    Attributes:
        rows: The input rows. Keys are never null.
        keys: The columns that identify a series.
        order: The columns that order rows within a series.
        version: The column used to deduplicate rows with the same `keys` and `order` values. A single row with
            the highest version is kept. None if there are no duplicates.
        census: The distribution of the first key. It may come from a superset that is cheaper to count, such as
            the raw table that `rows` was filtered from. By default, it is computed from `rows`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    version: str | None = None
    census: KeyDistribution | None = None

    def apply(self, transform: Callable[[Series], DataFrame]) -> DataFrame:
        """Apply `transform` to both short and long series and union the results."""
        split = self._split()
        short_df = transform(self._sorted(split))
        return (
            short_df
            if split.long is None
            else short_df.unionByName(transform(split.long))
        )

    def select(
        self, transform: Callable[[Series], Series], *columns: Column | str
    ) -> DataFrame:
        """Apply `transform` to both short and long series and select `columns` from the result."""
        return self.apply(lambda series: transform(series).rows.select(*columns))

    def summarize(
        self,
        short: Callable[[DataFrame], DataFrame],
        long: Callable[[LongSeries], DataFrame],
    ) -> DataFrame:
        """Aggregate each series without windows. `short` receives one row per series, with its keys and `packed`.

        `packed` is a sorted array of the series' rows. Series too long for an array are passed to `long`.
        """
        split = self._split()
        summaries_df = short(self._packed(split.short_rows))
        return (
            summaries_df
            if split.long is None
            else summaries_df.unionByName(long(split.long))
        )

    def series(self) -> Series:
        """Return the daily series, which are always short because they have at most one row per day."""
        return self._sorted(self._split_daily())

    def packed(self) -> DataFrame:
        """Return one row per daily series, with its keys and `packed` array."""
        return self._packed(self._split_daily().short_rows)

    def _split_daily(self) -> _SkewSplit:
        if not self._is_daily():
            raise TypeError(
                "series that aren't ordered by date may be long; use `apply`, `select` or `summarize`"
            )
        return self._split()

    def _split(self) -> _SkewSplit:
        distribution = self.census or profile_key_distribution(self.rows, self.keys[0])
        repartition_by_key = partial(
            spread_by, keys=self.keys, count=distribution.other_rows
        )
        if distribution.crowded is None:
            return _SkewSplit(repartition_by_key(self.rows), distribution.most_rows)
        regular_df, hot_df = distribution.split(self.rows)
        latest_hot_df = self._collapsed(hot_df)
        if self._is_daily():
            return _SkewSplit(
                repartition_by_key(regular_df.unionByName(latest_hot_df)),
                most_rows=None,
            )
        return _SkewSplit(
            repartition_by_key(regular_df),
            distribution.most_rows,
            LongSeries(latest_hot_df, self.keys, self.order),
        )

    def _collapsed(self, df: DataFrame) -> DataFrame:
        """Deduplicate with an aggregation, so Spark can partially aggregate before the shuffle."""
        if self.version is None:
            return df
        dedup_keys = (*self.keys, *self.order)
        latest_values = [
            F.expr(f"max_by({name}, {self.version}) AS {name}")
            for name in df.columns
            if name not in dedup_keys
        ]
        return (
            df.groupBy(*dedup_keys).agg(*latest_values)
            if latest_values
            else df.distinct()
        )

    def _sorted(self, split: _SkewSplit) -> Series:
        """Deduplicate the short series, reusing the sort that the window functions already require."""
        df = split.short_rows
        if self.version is not None:
            versions = Series(df, self.keys, self._versioned_order())
            is_superseded = " AND ".join(
                f"lead({name}) {versions.over()} <=> {name}" for name in self.order
            )
            df = (
                versions.with_columns(_superseded=is_superseded)
                .rows.where("NOT _superseded")
                .drop("_superseded")
            )
        return Series(df, self.keys, self.order, split.most_rows)

    def _packed(self, df: DataFrame) -> DataFrame:
        """Collect each series into a sorted array and deduplicate within it."""
        order = self._versioned_order()
        fields = [name for name in df.columns if name not in (*self.keys, *order)]
        packed_df = Series(df, self.keys, order).packed(fields)
        if self.version is None:
            return packed_df
        is_superseded = " AND ".join(
            f"get({PACKED}, i + 1).{name} <=> r.{name}" for name in self.order
        )
        dedup_expr = f"filter({PACKED}, (r, i) -> NOT ({is_superseded}))"
        return packed_df.selectExpr(
            *self.keys, sql.evaluate_once(**{PACKED: dedup_expr})
        )

    def _versioned_order(self) -> tuple[str, ...]:
        return (
            self.order
            if self.version in (None, *self.order)
            else (*self.order, self.version)
        )

    def _is_daily(self) -> bool:
        types = dict(self.rows.dtypes)
        return all(types[name] == "date" for name in self.order)
