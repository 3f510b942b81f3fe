"""Ordered series per key, with the three window operations used to build indicators.

* `numbered` assigns row numbers within a series;
* `nearby` evaluates window functions with bounded frames;
* `running` computes cumulative aggregates.

`Series` implements these as plain windows partitioned by the key. `LongSeries` returns the same results without ever
processing a whole series in one task: it numbers rows using range partitioning, splits the series into chunks,
and carries each chunk's final state into the next. Only `nearby` uses overlapping chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import sql
from barsignals.operators.skew import piece_rows
from barsignals.sources.scratch import materialize

ROW_NO = "row_no"
PACKED = "packed"
CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_CHUNK = "_piece"


@dataclass(frozen=True)
class Accumulator:
    """An aggregate and a function that merges two consecutive partial results. The earlier result may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


PRODUCT = Accumulator(F.product, lambda acc, x: F.coalesce(acc, F.lit(1.0)) * x)
MAXIMUM = Accumulator(F.max, F.greatest)
LAST_NON_NULL = Accumulator(
    partial(F.last, ignorenulls=True), lambda acc, x: F.coalesce(x, acc)
)


@dataclass(frozen=True)
class Series:
    """One ordered series per value of `keys`, each small enough for a single task.

    Series either come from a `History`, which checks their length, or are bounded by having one row per day.

    Attributes:
        rows: The underlying DataFrame. Keys are never null.
        keys: Partition columns that identify a series.
        order: Sort columns. Together they are unique within a series.
        most_rows: Upper bound on the row count of any series, or None if unknown.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    most_rows: int | None = None

    def with_rows(self, df: DataFrame) -> Series:
        return replace(self, rows=df)

    def with_columns(self, **expressions: str) -> Series:
        """Add or replace columns from SQL expressions. Use window expressions only inside `nearby`."""
        return self.with_rows(self.rows.withColumns(sql.columns(**expressions)))

    def over(self, frame: str = "") -> str:
        """Build the SQL OVER clause for a window partitioned by series."""
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)} {frame})"

    def numbered(self) -> Series:
        """Add `row_no`, the 1-based row number within each series."""
        return self if ROW_NO in self.rows.columns else self._numbered()

    def nearby(
        self, transform: Callable[[Series], Series], behind: int = 0, ahead: int = 0
    ) -> Series:
        """Add columns that depend on at most `behind` preceding and `ahead` following rows."""
        return transform(self)

    def shifted(self, offset: int, **values: str) -> Series:
        """Add lead (positive `offset`) or lag (negative `offset`) columns, null where the offset is out of range."""
        shift_fn = "lead" if offset > 0 else "lag"
        return self.nearby(
            lambda series: series.with_columns(
                **{
                    name: f"{shift_fn}({expr}, {abs(offset)}) {series.over()}"
                    for name, expr in values.items()
                }
            ),
            behind=max(-offset, 0),
            ahead=max(offset, 0),
        )

    def running(self, accumulator: Accumulator, **values: str) -> Series:
        """Add cumulative aggregates from the first row through the current row."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        aggregates = {
            name: accumulator.aggregate(F.expr(expr)).over(window)
            for name, expr in values.items()
        }
        return self.with_rows(self.rows.withColumns(aggregates))

    def packed(self, fields: Sequence[str], *aggregates: Column) -> DataFrame:
        """Return one row per series with its keys, `aggregates`, and `packed`, a sorted struct array of its rows."""
        packed_col = F.expr(
            f"sort_array(collect_list(struct({', '.join((*self.order, *fields))}))) AS {PACKED}"
        )
        return self.rows.groupBy(*self.keys).agg(packed_col, *aggregates)

    def _numbered(self) -> Series:
        return self.with_columns(**{ROW_NO: f"row_number() {self.over()}"})


@dataclass(frozen=True)
class LongSeries(Series):
    """Series of any length. Each window partition holds at most one chunk plus the requested overlap."""

    @cached_property
    def piece_rows(self) -> int:
        return piece_rows(self.rows.sparkSession)

    def over(self, frame: str = "") -> str:
        raise TypeError(
            "a window over a long series would run in one task; use it inside `nearby`"
        )

    def nearby(
        self, transform: Callable[[Series], Series], behind: int = 0, ahead: int = 0
    ) -> Series:
        first = self._piece_of(f"greatest({ROW_NO} - {ahead}, 1)")
        last = self._piece_of(f"{ROW_NO} + {behind}")
        chunk_keys = (*self.keys, _CHUNK)
        overlapping_df = self.numbered().rows.withColumn(
            _CHUNK, F.expr(f"explode(sequence({first}, {last}))")
        )
        transformed = transform(
            Series(overlapping_df.repartition(*chunk_keys), chunk_keys, (ROW_NO,))
        )
        return self.with_rows(
            transformed.rows.where(f"{_CHUNK} = {self._piece_of(ROW_NO)}")
        )

    def running(self, accumulator: Accumulator, **values: str) -> Series:
        carry_cols = {f"_carried_{name}": name for name in values}
        joined_df = self.carrying(
            within=lambda chunks: chunks.running(accumulator, **values),
            across=lambda chunk_ends: chunk_ends.running(accumulator, **carry_cols),
            carried=list(carry_cols),
        )
        aggregates = {
            name: accumulator.combine(F.col(carry), F.col(name))
            for carry, name in carry_cols.items()
        }
        return self.with_rows(joined_df.withColumns(aggregates).drop(*carry_cols))

    def pieces(self) -> Series:
        """Return one series per chunk, with the chunk index as the last key. Rows keep their `row_no`."""
        df = self.numbered().rows
        if _CHUNK not in df.columns:
            df = df.withColumn(_CHUNK, F.expr(self._piece_of(ROW_NO)))
        return Series(df, (*self.keys, _CHUNK), (ROW_NO,), self.piece_rows)

    def carrying(
        self,
        within: Callable[[Series], Series],
        across: Callable[[Series], Series],
        carried: Sequence[str],
    ) -> DataFrame:
        """Apply `within` to each chunk independently, then join in the state carried over from earlier chunks.

        `across` receives a series of each chunk's last row and adds the `carried` columns. Their values are joined to
        the rows of the next chunk, and are null in the first chunk.
        """
        chunks = self.pieces()
        df = materialize(within(chunks).rows, "pieces")
        chunk_ends = Series(
            df.where(f"{ROW_NO} % {self.piece_rows} = 0").drop(ROW_NO),
            self.keys,
            (_CHUNK,),
        )
        states_df = (
            across(chunk_ends)
            .with_columns(**{_CHUNK: f"{_CHUNK} + 1"})
            .rows.select(*chunks.keys, *carried)
        )
        return df.join(materialize(states_df, "carries"), list(chunks.keys), "left")

    def packed(self, fields: Sequence[str], *aggregates: Column) -> DataFrame:
        raise TypeError("a long series can't be packed whole; pack its `pieces`")

    def _numbered(self) -> Series:
        """Number rows by assigning consecutive IDs within each range partition, then adding a per-partition offset.

        Range boundaries are sampled, so the partitioned rows are materialized before anything depends on them.
        """
        sort_cols = (*self.keys, *self.order)
        partitioned_df = self.rows.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        id_cols = {
            "_range": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
        df = materialize(partitioned_df.withColumns(id_cols), "ranges")

        keys = [*self.keys, "_range"]
        sizes_df = df.groupBy(*keys).agg(
            F.count("*").alias("_rows"), F.max("_serial").alias("_last")
        )
        ranges = Series(sizes_df, self.keys, ("_range",))
        offsets_df = ranges.rows.selectExpr(
            *keys, f"sum(_rows) {ranges.over(CUMULATIVE_FRAME)} - _last AS _shift"
        )
        numbered_df = df.join(materialize(offsets_df, "shifts"), keys).withColumn(
            ROW_NO, F.expr("_serial + _shift")
        )
        return self.with_rows(numbered_df.drop(*id_cols, "_shift"))

    def _piece_of(self, row_no: str) -> str:
        return f"({row_no} - 1) DIV {self.piece_rows}"
