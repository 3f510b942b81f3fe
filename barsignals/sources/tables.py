"""Parquet tables with atomic commits.

Overwriting a Parquet directory or partition deletes the old rows before the new ones are in place, so a job that
fails midway loses data. Here every write goes to a new directory, and then one small commit file lists the
directories that make up the table:

    <table>/data/<write>/period=202509/part-....parquet
    <table>/data/<write>-patch/period=202509/part-....parquet
    <table>/_commits/0000000007.json

Upserts are merge-on-read: only the changed rows are written, as a patch that supersedes older rows with the same key.
Readers use the latest commit. An interrupted write leaves orphan files that no commit references. Nothing is ever
deleted; `Table.unused_folders` lists what can be vacuumed. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsignals.sources.locations import Location
from barsignals.sources.scratch import cached
from barsignals.sources.sieves import BloomFilter

PARTITION_COLUMN = "period"
SINGLE_PARTITION = "all"
# A stream appends one directory per micro-batch. A partition that reaches this many is compacted into one.
MAX_FOLDERS = 64
PATCH_SUFFIX = "-patch"
# Compact a partition's patches at this count. If they reach this fraction of its base size, rewrite the partition.
MAX_PATCHES, REWRITE_SHARE = 8, 0.25
# Spark broadcasts the join keys of updates (by rows) and patches (by bytes) below these thresholds. Larger ones use a
# Bloom filter to keep unaffected stored rows out of the shuffle.
MIN_SIEVED_ROWS = 20_000
MIN_SIEVED_BYTES = 1 << 20
MAX_BLOOM_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    Attributes:
        name: The table's directory under a job's output directory.
        schema: The schema as DDL. On write, extra columns are dropped and missing ones are filled with nulls.
        key: The primary key columns.
        period: SQL expression over the key columns that gives a row's numeric date partition. A merge reads only
            the affected partitions, and the calendar bounds their number. If unset, the table has one partition.
        sort_by: Sort order within each file, so that readers can skip most of it using Parquet statistics.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    period: str | None = None
    sort_by: tuple[str, ...] = ()

    def within(
        self, spark: SparkSession, output_dir: str, origin: DataFrame | None = None
    ) -> Table:
        return Table(spark, f"{output_dir}/{self.name}", self, origin)


@dataclass(frozen=True)
class WriterStep:
    """An idempotency key for a write that may be retried after a restart, such as a streaming micro-batch.

    A table commits the step together with its rows and skips any step that is already committed.
    """

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """One version of a table: its directories by partition and each writer's last committed step."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table since it was opened."""


class Table:
    """A table snapshot at the latest commit when it was opened, or at this instance's last write.

    Before the first commit, reads return the rows of `origin`. They are copied in with the first change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        origin: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self._origin = origin
        self._commits = Location(spark, f"{path}/_commits")
        names = [name for name in self._commits.names() if name.endswith(".json")]
        self.commit = (
            Commit(**json.loads((self._commits / names[-1]).read_text()))
            if names
            else Commit()
        )

    @property
    def exists(self) -> bool:
        return self.commit.version > 0

    @property
    def periods(self) -> list[str]:
        """The stored partition values, in numeric order."""
        return sorted(self.commit.folders, key=lambda period: (len(period), period))

    def periods_of(self, rows: DataFrame) -> dict[str, int]:
        """Count `rows` by the partition they belong to."""
        return {
            str(period): count
            for period, count in rows.groupBy(self._period()).count().collect()
        }

    def has_taken(self, step: WriterStep | None) -> bool:
        return (
            step is not None and self.commit.steps.get(step.writer, -1) >= step.number
        )

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Later writes don't affect the returned DataFrame."""
        if self._awaits_origin():
            origin = self._origin.to(self.schema)
            return origin if periods is None else origin.where(self._falls_in(periods))
        layers = [
            self._layers(period)
            for period in (self.periods if periods is None else periods)
        ]
        unpatched_df = self._scan(
            [folder for base, patches in layers if not patches for folder in base]
        )
        if all_patches := [folder for _, patches in layers for folder in patches]:
            base_df = self._scan(
                [folder for base, patches in layers if patches for folder in base]
            )
            return unpatched_df.unionByName(self._visible(base_df, all_patches)).union(
                self._newest(all_patches)
            )
        return unpatched_df

    def read_with_replaced(self) -> DataFrame:
        """Read all rows, including superseded versions. This avoids a join for callers that group by key anyway."""
        folders = [
            folder for period in self.periods for folder in self.commit.folders[period]
        ]
        return self._scan(folders) if self.exists else self.read()

    def replace(self, rows: DataFrame, step: WriterStep | None = None) -> Table:
        """Overwrite the table with `rows`."""
        if not self.has_taken(step):
            self._publish(self._write(rows), step)
        return self

    def seed(self, rows: DataFrame) -> Table:
        """Initialize a new table with `rows`. An existing table is unchanged, so a restart preserves progress."""
        return self if self.exists else self.replace(rows)

    def append(self, rows: DataFrame, step: WriterStep | None = None) -> Table:
        """Append `rows`. Stored rows are rewritten only to compact partitions with too many directories."""
        if self.has_taken(step):
            return self
        retained = {
            period: folders
            for period, folders in self.commit.folders.items()
            if len(folders) < MAX_FOLDERS
        }
        if fragmented_periods := self.commit.folders.keys() - retained.keys():
            rows = rows.to(self.schema).union(self.read(fragmented_periods))
        added = self._write(self._with_origin(rows, except_in=[]))
        self._publish(
            retained
            | {period: retained.get(period, []) + added[period] for period in added},
            step,
        )
        return self

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        step: WriterStep | None = None,
    ) -> int:
        """Upsert `combine(matching_stored_rows, rows)` by key and return the number of input rows merged.

        Empty input writes nothing. `rows` is fully consumed even for a replayed step, because a stateful stream
        only commits its state once the whole batch has been read.
        """
        with cached(rows):
            partition_counts = self.periods_of(rows)
            if not partition_counts or self.has_taken(step):
                return 0
            stored_df = self.read(partition_counts)
            key = list(self.layout.key)
            updates_df = combine(
                self._matching(stored_df, rows, sum(partition_counts.values())), rows
            ).to(self.schema)
            if self.exists:
                added = self._write(updates_df, PATCH_SUFFIX)
                existing = self.commit.folders
                self._publish(
                    existing
                    | {
                        period: existing.get(period, []) + added[period]
                        for period in added
                    },
                    step,
                )
            else:
                merged_df = updates_df.unionByName(
                    stored_df.join(rows, key, "left_anti")
                )
                self._publish(
                    self._write(
                        self._with_origin(merged_df, except_in=partition_counts)
                    ),
                    step,
                )
        for period in partition_counts:
            self._compact(period)
        return sum(partition_counts.values())

    def unused_folders(self) -> list[str]:
        """List directories this version doesn't reference. They can be deleted once no reader or writer is active."""
        referenced = {
            folder.split("/")[1]
            for folders in self.commit.folders.values()
            for folder in folders
        }
        data_dir = Location(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def _layers(self, period: str) -> tuple[list[str], list[str]]:
        """Return a partition's base and patch directories. The oldest supersedes nothing, so it counts as base."""
        folders = self.commit.folders.get(period, [])
        patches = [folder for folder in folders[1:] if PATCH_SUFFIX in folder]
        return [folder for folder in folders if folder not in patches], patches

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            # limit(0) tells Catalyst that the relation is empty, so it can prune joins and unions with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _matching(self, stored_df: DataFrame, rows: DataFrame, count: int) -> DataFrame:
        """Return the stored rows whose key appears in `rows`. `count` is the row count of `rows`."""
        key = list(self.layout.key)
        bloom = self._sieve(rows, count) if count >= MIN_SIEVED_ROWS else None
        return (bloom.passing(stored_df, F.struct(*key)) if bloom else stored_df).join(
            rows, key, "left_semi"
        )

    def _visible(self, base_df: DataFrame, patches: list[str]) -> DataFrame:
        """Return the base rows that are not superseded by a patch."""
        key = list(self.layout.key)
        patch_df = self._scan(patches)
        bloom = (
            self._sieve(patch_df, patch_df.count())
            if self._size(patches) >= MIN_SIEVED_BYTES
            else None
        )
        if bloom is None:
            return base_df.join(patch_df, key, "left_anti")
        false_positives_df = bloom.passing(base_df, F.struct(*key)).join(
            patch_df, key, "left_anti"
        )
        return bloom.stopped(base_df, F.struct(*key)).unionByName(false_positives_df)

    def _sieve(self, rows: DataFrame, count: int) -> BloomFilter | None:
        keys_df = rows.to(StructType([self.schema[name] for name in self.layout.key]))
        return BloomFilter.planned(
            keys_df, F.struct(*self.layout.key), count, MAX_BLOOM_FILTER_BYTES
        )

    def _size(self, folders: list[str]) -> int:
        root = Location(self.spark, self.path)
        return sum((root / folder).size() for folder in folders)

    def _newest(self, patches: list[str]) -> DataFrame:
        """Return the latest row per key in `patches`. Their names start with the table version, so paths sort by it."""
        if len({folder.split("/")[1] for folder in patches}) == 1:
            return self._scan(patches)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.layout.key).orderBy(F.desc("file_path"))
        )
        ranked_df = (
            self._scan(patches)
            .select("*", "_metadata.file_path")
            .withColumn("_age", recency_rank)
        )
        return ranked_df.where("_age = 1").select(self.schema.names)

    def _compact(self, period: str) -> None:
        base, patches = self._layers(period)
        if len(patches) < MAX_PATCHES:
            return
        if self._size(patches) >= REWRITE_SHARE * self._size(base):
            folders = self._write(self.read([period]))[period]
        else:
            folders = base + self._write(self._newest(patches), PATCH_SUFFIX)[period]
        self._publish(self.commit.folders | {period: folders}, None)

    def _period(self) -> Column:
        return (
            F.lit(SINGLE_PARTITION)
            if self.layout.period is None
            else F.expr(self.layout.period)
        )

    def _falls_in(self, periods: Iterable[str]) -> Column:
        return self._period().cast("string").isin(list(periods))

    def _awaits_origin(self) -> bool:
        return self._origin is not None and not self.exists

    def _with_origin(self, rows: DataFrame, except_in: Iterable[str]) -> DataFrame:
        if not self._awaits_origin():
            return rows
        return rows.to(self.schema).union(self.read().where(~self._falls_in(except_in)))

    def _write(self, rows: DataFrame, suffix: str = "") -> dict[str, list[str]]:
        folder = f"data/{self.commit.version + 1:010d}-{uuid.uuid4().hex}{suffix}"
        target = Location(self.spark, f"{self.path}/{folder}")
        rows = rows.to(self.schema)
        if self.layout.period is None:
            rows.write.parquet(target.path)
            return {SINGLE_PARTITION: [folder]}
        rows = rows.withColumn(PARTITION_COLUMN, self._period())
        rows.sortWithinPartitions(
            PARTITION_COLUMN, *self.layout.sort_by
        ).write.partitionBy(PARTITION_COLUMN).parquet(target.path)
        prefix = f"{PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): [f"{folder}/{name}"]
            for name in target.names()
            if name.startswith(prefix)
        }

    def _publish(self, folders: dict[str, list[str]], step: WriterStep | None) -> None:
        steps = self.commit.steps | ({step.writer: step.number} if step else {})
        commit = Commit(self.commit.version + 1, folders, steps)
        try:
            self._commits.publish(
                f"{commit.version:010d}.json", json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {commit.version} of {self.path} already exists"
            ) from error
        self.commit = commit
