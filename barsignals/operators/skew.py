"""Data skew handling: detect hot keys and distribute their rows across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.sources.scratch import materialize

# Smaller tasks aren't worth the overhead, and larger ones would spill or run for minutes.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 2_000_000
# Session config for the maximum rows per key in a single task. One task may still receive several such keys.
CHUNK_ROWS_OPTION = "spark.barsignals.pieceRows"
DEFAULT_CHUNK_ROWS = MAX_TASK_ROWS // 8
# Up to this many hot keys are inlined in a filter, allowing predicate pushdown. Beyond that, a join is used.
MAX_LISTED_KEYS = 1_000
SALT_BUCKETS = 1024


@dataclass(frozen=True)
class KeyDistribution:
    """Distribution of a table's rows across the values of a key.

    Attributes:
        key: Name of the key column.
        crowded: Hot keys (too many rows for one task) as a list or materialized DataFrame, or None if there are none.
        most_rows: Maximum row count of any non-hot key.
        other_rows: Total row count of all non-hot keys.
    """

    key: str
    crowded: list | DataFrame | None
    most_rows: int = 0
    other_rows: int = 0

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (non-hot key rows, hot key rows)."""
        if isinstance(self.crowded, DataFrame):
            regular_df, hot_df = (
                rows.join(self.crowded, self.key, how)
                for how in ("left_anti", "left_semi")
            )
            return regular_df.select(rows.columns), hot_df.select(rows.columns)
        is_hot_key = F.col(self.key).isin(self.crowded)
        return rows.where(~is_hot_key), rows.where(is_hot_key)


def piece_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(CHUNK_ROWS_OPTION, str(DEFAULT_CHUNK_ROWS)))


def profile_key_distribution(rows: DataFrame, key: str) -> KeyDistribution:
    """Count rows per key to find hot keys. This is comparatively cheap: it reads one column and shuffles only counts."""
    counts_df = rows.where(f"{key} IS NOT NULL").groupBy(key).count()
    hot_key_col = F.expr(
        f"if(count > {piece_rows(rows.sparkSession)}, {key}, NULL) AS {key}"
    )
    stats_df = counts_df.groupBy(hot_key_col).agg(
        F.max("count").alias("most"), F.sum("count").alias("total")
    )
    stats_by_key = {
        value: stats for value, *stats in stats_df.take(MAX_LISTED_KEYS + 2)
    }
    regular_stats = stats_by_key.pop(None, ())
    if len(stats_by_key) <= MAX_LISTED_KEYS:
        return KeyDistribution(key, sorted(stats_by_key) or None, *regular_stats)
    df = materialize(stats_df, "census")
    return KeyDistribution(
        key, df.select(key).dropna(), *(df.where(F.isnull(key)).drop(key).first() or ())
    )


def spread_by(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition approximately `count` rows by key for a compute-intensive stage.

    Adaptive query execution sizes partitions by bytes and would leave cores idle, so it is used only for small inputs.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if count < parallelism * MIN_TASK_ROWS:
        return rows.repartition(*keys)
    return rows.repartition(max(parallelism, count // MAX_TASK_ROWS + 1), *keys)


def aggregate_with_single_shuffle(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    distribution: KeyDistribution,
) -> DataFrame:
    """Run a chain of aggregations whose grouping columns all include `key` with one shared shuffle.

    Hot keys use Spark's default plan, which applies partial aggregation before every shuffle.
    """
    if distribution.crowded is None:
        return aggregate(spread_by(rows, [key], distribution.other_rows))
    regular_df, hot_df = distribution.split(rows)
    return aggregate(spread_by(regular_df, [key], distribution.other_rows)).union(
        aggregate(hot_df)
    )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_from: str
) -> DataFrame:
    """Inner join `rows` with `lookup_df`, which has few rows per `key`, salting only the hot keys."""
    materialized_df = materialize(rows, "join-rows")
    distribution = profile_key_distribution(materialized_df, key)
    if distribution.crowded is None:
        return materialized_df.join(lookup_df, key)
    regular_df, hot_df = distribution.split(materialized_df)
    return regular_df.join(lookup_df, key).union(
        salted_join(hot_df, distribution.split(lookup_df)[1], key, salt_from)
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_from: str
) -> DataFrame:
    """Inner join `rows` with `lookup_df`, which has few rows per `key`, on a salted join key.

    Each key's rows are distributed across tasks by a hash of `salt_from`, which should vary within the key. Lookup
    rows are replicated only for the salt values that occur for their key, so rare keys add no overhead.
    """
    salted_df = rows.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_from}), {SALT_BUCKETS})")
    )
    replicated_lookup_df = (
        salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    )
    return salted_df.join(replicated_lookup_df, [key, "_salt"]).drop("_salt")
