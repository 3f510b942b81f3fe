"""Spark utilities shared by the operators: row keys, intermediate tables and skew-aware joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.arrays import release_memory
from barsignals.operators.skew import piece_rows, skew_join
from barsignals.session import session_options
from barsignals.sources.scratch import materialize, temporary_results
from barsignals.sources.sieves import BloomFilter

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Session option: maximum size of a broadcast table, in bytes.
BROADCAST_BYTES_OPTION = "spark.barsignals.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Approximate size of a row with a few numeric columns in a broadcast hash table.
ESTIMATED_ROW_BYTES = 96
# Only the N hottest keys are salted. Any other key accounts for less than 1/N of the rows.
MAX_SALTED_KEYS = 100_000

WORKSPACE_OPTIONS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A step's shuffle files are no longer needed once its result is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Arrow batches are copied off-heap several times when sent to Python. Spark's default limit is 64 MB per batch.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scope for eager steps whose files are deleted on exit. Yields a function to persist a result beyond it."""
    limit_arrow_batch_size(spark)
    release_driver_memory(spark)
    with session_options(
        spark, WORKSPACE_OPTIONS
    ), temporary_results() as persist_result:
        yield persist_result
    release_driver_memory(spark)


def release_driver_memory(spark: SparkSession) -> None:
    """Return memory freed by the driver's Python process and JVM to the OS.

    Repeated query plan compilation leaves hundreds of megabytes of off-heap memory in the JVM's native allocator, which
    counts against the container's limit. JVMs that don't support the trim command retain that memory.
    """
    release_memory()
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # The MBean server implementation isn't accessible via reflection, so call it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured. The limit stays set because results are evaluated lazily."""
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        _doc_id_as_long(docs).alias("doc_id"), _text_or_empty(docs).alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `key` (see `doc_key`) and `text`, replacing null text with an empty string."""
    return docs.select(doc_key(docs).alias("key"), _text_or_empty(docs).alias("text"))


def doc_key(docs: DataFrame) -> Column:
    """Build a deterministic, non-null key whose text hash distinguishes rows with null or duplicate IDs."""
    return F.struct(
        _doc_id_as_long(docs).alias("doc_id"),
        F.xxhash64(_text_or_empty(docs)).alias("text_hash"),
    )


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame, extra_bytes: Column | int = 0) -> bool:
    """Check if a materialized table is small enough to broadcast. `extra_bytes` is a row's string and array size."""
    return (
        df.agg(F.sum(F.lit(ESTIMATED_ROW_BYTES) + extra_bytes)).first()[0] or 0
    ) <= _get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df, extra_bytes) else df


def prefiltered_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt: str | None = None,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table whose unique keys match only a few of its rows.

    If `lookup` is too large to broadcast, a Bloom filter on its keys drops most unmatched rows before the shuffle. If
    the join key may be skewed, set `salt` to a column that varies among rows with the same key.
    """
    if is_broadcastable(lookup, extra_bytes):
        return df.join(F.broadcast(lookup), key)
    bloom_filter = BloomFilter.of(
        lookup, key, _get_broadcast_threshold(lookup.sparkSession)
    )
    candidates = bloom_filter.passing(df, df[key]) if bloom_filter else df
    return (
        skew_join(candidates, lookup, key, salt)
        if salt
        else candidates.join(lookup, key)
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt: Column | str,
    how: str = "inner",
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join a DataFrame with a possibly skewed join key to a materialized lookup table with unique keys.

    A small `lookup` is broadcast. Otherwise its `fanout` column gives the number of matching rows per key. A hot key's
    rows are spread over as many tasks as needed by hashing `salt`, and its lookup row is replicated for each.
    """
    lookup_values = lookup.drop("fanout")
    if is_broadcastable(lookup, extra_bytes):
        return df.join(F.broadcast(lookup_values), key, how)
    tasks_per_key = lookup.select(
        key, F.ceil(F.col("fanout") / piece_rows(lookup.sparkSession)).alias("_tasks")
    )
    hot_keys = (
        tasks_per_key.where("_tasks > 1")
        .orderBy(F.desc("_tasks"), key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(materialize(hot_keys, "crowded-keys"))
    num_salts = F.coalesce("_tasks", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt), num_salts)
    )
    replicated = lookup_values.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_tasks")
        .join(replicated.drop("_tasks"), [key, "_salt"], how)
        .drop("_salt")
    )


def anti_join_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose `doc_key` is a `key` in the materialized table `excluded`, preserving all columns.

    If there are too many keys to broadcast, only rows that pass a Bloom filter on those keys are shuffled.
    """
    excluded_keys = excluded.select("key")
    join_condition = doc_key(docs) == excluded_keys["key"]
    if is_broadcastable(excluded_keys):
        return docs.join(F.broadcast(excluded_keys), join_condition, "left_anti")
    bloom_filter = BloomFilter.of(
        excluded_keys, "key", _get_broadcast_threshold(docs.sparkSession)
    )
    if bloom_filter is None:
        return docs.join(excluded_keys, join_condition, "left_anti")
    false_positives = bloom_filter.passing(docs, doc_key(docs)).join(
        excluded_keys, join_condition, "left_anti"
    )
    return bloom_filter.stopped(docs, doc_key(docs)).union(false_positives)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_OPTION, str(DEFAULT_BROADCAST_BYTES)))


def _doc_id_as_long(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long")


def _text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))
