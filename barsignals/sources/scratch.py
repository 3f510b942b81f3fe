"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barsignals.session import session_options
from barsignals.sources.locations import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_temporary_results: ContextVar[list[Location] | None] = ContextVar(
    "temporary_results", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A path that nothing has used yet, inside the shared folder that the cluster names in spark.checkpoint.dir."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barsignals-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/barsignals/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path for a trial run."""
    return new_scratch_dir(spark, "output") if output_dir is None else str(output_dir)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates its lineage and gives Spark accurate size statistics, so it is broadcast only if it is small.
    """
    return _materialize(_temporary_results.get(), rows, purpose)


@contextmanager
def temporary_results() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the files that `materialize` writes in this context on exit, so long-running jobs don't leak them.

    Lazy DataFrames may depend on these files, so consume them inside the context. Yields a variant of `materialize`
    for results that must outlive the context; those are owned by the enclosing context.
    """
    materialize_in_parent = partial(_materialize, _temporary_results.get())
    temp_dirs: list[Location] = []
    token = _temporary_results.set(temp_dirs)
    try:
        yield materialize_in_parent
    finally:
        _temporary_results.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within this context. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # By default a cached plan keeps all shuffle partitions, even near-empty ones, so writes produce many small files.
    with session_options(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize(
    written: list[Location] | None, rows: DataFrame, purpose: str
) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_dir(spark, purpose)
    if written is not None:
        written.append(Location(spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
