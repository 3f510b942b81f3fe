"""Test helpers for writing small input tables and comparing results."""

import math
import os
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from barsignals.definitions import build_sql_definition
from barsignals.operators.skew import CHUNK_ROWS_OPTION
from barsignals.sources.schemas import INPUT_SCHEMAS

NAN, INF = math.nan, math.inf
# Treat any series with more than 150 rows as skewed, splitting it across several range partitions.
SMALL_CHUNK_CONF = {
    CHUNK_ROWS_OPTION: "150",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(Exception):
    """Raised to simulate a job failing mid-run."""


def new_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with its own configuration on the same SparkContext."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable[..., object]
) -> Iterator[dict[tuple, Future]]:
    """Submit `func` with the parameters of each selected test that uses the calling fixture, and yield the futures.

    On small tables, single-threaded query planning dominates, so several concurrent jobs take little longer than one.
    """
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {tuple(params.values()): pool.submit(func, **params) for params in param_sets}
    pool.shutdown(cancel_futures=True)


def make_arrow_table(ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def add_input_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to an input table, with a later modification time than its existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(INPUT_SCHEMAS[table_name], rows), temp_path)
    os.utime(temp_path, (time.time() + part_number,) * 2)
    temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, leaving unspecified ones empty, and return the data directory."""
    for table_name in INPUT_SCHEMAS:
        add_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order, comparing floats within `tolerance`. NaN never matches."""

    def sort_key(row: Sequence) -> tuple:
        return [
            str(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ], str(row)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
        return left == right

    actual, expected = sorted(map(tuple, actual), key=sort_key), sorted(
        map(tuple, expected), key=sort_key
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first\n  got    {mismatches[0][0]}\n  wanted {mismatches[0][1]}"
    assert [len(row) for row in actual] == [len(row) for row in expected]


def assert_matches_definition(
    result_df: DataFrame, job_name: str, data_dir: str
) -> int:
    """Assert that a job's result matches its SQL definition, and return the row count."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, build_sql_definition(job_name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    return actual.num_rows
