"""A stream's result doesn't depend on how its input is cut, where it is stopped, or what it keeps cached."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from barsignals.catalog import get_all_jobs, parameters
from barsignals.sources import layouts
from barsignals.sources.tables import Table
from barsignals.streaming.runner import Pace
from tests.odd_market import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_definition,
    add_input_file,
    new_session,
    run_concurrently,
    write_tables,
)

JOBS = get_all_jobs()
INPUT_TABLES_BY_JOB = {
    "stream_bars_15m": ["trade_ticks"],
    "stream_bar_files": ["bar_files"],
    "stream_screen_refresh": ["daily_bars", "intraday_bars"],
    "stream_signal_upsert": ["signal_batches"],
    "stream_top_picks": ["signal_batches"],
    "stream_signal_alerts": ["signal_batches"],
    "stream_macd": ["intraday_bars"],
    "stream_live_verdicts": ["trade_ticks"],
    "stream_index_pulse": ["index_quotes"],
}
ORDER_INDEPENDENT_TABLES = ("bar_files", "index_quotes")
FAILING_BATCH_ID = 1


def pieces(table: str, rows: list[dict]) -> list[list[dict]]:
    """Three uneven pieces. Where rows have copies, the first cut runs between a row and its copy."""
    if table in ORDER_INDEPENDENT_TABLES:
        rows = random.Random(4).sample(rows, len(rows))
    half = len(rows) // 2
    first_cut = next(
        (at for at in range(half, len(rows)) if rows[at] is rows[at - 1]), half
    )
    return [
        rows[start:end]
        for start, end in pairwise([0, first_cut, len(rows) - 4, len(rows)])
    ]


@pytest.fixture(scope="module")
def stops_after_every_write():
    """In one micro-batch, every stream is stopped right after each table that it has changed."""
    publish = Table._publish

    def publish_and_stop(table, folders, step):
        publish(table, folders, step)
        if step is not None and step.number == FAILING_BATCH_ID:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_and_stop)
        yield


@pytest.fixture(scope="module")
def lost_caches(spark):
    """Whatever a job caches has to be computed again, as after the loss of an executor."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "persist", lambda rows: rows)
        yield


@pytest.fixture(scope="module")
def troubled_runs(
    request, spark, tmp_path_factory, stops_after_every_write, lost_caches
):
    root = tmp_path_factory.mktemp("streams")

    def run(name: str):
        session = new_session(spark, {})
        data_dir = root / name / "in"
        stops = 0
        market = make_edge_case_tables()
        tables = {
            table: pieces(table, rows) if table in INPUT_TABLES_BY_JOB[name] else [rows]
            for table, rows in market.items()
        }
        for arrived in (slice(0, 2), slice(2, None)):
            for table, files in tables.items():
                for rows in files[arrived]:
                    add_input_file(data_dir, table, rows)
            result = None
            while result is None:
                try:
                    result = JOBS[name](
                        session,
                        str(data_dir),
                        str(root / name / "out"),
                        pace=Pace(files_per_batch=1),
                    )
                except StreamingQueryException as error:
                    stops += 1
                    if Stopped.__name__ not in str(error) or stops > 5:
                        raise
        return result, stops

    yield from run_concurrently(request, run)


def test_a_stream_that_keeps_running_publishes_files_as_they_land(
    spark, odd_market, tmp_path
):
    session = new_session(spark, {})
    market = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path, world_indices=market["world_indices"])

    def published(version: int) -> Table:
        deadline = time.monotonic() + 120
        while (
            table := layouts.LIVE_PULSE.within(spark, output_dir)
        ).commit.version < version:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)
        return table

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            JOBS["stream_index_pulse"],
            session,
            data_dir,
            output_dir,
            Pace(every="1 second"),
        )
        try:
            assert published(1).read().isEmpty()
            add_input_file(tmp_path, "index_quotes", market["index_quotes"])
            assert (
                assert_matches_definition(
                    published(2).read(), "stream_index_pulse", odd_market
                )
                > 0
            )
        finally:
            for query in session.streams.active:
                query.stop()
