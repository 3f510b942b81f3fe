"""Tests that the number of tasks used to upsert a backlog of bars scales with its size."""

import pyarrow.parquet as pq

from barsignals.sources import layouts
from barsignals.sources.tables import WriterStep
from barsignals.streaming.screen import _upsert_versions
from tests.support import collect_tuples


def test_upsert_partitions_backlog_by_row_count_and_keeps_latest_version(
    spark, tmp_path, monkeypatch
):
    def make_bars(count: int, row_id: int):
        key_exprs = (
            "string(id DIV 10) AS ticker",
            "DATE'2025-01-01' + int(id % 10) AS bar_date",
        )
        return spark.range(count).selectExpr(
            *key_exprs, f"{row_id}D AS close", "1L AS volume", f"{row_id}L AS row_id"
        )

    monkeypatch.setattr("barsignals.operators.skew.MIN_TASK_ROWS", 10)
    monkeypatch.setattr("barsignals.operators.skew.MAX_TASK_ROWS", 1_000)
    table = layouts.DAILY_DELIVERIES.within(spark, tmp_path)
    _upsert_versions(
        table, make_bars(30_000, 2).union(make_bars(500, 3)), WriterStep("feed", 0)
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 1_500
    )
    _upsert_versions(
        table, make_bars(100, 4).union(make_bars(30_010, 1)), WriterStep("feed", 1)
    )
    assert sorted(collect_tuples(table.read().groupBy("close").count())) == [
        (1, 10),
        (2, 29_500),
        (3, 400),
        (4, 100),
    ]
