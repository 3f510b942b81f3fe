"""Table writes are atomic."""

import pyarrow.parquet as pq
import pytest
from barsignals.sources.tables import ConcurrentWriteError, Layout, WriterStep
from tests.support import make_df, collect_tuples

AMOUNTS_SCHEMA = "year int, name string, amount int"
AMOUNTS_LAYOUT = Layout("amounts", AMOUNTS_SCHEMA, key=("year", "name"), period="year")
INITIAL_ROWS = [(2024, "a", 1), (2025, "a", 2), (2025, "b", 3)]


@pytest.fixture
def table(spark, tmp_path):
    return AMOUNTS_LAYOUT.within(spark, tmp_path).replace(
        make_df(spark, AMOUNTS_SCHEMA, INITIAL_ROWS)
    )


def read_stored_rows(spark, base_dir) -> list[tuple]:
    """Reopen the table and return its sorted rows, as another process would see them."""
    return sorted(collect_tuples(AMOUNTS_LAYOUT.within(spark, base_dir).read()))


def test_replayed_step_is_idempotent_across_restarts(spark, table, tmp_path):
    for step_number in (0, 0, 1):
        AMOUNTS_LAYOUT.within(spark, tmp_path).append(
            make_df(spark, AMOUNTS_SCHEMA, [(2026, "c", step_number)]),
            WriterStep("feed", step_number),
        )
    assert read_stored_rows(spark, tmp_path) == [
        *INITIAL_ROWS,
        (2026, "c", 0),
        (2026, "c", 1),
    ]


def test_second_concurrent_writer_fails(spark, table, tmp_path):
    AMOUNTS_LAYOUT.within(spark, tmp_path).append(
        make_df(spark, AMOUNTS_SCHEMA, [(2026, "c", 4)])
    )
    with pytest.raises(ConcurrentWriteError):
        table.replace(make_df(spark, AMOUNTS_SCHEMA, []))
    assert read_stored_rows(spark, tmp_path) == [*INITIAL_ROWS, (2026, "c", 4)]


def test_repeated_appends_trigger_compaction_and_leave_old_folders_unused(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("barsignals.sources.tables.MAX_FOLDERS", 2)
    appended_rows = [(2026, "c", amount) for amount in range(3)]
    for row in appended_rows:
        assert table.unused_folders() == []
        table.append(make_df(spark, AMOUNTS_SCHEMA, [row]))
    assert len(table.unused_folders()) == 2
    assert read_stored_rows(spark, tmp_path) == INITIAL_ROWS + appended_rows
