"""Tests for upserts into the signals table, backed by files or an in-process database."""

from datetime import date, datetime

import pytest
from barsignals.sources import layouts
from barsignals.streaming.signals import stream_signal_upsert
from tests.support import NAN, collect_tuples, write_tables

DAY = date(2025, 3, 31)
EXISTING_ROWS = [
    {"ticker": ticker, "trade_date": DAY, "price": 1.0}
    for ticker in ("KEPT.NS", "SENT.NS")
]


def make_signal_batches(
    *rows: tuple[int, str | None, float | None], first_id: int = 0
) -> list[dict]:
    return [
        {"row_id": row_id, "batch_id": batch_id, "ticker": ticker, "price": price}
        | {"trade_date": DAY, "sent_at": datetime(2025, 3, 31, 18)}
        for row_id, (batch_id, ticker, price) in enumerate(rows, first_id)
    ]


def collect_prices_and_update_flags(signals_df) -> list[tuple]:
    return sorted(
        collect_tuples(
            signals_df.selectExpr("ticker", "price", "updated_at IS NOT NULL")
        )
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    pending_rows = make_signal_batches(
        (1, "SENT.NS", 2.0), (1, "SENT.NS ", 3.0), (2, None, 4.0), (2, "SENT.NS", NAN)
    )
    return write_tables(
        tmp_path / "in", daily_signals=EXISTING_ROWS, signal_batches=pending_rows
    )


EXPECTED_UPSERTED_ROWS = [
    ("KEPT.NS", 1.0, False),
    ("SENT.NS", None, True),
    ("SENT.NS ", 3.0, False),
]


@pytest.mark.parametrize("job", [stream_signal_upsert])
def test_upsert_keeps_latest_row_and_quarantines_null_keys_once(
    spark, data_dir, tmp_path, job
):
    job(spark, data_dir, str(tmp_path))
    assert (
        collect_prices_and_update_flags(layouts.SIGNALS.within(spark, tmp_path).read())
        == EXPECTED_UPSERTED_ROWS
    )
    rerun_df = job(spark, data_dir, str(tmp_path))
    assert sorted(collect_tuples(rerun_df.select("ticker", "price"))) == [
        row[:2] for row in EXPECTED_UPSERTED_ROWS
    ]
    assert collect_tuples(
        layouts.REJECTED_SIGNALS.within(spark, tmp_path).read().select("row_id")
    ) == [(2,)]
