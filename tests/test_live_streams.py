"""Tests for streaming jobs: reads per micro-batch, change detection while running, and logging."""

import os
from datetime import datetime, timedelta
from functools import partial

import pytest

from barsignals import Settings
from barsignals.sources import layouts
from barsignals.sources.schemas import INPUT_SCHEMAS
from barsignals.sources.signals import latest_signals, signals_version
from barsignals.sources.tables import Table
from barsignals.streaming.bars import stream_bars_15m
from barsignals.streaming.momentum import stream_live_verdicts, stream_macd
from barsignals.streaming.runner import Pace
from barsignals.streaming.screen import stream_screen_refresh
from tests.support import (
    make_df,
    add_input_file,
    new_session,
    collect_tuples,
    write_tables,
)

NOON = datetime(2025, 3, 3, 12)
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def make_trade(trade_id: int, days: int, ticker: str = "A.NS") -> tuple:
    return (
        trade_id,
        ticker,
        NOON + timedelta(days),
        float(trade_id),
        1,
        NOON + timedelta(days),
    )


def make_bar(row_id: int, days: int = 0) -> dict:
    bar_ts = NOON + timedelta(days)
    prices = dict.fromkeys(("open_px", "high_px", "low_px", "close_px", "adj_close"), 1)
    return {
        "row_id": row_id,
        "ticker": "A.NS",
        "bar_ts": bar_ts,
        "bar_date": bar_ts.date(),
        "volume": 1,
    } | prices


def signal_rows(days: int, stoch_k: float) -> list[dict]:
    return [
        {"ticker": t, "trade_date": NOON.date() + timedelta(days), "stoch_k": stoch_k}
        for t in ("A.NS", "B.NS")
    ]


@pytest.fixture
def session(spark):
    return new_session(spark, {"spark.sql.shuffle.partitions": "1"})


@pytest.fixture
def periods_read(monkeypatch) -> dict[str, list[list[str]]]:
    """Record the stored periods selected by each `Table.read` call, keyed by table name."""
    original_read, reads_by_table = Table.read, {}

    def spy_read(table, periods=None):
        selected_periods = [
            period for period in table.periods if periods is None or period in periods
        ]
        reads_by_table.setdefault(table.layout.name, []).append(selected_periods)
        return original_read(table, periods)

    monkeypatch.setattr(Table, "read", spy_read)
    return reads_by_table


@pytest.mark.parametrize(
    ("job", "table", "files"),
    [
        (
            stream_macd,
            "intraday_bars",
            [[make_bar(5)], [make_bar(3), make_bar(5), make_bar(6)]],
        ),
        (
            stream_bars_15m,
            "trade_ticks",
            [[make_trade(2, days=1)], [make_trade(3, days=1)], [make_trade(1, days=0)]],
        ),
    ],
)
def test_skipped_out_of_order_rows_are_logged(
    session, tmp_path, caplog, job, table, files
):
    for rows in files:
        add_input_file(tmp_path, table, rows)
    job(session, str(tmp_path), pace=ONE_FILE_PER_BATCH)
    assert [message[:19] for message in caplog.messages] == ["1 rows were skipped"]


def test_live_verdicts_finalize_past_days_and_load_new_signals(
    session, tmp_path, periods_read, monkeypatch
):
    output_dir = str(tmp_path / "out")
    original_merge = Table.merge
    verdict_merges = []

    def merge_and_simulate_nightly_run(table, rows, combine, step):
        merge_result = original_merge(table, rows, combine, step)
        if table.layout is layouts.LIVE_VERDICTS:
            verdict_merges.append((merge_result, periods_read["session_bars"][-1]))
        elif step.number == 2:
            layouts.SIGNALS.within(session, output_dir).replace(
                make_df(
                    session,
                    INPUT_SCHEMAS["daily_signals"],
                    signal_rows(days=2, stoch_k=20),
                )
            )
        return merge_result

    monkeypatch.setattr(Table, "merge", merge_and_simulate_nightly_run)
    add_input_file(tmp_path, "intraday_bars", [])
    add_input_file(tmp_path, "daily_signals", signal_rows(days=-1, stoch_k=10))
    for rows in (
        [make_trade(1, 0), make_trade(2, 1, "B.NS"), make_trade(3, 2)],
        [make_trade(4, 2)],
        [make_trade(5, 3)],
    ):
        add_input_file(tmp_path, "trade_ticks", rows)
    result = stream_live_verdicts(
        session, str(tmp_path), output_dir, Settings(min_bars=1), ONE_FILE_PER_BATCH
    )
    assert verdict_merges == [
        (2, ["20250303", "20250304", "20250305"]),
        (1, ["20250305"]),
    ]
    assert sorted(collect_tuples(result.select("ticker", "price", "stoch_k"))) == [
        ("A.NS", 5.0, 20.0),
        ("B.NS", 2.0, 20.0),
    ]


def test_live_verdicts_and_day_finalization_share_one_session_bars_read(
    session, tmp_path, periods_read
):
    output_dir = str(tmp_path / "out")
    ticks = [
        make_trade(1, 0),
        make_trade(2, 1),
        make_trade(3, 2),
        make_trade(4, 2, "B.NS"),
    ]
    data_dir = write_tables(
        tmp_path, trade_ticks=ticks, daily_signals=signal_rows(days=-1, stoch_k=10)
    )
    result = stream_live_verdicts(session, data_dir, output_dir, Settings(min_bars=1))
    assert [day for days in periods_read["session_bars"] for day in days] == [
        "20250303",
        "20250304",
        "20250305",
    ]
    assert sorted(collect_tuples(result.select("ticker", "price"))) == [
        ("A.NS", 3.0),
        ("B.NS", 4.0),
    ]
    states_df = layouts.OPENING_MACD.within(session, output_dir).read()
    assert collect_tuples(states_df.select("ticker", "bars", "price")) == [
        ("A.NS", 2, 2.0)
    ]


def test_live_verdicts_reload_signals_only_when_changed(session, tmp_path, monkeypatch):
    original_merge, events = Table.merge, []

    def merge_and_simulate_signal_delivery(table, rows, combine, step):
        if table.layout is layouts.SESSION_BARS:
            events.append(step.number)
            if step.number == 1:
                add_input_file(
                    tmp_path, "daily_signals", signal_rows(days=0, stoch_k=20)
                )
        return original_merge(table, rows, combine, step)

    def spy_latest_signals(*args):
        events.append("search")
        return latest_signals(*args)

    monkeypatch.setattr(Table, "merge", merge_and_simulate_signal_delivery)
    monkeypatch.setattr(
        "barsignals.streaming.momentum.latest_signals", spy_latest_signals
    )
    data_dir = write_tables(
        tmp_path,
        trade_ticks=[make_trade(1, 0)],
        daily_signals=signal_rows(days=-1, stoch_k=10),
    )
    for rows in ([make_trade(2, 1, "B.NS")], [make_trade(3, 1)]):
        add_input_file(tmp_path, "trade_ticks", rows)
    result = stream_live_verdicts(
        session, data_dir, settings=Settings(min_bars=1), pace=ONE_FILE_PER_BATCH
    )
    assert events == ["search", 0, 1, "search", 2]
    assert sorted(collect_tuples(result.select("ticker", "price", "stoch_k"))) == [
        ("A.NS", 3.0, 20.0),
        ("B.NS", 2.0, 20.0),
    ]


def test_signals_version_changes_when_file_is_created_or_overwritten(session, tmp_path):
    signals_file = tmp_path / "daily_signals.parquet"
    get_version = partial(signals_version, session, tmp_path, tmp_path / "out")
    missing_file_version = get_version()
    signals_file.write_text("one")
    os.utime(signals_file, (0, 0))
    first_version = get_version()
    assert missing_file_version != first_version == get_version()
    signals_file.write_text("two")
    assert get_version() != first_version


def test_live_verdicts_skip_duplicates_invalid_trades_and_empty_files(
    session, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        intraday_bars=[make_bar(1), make_bar(1)],
        daily_signals=signal_rows(days=-1, stoch_k=10),
    )
    # Synthetic invalid trades: a null ticker, an empty ticker, and null trade values.
    invalid_trades = [
        make_trade(5, 2, None),
        make_trade(6, 2, ""),
        (7, "B.NS", None, None, None, NOON + timedelta(2)),
    ]
    for rows in (
        [
            make_trade(2, 0),
            make_trade(3, 1),
            make_trade(3, 1),
            make_trade(4, 2, "B.NS"),
            *invalid_trades,
        ],
        [make_trade(4, 2, "B.NS")],
    ):
        add_input_file(tmp_path, "trade_ticks", rows)
    result = stream_live_verdicts(
        session, data_dir, settings=Settings(min_bars=2), pace=ONE_FILE_PER_BATCH
    )
    assert collect_tuples(result.select("ticker", "bar_ts", "price")) == [
        ("A.NS", NOON + timedelta(1), 3.0)
    ]


def test_screen_refresh_reads_only_periods_within_lookback(
    session, tmp_path, periods_read
):
    for table in ("daily_bars", "intraday_bars"):
        add_input_file(
            tmp_path,
            table,
            [make_bar(0, days=-2000), make_bar(1, days=-100), make_bar(2)],
        )
    assert (
        stream_screen_refresh(
            session, str(tmp_path), settings=Settings(min_bars=1)
        ).count()
        == 1
    )
    assert periods_read["daily_deliveries"][-1] == ["2024", "2025"]
    assert periods_read["intraday_deliveries"][-1] == ["202503"]
