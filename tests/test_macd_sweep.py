"""Tests that the MACD length sweep keeps generated code small and matches its SQL definition on edge case bars."""

import math
import re
from datetime import datetime, timedelta

import pytest

from barsignals.operators.skew import DEFAULT_CHUNK_ROWS, CHUNK_ROWS_OPTION
from barsignals.plans.research import MACD_CANDIDATES, macd_length_sweep
from tests.support import (
    NAN,
    SMALL_CHUNK_CONF,
    assert_matches_definition,
    new_session,
    write_tables,
)

START = datetime(2025, 3, 1)
# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8_000


def make_sine_wave(count: int) -> list[float]:
    return [100 + 5 * math.sin(n / 7) for n in range(count)]


def make_bar_deliveries(*series: tuple[str | None, list[float | None]]) -> list[dict]:
    """Build synthetic bars from (ticker, closes) pairs. Repeating a ticker revises its earliest bars."""
    indexed_closes = [
        (ticker, n, close)
        for ticker, closes in series
        for n, close in enumerate(closes)
    ]
    defaults = dict.fromkeys(("open_px", "high_px", "low_px", "volume"), 1)
    return [
        {
            "row_id": row_id,
            "ticker": ticker,
            "bar_ts": START + timedelta(minutes=15 * n),
            "close_px": close,
        }
        | defaults
        for row_id, (ticker, n, close) in enumerate(indexed_closes)
    ]


@pytest.mark.parametrize(
    ("lengths", "piece_rows"),
    [
        *(([num_bars], DEFAULT_CHUNK_ROWS) for num_bars in (100, 700, 1_600, 3_000)),
        ([200], 150),
        ([700, 1_600], 1_500),
    ],
)
def test_generated_methods_stay_within_jit_limit(
    spark, tmp_path, capsys, lengths, piece_rows
):
    session = new_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", CHUNK_ROWS_OPTION: str(piece_rows)},
    )
    data_dir = write_tables(
        tmp_path,
        intraday_bars=make_bar_deliveries(
            *((f"A{num_bars}.NS", make_sine_wave(num_bars)) for num_bars in lengths)
        ),
    )
    macd_length_sweep(session, data_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_LIMIT
    )


def test_block_sort_runs_before_ema_columns_widen_rows(spark, tmp_path, capsys):
    macd_length_sweep(
        spark,
        write_tables(
            tmp_path, intraday_bars=make_bar_deliveries(("A.NS", make_sine_wave(1_600)))
        ),
    ).explain()
    _, sort_input_plan = re.split(
        r"Sort \[ticker[^,]*, _block", capsys.readouterr().out
    )
    assert "sum(" not in sort_input_plan


@pytest.mark.parametrize("options", [{}, SMALL_CHUNK_CONF])
def test_sweep_matches_sql_definition_on_edge_case_bars(spark, tmp_path, options):
    bars = make_bar_deliveries(
        ("LONG.NS", make_sine_wave(700)),
        ("LONG.NS", [90.0, None, NAN, 0.0] * 15),
        ("SEEDING.NS", make_sine_wave(30)),
        ("FLAT.NS", [7.0] * 60),
        ("", [1.0]),
        ("BROKEN.NS", [None, NAN]),
        (None, [None]),
    )
    data_dir = write_tables(tmp_path, intraday_bars=bars + bars[:50])
    result = macd_length_sweep(new_session(spark, options), data_dir)
    assert assert_matches_definition(result, "macd_length_sweep", data_dir) == 4 * len(
        MACD_CANDIDATES
    )
