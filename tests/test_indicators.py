"""Tests for per-bar and last-bar indicators against a pandas reference implementation."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from barsignals.functions.recurrences import ALL_INDICATORS, MACD
from barsignals.operators.history import History
from barsignals.operators.indicators import (
    INDICATOR_COLUMNS,
    with_all_indicators,
    with_emas,
    with_macd,
)
from barsignals.operators.last_bar import (
    advance_states,
    compute_latest_values,
    with_indicator_values,
)
from barsignals.operators.series import Series
from barsignals.operators.skew import CHUNK_ROWS_OPTION
from barsignals.sources.scratch import materialize
from tests import plain_indicators
from tests.support import assert_same_rows, make_df, new_session, collect_tuples

BAR_SCHEMA = "ticker string, bar_ts timestamp_ntz, close double, volume bigint"
# Series lengths at and just below the point where an indicator produces its first value.
EDGE_CASE_LENGTHS = (
    1,
    2,
    3,
    14,
    15,
    25,
    26,
    29,
    30,
    31,
    32,
    33,
    34,
    254,
    255,
    256,
    700,
)
# Maps each mode to (maximum series length, rows per chunk).
EXECUTION_MODES = {
    "at once": (500, "100000"),
    "in blocks": (20_000, "100000"),
    "in pieces": (20_000, "1000"),
}


@pytest.fixture(scope="module")
def expected() -> pd.DataFrame:
    """Return typical and edge case price series with their reference indicator values."""
    rng = np.random.default_rng(3)

    def make_random_walk(num_bars: int, start: float = 100.0) -> np.ndarray:
        return np.round(start * np.exp(np.cumsum(rng.normal(0, 0.01, num_bars))), 2)

    closes = {
        f"WALK{num_bars}": make_random_walk(num_bars)
        for num_bars in (*EDGE_CASE_LENGTHS, 12_000)
    } | {
        "COSTLY": make_random_walk(400, start=120_000),
        "FLAT": np.full(300, 51.35),
        "RISING": np.arange(1.0, 301),
        "ZEROS": np.where(np.arange(300) % 70 == 69, 0, make_random_walk(300)),
        "WAKING": np.concatenate([np.full(280, 100.0), make_random_walk(20)]),
        "HALTED": np.pad(make_random_walk(100), (0, 1_500), mode="edge"),
    }
    frames = []
    for ticker, prices in closes.items():
        timestamps = pd.date_range(
            datetime(2025, 3, 1), periods=len(prices), freq="15min"
        )
        bars = pd.DataFrame(
            {
                "ticker": ticker,
                "bar_ts": timestamps,
                "close": prices,
                "bars": len(prices),
            }
        )
        bars["volume"] = rng.integers(0, 4, len(prices))
        frames.append(
            bars.join(
                plain_indicators.compute_all_indicators(bars["close"], bars["volume"])
            )
        )
    return pd.concat(frames, ignore_index=True)


def make_history(spark, bars: pd.DataFrame) -> History:
    shuffled = bars.sample(frac=1, random_state=1).to_dict("records")
    return History(make_df(spark, BAR_SCHEMA, shuffled), ("ticker",), ("bar_ts",))


def rows(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    selected_pdf = pdf[list(columns)].astype(object)
    return list(selected_pdf.where(selected_pdf.notna(), None).itertuples(index=False))


@pytest.mark.parametrize("way", EXECUTION_MODES)
def test_per_bar_indicators_match_pandas(spark, expected, way):
    max_length, chunk_rows = EXECUTION_MODES[way]
    bars = expected[expected["bars"] <= max_length]
    columns = ("ticker", "bar_ts", *INDICATOR_COLUMNS)
    result = make_history(
        new_session(spark, {CHUNK_ROWS_OPTION: chunk_rows}), bars
    ).select(with_all_indicators, *columns)
    assert_same_rows(collect_tuples(result), rows(bars, *columns))


@pytest.mark.parametrize("length", [2, 3, 50, 1000])
def test_custom_length_emas_match_pandas(spark, expected, length):
    bars = expected[expected["ticker"] == "WALK12000"]
    result = make_history(spark, bars).select(
        lambda series: with_emas(series, [length]), "bar_ts", f"ema_{length}"
    )
    ema_pdf = bars.assign(ema=plain_indicators.ema(bars["close"], length))
    assert_same_rows(collect_tuples(result), rows(ema_pdf, "bar_ts", "ema"))


def test_last_bar_indicators_match_pandas(spark, expected):
    last_bars = expected.groupby("ticker").tail(1)
    result = compute_latest_values(make_history(spark, expected))
    assert_same_rows(
        collect_tuples(result),
        rows(last_bars, "ticker", "bar_ts", "bars", "close", *INDICATOR_COLUMNS),
    )


def test_last_bar_macd_from_chunk_sums_matches_pandas(spark, expected):
    last_bars = expected.groupby("ticker").tail(1)
    result = compute_latest_values(
        make_history(new_session(spark, {CHUNK_ROWS_OPTION: "30"}), expected), [MACD]
    )
    assert_same_rows(
        collect_tuples(result),
        rows(last_bars, "ticker", "bar_ts", "bars", "close", *MACD.readings),
        1e-9,
    )


def test_supports_custom_key_and_order_columns_and_numeric_types(spark, expected):
    bars = expected[expected["ticker"] == "WALK700"]
    columns = (
        "ticker AS symbol",
        "bar_ts AS time",
        "CAST(close AS DECIMAL(9, 2))",
        "int(volume)",
        "'main' AS venue",
    )
    history = History(
        make_history(spark, bars).rows.selectExpr(*columns),
        keys=("symbol",),
        order=("time",),
    )
    assert_same_rows(
        collect_tuples(history.select(with_macd, "time", "macd_red")),
        rows(bars, "bar_ts", "macd_red"),
    )
    assert_same_rows(
        collect_tuples(compute_latest_values(history).select(*INDICATOR_COLUMNS)),
        rows(bars.tail(1), *INDICATOR_COLUMNS),
    )


def test_saved_states_can_be_advanced_by_any_number_of_bars(spark, expected):
    states_df = Series(
        make_history(spark, expected).rows, ("ticker",), ("bar_ts",)
    ).packed(["close", "volume"])
    for start, count in [(1, 1), (2, 28), (30, 0), (30, 5), (35, 219), (254, 20_000)]:
        advanced_df = advance_states(
            states_df, ALL_INDICATORS, "bar_ts", f"slice(packed, {start}, {count})"
        )
        states_df = materialize(advanced_df, "states")
    result = with_indicator_values(states_df, ALL_INDICATORS).select(
        "ticker", "bar_ts", "bars", *INDICATOR_COLUMNS
    )
    assert_same_rows(
        collect_tuples(result),
        rows(expected.groupby("ticker").tail(1), *result.columns),
    )
