"""Edge case tests for rounding, signal labels, rules and date ranges."""

import random
from datetime import date

import numpy as np
import pytest

from barsignals import Settings
from barsignals.functions import rules
from barsignals.functions.numbers import round_to_cents
from barsignals.operators.calendar import DateRange
from tests.support import NAN, make_df, collect_tuples

RULE_SCHEMA = "stoch_k double, macd_black double, macd_red double, nvi_black double, nvi_red double"


def make_rounding_edge_cases() -> list[float]:
    rng = random.Random(5)
    edge_cases = [
        0.125,
        0.375,
        1.005,
        2.675,
        1234.565,
        -0.004,
        0.0,
        80.0,
        1e7,
        1e-4,
        12_345_678.9,
    ]
    return edge_cases + [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 9), 3) for _ in range(500)
    ]


def evaluate_column(spark, numbers, column) -> list:
    return [
        value
        for (value,) in collect_tuples(
            make_df(spark, "x double", zip(numbers)).select(column)
        )
    ]


def test_round_to_cents_matches_numpy(spark):
    numbers = make_rounding_edge_cases()
    assert evaluate_column(spark, numbers, round_to_cents("x")["x"]) == list(
        np.round(numbers, 2)
    )


def test_round_to_cents_normalizes_negative_zero(spark):
    assert str(evaluate_column(spark, [-0.004], round_to_cents("x")["x"])) == "[0.0]"


def test_rules_use_strict_comparisons_and_do_not_match_missing_values(spark):
    buy = (39.99, 1.0, 0.0, 101.0, 100.0)
    sell = (75.01, 0.0, 1.0, 100.0, 101.0)
    boundary_rows = [
        (40.0, *buy[1:]),
        (75.0, *sell[1:]),
        (5.0, 1.0, 1.0, 101.0, 100.0),
        (95.0, 0.0, 1.0, 100.0, 100.0),
    ]
    incomplete_rows = [
        (*row[:i], missing, *row[i + 1 :])
        for row in (buy, sell)
        for i in range(5)
        for missing in (None, NAN)
    ]
    labels_df = make_df(
        spark, RULE_SCHEMA, [buy, sell, *boundary_rows, *incomplete_rows]
    ).select(rules.get_signal_label())
    assert collect_tuples(labels_df) == [("REBOUND",), ("COLLAPSE",)] + [("NONE",)] * 24


def test_thresholds_come_from_settings(spark):
    df = make_df(spark, RULE_SCHEMA, [(45.0, 1.0, 0.0, 101.0, 100.0)])
    assert (
        df.select(rules.get_signal_label(Settings(buy_below=50))).first()[0]
        == "REBOUND"
    )


@pytest.mark.parametrize(
    ("day", "months", "start"),
    [
        (date(2025, 9, 22), 36, date(2022, 9, 22)),
        (date(2025, 3, 31), 1, date(2025, 2, 28)),
        (date(2024, 2, 29), 36, date(2021, 2, 28)),
        (date(2025, 1, 15), 1, date(2024, 12, 15)),
        (date.min, 36, date.min),
        (date.max, 1, date(9999, 11, 30)),
    ],
)
def test_lookback_uses_calendar_months_and_inclusive_bounds(day, months, start):
    date_range = DateRange.looking_back(day, months)
    assert (
        date_range == DateRange(start, day)
        and start in date_range
        and day in date_range
    )
