"""Tests for rank correlation: correctness against pandas and shuffle volume."""

import random

import pandas as pd

from barsignals.operators.rank_correlation import spearman
from barsignals.plans.loading import load_daily_and_intraday_bars
from barsignals.plans.research import indicator_rank_correlation
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    count_shuffled_rows,
    collect_tuples,
)


def test_spearman_uses_pairwise_complete_observations(spark):
    rng = random.Random(3)
    values = [None, NAN, -1.5, 0.0, 2.0, 7.0]
    rows = [(n % 2, *rng.choices(values, k=3), 1.0, None) for n in range(200)]
    input_df = make_df(
        spark,
        "day int, gain double, a double, b double, flat double, unknown double",
        rows,
    )
    expected = [
        (
            day,
            column,
            len(complete_pairs),
            None if column == "flat" else complete_pairs.corr("spearman").iloc[0, 1],
        )
        for day, group in pd.DataFrame(rows, columns=input_df.columns).groupby("day")
        for column in ("a", "b", "flat")
        for complete_pairs in [group[[column, "gain"]].dropna()]
    ]
    assert_same_rows(
        collect_tuples(spearman(input_df, ["day"], input_df.columns[2:])), expected
    )


def test_bars_are_shuffled_once_by_ticker_and_once_by_time(spark, odd_market):
    num_bars = sum(
        history.rows.count()
        for history in load_daily_and_intraday_bars(spark, odd_market)
    )
    assert (
        0
        < count_shuffled_rows(indicator_rank_correlation(spark, odd_market))
        <= 2 * num_bars
    )
