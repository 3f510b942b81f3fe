"""Tests that indicators on series spanning a few blocks avoid redundant work and match per-block window results."""

import math
import re

import pytest
from pyspark.sql import DataFrame

from barsignals.operators.indicators import INDICATOR_COLUMNS, with_all_indicators
from barsignals.operators.series import Series
from tests.support import make_df, collect_tuples


def compute_indicators(spark, count: int, most_rows: int | None) -> DataFrame:
    # Synthetic prices: a sine wave, plus variants with extreme outliers, missing values and a constant segment.
    overrides = {
        "PLAIN": {},
        "ABSURD": {130: 1e250, 499: 1e308},
        "HOLES": {7: None, 499: 0.0, 500: None},
    }
    overrides["FLAT"] = dict.fromkeys(range(300, 1_900), 7.0)
    bars = [
        (ticker, n, overrides[ticker].get(n, 100 + 5 * math.sin(n / 7)), n % 5)
        for ticker in overrides
        for n in range(count)
    ]
    df = make_df(spark, "ticker string, n int, close double, volume bigint", bars)
    series = Series(df, ("ticker",), ("n",), most_rows)
    return with_all_indicators(series).rows.select("ticker", "n", *INDICATOR_COLUMNS)


def test_six_years_of_daily_bars_use_one_sort_and_no_duplicate_windows(spark, capsys):
    compute_indicators(spark, count=3, most_rows=1_500).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) == 1
    assert (plan.count("lag(stoch_raw"), plan.count("count(rsi_14")) == (4, 1)


@pytest.mark.parametrize("count", [0, 500, 501, 2_500, 2_501])
def test_results_are_identical_with_and_without_length_bound(spark, count):
    bounded_rows, unbounded_rows = (
        sorted(collect_tuples(compute_indicators(spark, count, max_rows)))
        for max_rows in (count, None)
    )
    assert bounded_rows == unbounded_rows and len(bounded_rows) == 4 * count
