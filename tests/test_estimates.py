"""Tests that approximate reports stay within their error bounds relative to exact results."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from barsignals.plans.bars import active_ticker_counts, feed_delay_quantiles
from barsignals.plans.board import stoch_k_quantiles
from tests.support import INF, NAN, query_duckdb, collect_tuples, write_tables


@pytest.fixture(scope="module")
def busy_market(tmp_path_factory) -> str:
    """Write a dataset with enough rows per group to force the sketches to approximate."""
    rng, ticks = random.Random(17), []
    for trade_id in range(90_000):
        traded_at = datetime(2025, 3, 30, 23) + timedelta(seconds=rng.uniform(0, 7200))
        ticker = rng.choice(["HOT.NS", f"T{rng.randrange(40_000)}.NS", None])
        received_at = traded_at + timedelta(seconds=rng.expovariate(1 / 600) - 5)
        ticks.append(
            {
                "trade_id": trade_id,
                "ticker": ticker,
                "traded_at": traded_at,
                "received_at": received_at,
            }
        )
    values = [
        *(round(rng.uniform(0, 100), 2) for _ in range(30_000)),
        *[0.0, 100.0, None, NAN, INF] * 2_000,
    ]
    signals = [
        {"ticker": f"T{n}", "trade_date": date(2025, 3, 1 + n % 3), "stoch_k": k}
        for n, k in enumerate(values)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy-market"),
        trade_ticks=ticks + ticks[:500],
        daily_signals=signals,
    )


@pytest.fixture(params=["odd_market", "busy_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimates, quantiles, sorted_values: list[float], error: float
) -> None:
    tolerance = error * len(sorted_values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_stoch_k_quantiles_are_within_rank_error(spark, market):
    exact_sql = "SELECT trade_date, list_sort(list(stoch_k)) FROM daily_signals WHERE isfinite(stoch_k) GROUP BY ALL"
    values_by_day = dict(collect_tuples(query_duckdb(market, exact_sql)))
    result = collect_tuples(stoch_k_quantiles(spark, market))
    assert {day: count for day, count, *_ in result} == {
        day: len(values) for day, values in values_by_day.items()
    }
    for day, _, *estimates in result:
        assert_within_rank_error(
            estimates, [0.1, 0.25, 0.5, 0.75, 0.9], values_by_day[day], error=0.01
        )


def test_feed_delay_quantiles_are_within_rank_error(spark, market):
    exact_sql = """
        SELECT ticker, list_sort(list((epoch_us(received_at) - epoch_us(traded_at)) / 1e6))
        FROM (SELECT DISTINCT * FROM trade_ticks) WHERE ticker IS NOT NULL AND traded_at IS NOT NULL GROUP BY ALL"""
    delays = dict(collect_tuples(query_duckdb(market, exact_sql)))
    result = collect_tuples(feed_delay_quantiles(spark, market))
    assert len(result) == len(delays)
    for ticker, trade_count, late_count, *estimates in result:
        assert (trade_count, late_count) == (
            len(delays[ticker]),
            sum(delay > 1800 for delay in delays[ticker]),
        )
        assert_within_rank_error(
            estimates, [0.5, 0.9, 0.99], delays[ticker], error=0.001
        )


def test_active_ticker_counts_are_within_tolerance(spark, market):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT ticker, time_bucket(INTERVAL 15 MINUTE, traded_at) AS bar_ts
            FROM trade_ticks WHERE ticker IS NOT NULL AND traded_at IS NOT NULL)
        SELECT bar_ts, count(*),
               (SELECT count(DISTINCT ticker) FROM seen e WHERE e.bar_ts BETWEEN s.bar_ts::DATE AND s.bar_ts)
        FROM seen s GROUP BY bar_ts ORDER BY bar_ts"""
    estimates = sorted(collect_tuples(active_ticker_counts(spark, market)))
    for (bar_ts, *approx_counts), (expected_ts, *exact_counts) in zip(
        estimates, collect_tuples(query_duckdb(market, exact_sql)), strict=True
    ):
        assert bar_ts == expected_ts and approx_counts == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
