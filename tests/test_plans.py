"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from barsignals.plans import bars, board, indicators, symbols


@pytest.fixture
def plan_of(spark, odd_market, capsys):
    def explain(job) -> str:
        job(spark, odd_market).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        indicators.ema_series,
        indicators.macd_series,
        indicators.stoch_rsi_series,
        indicators.nvi_series,
    ],
)
def test_cleaning_and_all_windows_share_one_shuffle_and_one_sort(plan_of, job):
    plan = plan_of(job)
    assert (nodes(plan, "Exchange"), nodes(plan, "Sort")) == (1, 1)


@pytest.mark.parametrize(
    "job", [bars.feed_delay_quantiles, bars.latest_price_change, bars.corporate_actions]
)
def test_chained_per_ticker_aggregations_share_one_shuffle(plan_of, job):
    assert nodes(plan_of(job), "Exchange") == 1


def test_last_bar_values_use_one_shuffle_and_no_window(plan_of):
    plan = plan_of(indicators.metrics_1d)
    assert (nodes(plan, "Exchange"), nodes(plan, "Window")) == (1, 0)


def test_arrays_are_not_rebuilt_per_element(plan_of):
    assert not re.search(r"\.(close|volume)\[", plan_of(indicators.metrics_1d))


def test_top_buy_uses_top_k_and_predicate_pushdown(plan_of):
    plan = plan_of(board.top_buy)
    assert (
        nodes(plan, "TakeOrderedAndProject") == 1 and "LessThan(stoch_k,40.0)" in plan
    )


@pytest.mark.parametrize(
    "job", [board.top_picks_by_day, board.top_picks_by_list, board.index_pulse]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


def test_only_last_two_bars_per_ticker_are_shuffled(plan_of):
    plan_nodes = re.findall(
        r"\n\(\d+\) Exchange|dense_rank\(.*\), 2, Partial",
        plan_of(bars.latest_price_change),
    )
    assert ["Partial" in node for node in plan_nodes] == [True, False]


def test_symbol_list_checks_require_no_shuffle(plan_of):
    assert nodes(plan_of(symbols.symbol_list_checks), "Exchange") == 0
