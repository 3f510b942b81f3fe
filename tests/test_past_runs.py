"""Tests that computing historical runs in one batch matches computing each run individually."""

from barsignals.operators import past_runs
from barsignals.operators.screen import Screen
from barsignals.plans.loading import load_daily_and_intraday_bars
from tests.support import assert_same_rows, collect_tuples


def test_batch_matches_individual_runs_without_interpreted_aggregate(
    spark, odd_market, capsys
):
    daily, intraday = load_daily_and_intraday_bars(spark, odd_market)
    runs = past_runs.get_session_runs(daily)[-2:]
    batch_df = past_runs.compute_signals_for_runs(daily, intraday, runs).drop("as_of")
    batch_df.explain("formatted")
    assert "aggregate(" not in capsys.readouterr().out
    screens = [Screen.over(daily, intraday, run_date=run.trade_date) for run in runs]
    expected = [
        row for screen in screens for row in collect_tuples(screen.signal_rows())
    ]
    assert expected
    assert_same_rows(collect_tuples(batch_df), expected)
