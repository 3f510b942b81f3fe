"""Check studies and plans against hand-calculated results on small synthetic market datasets."""

from datetime import date, datetime, time, timedelta

import pytest

from barsignals import Settings
from barsignals.plans import bars, board, research, symbols
from tests.support import assert_same_rows, new_session, collect_tuples, write_tables

A, B, C = "A.NS", "B.NS", "C.NS"
MINIMAL_SETTINGS = Settings(extra_tickers=(), health_proxy=A, min_bars=2)


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(days=offset)


def make_timestamp(day_offset: int, minute: int = 0) -> datetime:
    return datetime.combine(day(day_offset), time(9)) + timedelta(minutes=minute)


def make_bar_rows(*series: tuple) -> list[dict]:
    """Build daily or intraday bar rows from (ticker, closes from day 0, optional overrides), skipping None closes."""
    rows = [
        {
            "ticker": ticker,
            "bar_date": day(n),
            "bar_ts": make_timestamp(n),
            "volume": 1000 - n,
            "fetched_at": make_timestamp(n),
        }
        | dict.fromkeys(
            ("open_px", "high_px", "low_px", "close_px", "adj_close"), close
        )
        | dict(*overrides)
        for ticker, closes, *overrides in series
        for n, close in enumerate(closes)
        if close is not None
    ]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def signal(
    ticker: str, day_offset: int, side: str, stoch_k: float | None = None
) -> dict:
    """Build a signal row matching the buy rule (b), sell rule (s) or neither (n), with the day offset as its price."""
    direction = {"b": 1, "s": -1, "n": 0}[side]
    indicators = {
        "macd_black": direction,
        "macd_red": 0,
        "nvi_black": direction,
        "nvi_red": 0,
    }
    return {
        "ticker": ticker,
        "trade_date": day(day_offset),
        "price": day_offset,
        "stoch_k": stoch_k or 50 - 40 * direction,
    } | indicators


def signals(**sides_by_symbol: str) -> list[dict]:
    """Build signal rows from one side code per day for each symbol; a dash skips that day."""
    return [
        signal(f"{symbol}.NS", n, side)
        for symbol, sides in sides_by_symbol.items()
        for n, side in enumerate(sides)
        if side != "-"
    ]


def make_symbol_list_downloads(*snapshots: str | None) -> list[tuple]:
    """Build one list's daily downloads, starting at day 0, from strings of one-letter symbols; None marks a failure."""
    return [
        (n, 1, make_timestamp(n), 200, members and "\n".join(["Symbol", *members]))
        for n, members in enumerate(snapshots)
    ]


@pytest.fixture
def run(spark, tmp_path):
    session = new_session(spark, {"spark.sql.shuffle.partitions": "1"})

    def run_job(job, settings: Settings | None = None, **tables):
        return job(
            session,
            write_tables(tmp_path, **tables),
            **({"settings": settings} if settings else {}),
        )

    return run_job


def test_signal_changes(run):
    assert sorted(
        collect_tuples(
            run(board.signal_changes, daily_signals=signals(A="bbsn-", B="-b-nn"))
        )
    ) == [
        (A, day(2), "REBOUND", "COLLAPSE"),
        (A, day(3), "COLLAPSE", "NONE"),
        (B, day(1), "ABSENT", "REBOUND"),
        (B, day(2), "REBOUND", "ABSENT"),
    ]


def test_signal_streaks_break_on_missing_ticker_but_not_on_missing_run(run):
    assert sorted(
        collect_tuples(
            run(board.signal_streaks, daily_signals=signals(A="b-b-b", B="n-ssn"))
        )
    ) == [
        (A, day(0), day(2), "REBOUND", 2, 0.0, 2.0, False),
        (A, day(4), day(4), "REBOUND", 1, 4.0, 4.0, True),
        (B, day(2), day(3), "COLLAPSE", 2, 2.0, 3.0, False),
    ]


def test_universe_history_skips_failed_download(run):
    assert sorted(
        collect_tuples(
            run(
                symbols.universe_history,
                symbol_lists=make_symbol_list_downloads("AB", None, "A", "ABB"),
            )
        )
    ) == [
        (1, A, 0, make_timestamp(0), None, 3),
        (1, B, 0, make_timestamp(0), make_timestamp(2), 1),
        (1, B, 3, make_timestamp(3), None, 1),
    ]


def test_list_breadth_membership_includes_start_date_and_excludes_end_date(run):
    result = run(
        board.list_breadth,
        symbol_lists=make_symbol_list_downloads("AB", "AC"),
        daily_signals=signals(A="bb", B="ss", C="bn"),
    )
    assert sorted(collect_tuples(result)) == [
        (1, day(0), 2, 0.5, 1, 1, 50.0),
        (1, day(1), 2, 0.5, 1, 0, 30.0),
    ]


def test_hit_rates_count_zero_return_as_miss(run):
    bar_rows = make_bar_rows((A, [100, 110, 99]), (B, [100, 100, 102]), (C, [100, 96]))
    result = run(
        research.signal_hit_rates,
        MINIMAL_SETTINGS,
        daily_bars=bar_rows,
        daily_signals=signals(A="bs", B="bs", C="bs"),
    )
    expected = [
        ("BUY", "STABLE", 1, 3, 1 / 3, 2.0, 0.0),
        ("SELL", "WEAK", 1, 2, 0.5, -4.0, -4.0),
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_top_pick_returns_use_most_oversold_ticker_and_compound(run):
    signal_rows = [
        signal(A, 0, "b", 5),
        signal(B, 0, "b", 6),
        signal(A, 1, "b", 6),
        signal(B, 1, "b", 5),
    ]
    bar_rows = make_bar_rows((A, [100, 110, 110]), (B, [100, 80, 40]))
    result = run(
        research.top_pick_returns,
        Settings(picks_per_side=1),
        daily_bars=bar_rows,
        daily_signals=signal_rows,
    )
    assert_same_rows(
        collect_tuples(result),
        [(day(0), "BUY", 1, 10.0, -5.0, 1.1), (day(1), "BUY", 1, -50.0, -25.0, 0.55)],
    )


def test_threshold_sweep_uses_strict_inequality(run):
    signal_rows = [signal(A, 0, "b", 20), signal(B, 0, "b", 24), signal(C, 0, "s", 25)]
    bar_rows = make_bar_rows(
        (A, [100] * 5 + [108]), (B, [100] * 5), (C, [100] * 5 + [101])
    )
    result = run(
        research.threshold_sweep, daily_bars=bar_rows, daily_signals=signal_rows
    ).where("threshold IN (20, 25)")
    assert sorted(collect_tuples(result)) == [
        ("BUY", 20, 0, 0, None, None),
        ("BUY", 25, 2, 1, 1.0, 8.0),
        ("SELL", 20, 1, 1, 0.0, 1.0),
        ("SELL", 25, 0, 0, None, None),
    ]


def test_walk_forward_requires_twenty_prior_outcomes_and_breaks_ties_by_stricter_threshold(
    run,
):
    signal_rows = [signal(f"T{n}", 0, "b", 12) for n in range(20)] + [
        signal(f"T{n}", 0, "s", 88) for n in range(20, 39)
    ]
    signal_rows += [
        signal("T0", 1, "s", 88),
        *(signal("T0", n, "n") for n in (5, 6, 7)),
    ]
    bar_rows = make_bar_rows(*((f"T{n}", [100] * 5 + [110, 90]) for n in range(39)))
    result = run(
        research.walk_forward_thresholds, daily_bars=bar_rows, daily_signals=signal_rows
    )
    assert sorted(collect_tuples(result))[4:] == [
        (day(5), "BUY", 40, None, None),
        (day(5), "SELL", 75, None, None),
        (day(6), "BUY", 15, 20, 1.0),
        (day(6), "SELL", 75, None, None),
        (day(7), "BUY", 15, 20, 1.0),
        (day(7), "SELL", 85, 20, 0.05),
    ]


def test_corporate_actions_detect_all_four_types_and_ignore_rounding(run):
    unadjusted_closes = [400, 200, 196, 980, 1000, 1000.05]
    bar_rows = [
        row | {"close_px": close}
        for row, close in zip(make_bar_rows((A, [100] * 6)), unadjusted_closes)
    ]
    expected = [
        (A, day(1), "split", 2.0, None),
        (A, day(2), "dividend", 200 / 196, 4.0),
        (A, day(3), "reverse_split", 0.2, None),
        (A, day(4), "unexplained", 0.98, None),
    ]
    assert_same_rows(
        collect_tuples(run(bars.corporate_actions, daily_bars=bar_rows)), expected
    )


def test_diversified_picks_keep_higher_ranked_of_two_correlated_tickers(run):
    bar_rows = make_bar_rows(
        (A, [100, 110] * 135), (B, [50, 56] * 135), (C, [100, 110, 120] * 90)
    )
    signal_rows = [
        signal(A, 269, "b", 20),
        signal(B, 269, "b", 10),
        signal(C, 269, "b", 30),
    ]
    result = run(
        research.diversified_picks,
        daily_bars=bar_rows,
        daily_signals=signal_rows,
        symbol_lists=make_symbol_list_downloads("ABC"),
    )
    assert sorted(collect_tuples(result.select("side", "pick_rank", "ticker"))) == [
        ("BUY", 1, B),
        ("BUY", 2, C),
    ]


def test_download_plan_backfills_missing_sessions(run):
    complete_bars = make_bar_rows((A, [1] * 5), (B, [None, 1, 1, 1, 1]), (C, [1] * 5))
    bars_with_gaps = make_bar_rows((A, [1] * 5), (B, [1] * 4), (C, [1, 1, None, 1, 1]))
    result = run(
        bars.download_plan,
        MINIMAL_SETTINGS,
        daily_bars=complete_bars,
        intraday_bars=bars_with_gaps,
        symbol_lists=make_symbol_list_downloads("ABC"),
    )
    assert sorted(collect_tuples(result)) == [
        (B, "15m", 4, "stale", day(3)),
        (C, "15m", 4, "gap", day(2)),
    ]


def test_backtest_fills_at_next_open_and_computes_max_drawdown(run):
    bar_rows = [
        row | {"open_px": row["close_px"] - 10}
        for row in make_bar_rows((A, [60, 60, 110, 200, 150, 130, 90]))
    ]
    result = run(
        research.signal_backtest,
        daily_bars=bar_rows,
        daily_signals=signals(A="sbbnsb", B="b"),
    )
    expected = [
        (A, day(1), day(4), day(2), 100.0, day(5), 120.0, 3, 20.0, 40.0),
        (A, day(5), None, day(6), 80.0, None, 90.0, 1, 12.5, 0.0),
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_price_spike_requires_ten_neighbours_and_deviation_above_half_percent(run):
    prices_by_ticker = {
        A: [100] * 5 + [101] + [100] * 4 + [100.5],
        B: [100] * 5 + [150] + [100] * 4,
    }
    trades = [
        (ticker, make_timestamp(0, n), price)
        for ticker, prices in prices_by_ticker.items()
        for n, price in enumerate(prices)
    ]
    ticks = [
        (trade_id, ticker, traded_at, price, 1, traded_at)
        for trade_id, (ticker, traded_at, price) in enumerate(trades)
    ]
    result = run(bars.trade_price_spikes, trade_ticks=ticks * 2)
    assert collect_tuples(result) == [
        (
            5,
            A,
            make_timestamp(0, 5),
            101.0,
            100.0,
            1.0,
            make_timestamp(0),
            101.0,
            100.0,
            100.5,
            100.0,
        )
    ]
