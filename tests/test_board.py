"""Test the signal board queries on small handwritten datasets."""

from datetime import date

import pytest

from barsignals.plans.board import (
    market_health,
    near_misses,
    signal_board,
    symbol_search,
    top_sell,
)
from tests.support import NAN, collect_tuples, write_tables

TODAY = date(2025, 4, 1)
YESTERDAY = date(2025, 3, 31)


def signal(ticker: str, stoch_k: float, direction: float, **overrides) -> dict:
    """Build a signal row whose MACD and NVI are bullish if `direction` is positive and bearish if it is negative."""
    values = {
        "price": 52.5,
        "macd_black": direction,
        "macd_red": 0.0,
        "nvi_black": 100 + direction,
        "nvi_red": 100.0,
    }
    return {
        "ticker": ticker,
        "trade_date": TODAY,
        "stoch_k": stoch_k,
        **values,
        **overrides,
    }


def test_board_lists_top_ten_breaks_ties_by_ticker_and_flags_empty_side(
    spark, tmp_path
):
    tied_rows = [signal(f"T{i:02d}.NS", 10.0, 1.0) for i in reversed(range(12))]
    other_rows = [
        signal("ZORVANE.NS", 5.0, 1.0),
        signal("OLD.NS", 99.0, -1.0, trade_date=YESTERDAY),
    ]
    board_df = signal_board(
        spark, write_tables(tmp_path, daily_signals=tied_rows + other_rows)
    )
    assert collect_tuples(
        board_df.select(
            "side", "pick_rank", "ticker", "verdict", "price_label", "health"
        )
    ) == [
        ("BUY", 1, "ZORVANE.NS", "REBOUND", "₹52.5", "STABLE"),
        *(
            ("BUY", i + 2, f"T{i:02d}.NS", "REBOUND", "₹52.5", "STABLE")
            for i in range(9)
        ),
        ("SELL", 0, None, "NO_TRADE", None, "STABLE"),
    ]


def test_top_sell_ranks_most_overbought_first(spark, tmp_path):
    rows = [
        signal("A.NS", 80.0, -1.0),
        signal("B.NS", 99.0, -1.0),
        signal("C.NS", NAN, -1.0),
    ]
    picks_df = top_sell(spark, write_tables(tmp_path, daily_signals=rows))
    assert collect_tuples(picks_df.select("ticker")) == [("B.NS",), ("A.NS",)]


@pytest.mark.parametrize("trouble", ["missing", "empty", "damaged"])
def test_missing_empty_or_corrupt_table_logs_no_data(spark, tmp_path, caplog, trouble):
    if trouble == "empty":
        write_tables(tmp_path)
    if trouble == "damaged":
        (tmp_path / "daily_signals.parquet").write_text(
            "made up for the test, and not Parquet at all"
        )
    board_df = signal_board(spark, str(tmp_path))
    assert (
        board_df.isEmpty()
        and "pick_rank" in board_df.columns
        and "No data" in caplog.text
    )


def test_market_health_is_weak_on_nan_and_bullish_when_proxy_is_missing(
    spark, tmp_path
):
    rows = [
        signal("ZORVANE.NS", 50.0, 1.0, nvi_black=NAN, trade_date=YESTERDAY),
        signal("A.NS", 50.0, -1.0),
    ]
    assert sorted(
        collect_tuples(market_health(spark, write_tables(tmp_path, daily_signals=rows)))
    ) == [
        (YESTERDAY, None, 100.0, "WEAK", False),
        (TODAY, None, None, None, True),
    ]


def test_symbol_search_uses_uppercased_regex_patterns(spark, tmp_path):
    rows = [signal(ticker, 50.0, 0.0) for ticker in ("BANK.NS", "bank.ns", "3M.NS")]
    matches_df = symbol_search(
        spark,
        write_tables(tmp_path, daily_signals=rows),
        searches=["bank|3", r"^\d", "none"],
    )
    assert sorted(collect_tuples(matches_df.select("search_text", "ticker"))) == [
        (r"^\d", "BANK.NS"),
        (r"^\d", "bank.ns"),
        ("bank|3", "3M.NS"),
        ("bank|3", "BANK.NS"),
    ]


def test_near_misses_fail_exactly_one_condition(spark, tmp_path):
    rows = [
        signal("PASSES.NS", 10.0, 1.0),
        signal("HIGH.NS", 42.5, 1.0),
        signal("UNKNOWN.NS", 90.0, -1.0, macd_red=NAN),
        signal("FAR.NS", 50.0, 0.0),
    ]
    misses_df = near_misses(spark, write_tables(tmp_path, daily_signals=rows)).drop(
        "trade_date", "price"
    )
    assert sorted(collect_tuples(misses_df)) == [
        ("HIGH.NS", "BUY", "stoch", 2.5),
        ("UNKNOWN.NS", "SELL", "macd", None),
    ]
