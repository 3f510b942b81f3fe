"""Backtest stored signals without transaction costs. Series are short: one signal and one bar per ticker and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import rules
from barsignals.functions.numbers import percent_change
from barsignals.functions.sql import evaluate_once, named_struct
from barsignals.operators.bars import BarDeliveries, adjust_bars
from barsignals.operators.board import passing
from barsignals.operators.series import PACKED, Series
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.scratch import materialize


def find_positions(signals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each position's `ticker`, entry signal date (`buy_date`) and exit signal date (`sell_date`), if any."""
    sides = Series(passing(signals, settings), ("ticker",), ("trade_date",)).shifted(
        -1, before="side"
    )
    side_changes = sides.with_rows(sides.rows.where("NOT side <=> before")).shifted(
        1, sell_date="trade_date"
    )
    return side_changes.rows.where(F.col("side") == rules.BUY).selectExpr(
        "ticker", "trade_date AS buy_date", "sell_date"
    )


def simulate_trades(positions: DataFrame, daily: BarDeliveries) -> DataFrame:
    """Compute the entry and exit prices, return and maximum drawdown of each position that could be entered.

    Orders are filled at the first adjusted open after their signal. An open position is valued at the last close.
    """
    positions = materialize(positions, "positions")
    recent_bars = daily.where(
        F.col("bar_date") > positions.agg(F.min("buy_date")).first()[0]
    )
    valid_bars = adjust_bars(recent_bars).where("open_px > 0 AND close_px > 0")
    packed_bars = Series(valid_bars, ("ticker",), ("bar_date",)).packed(
        ["open_px", "close_px"]
    )
    positions_with_bars = positions.join(packed_bars, "ticker").selectExpr(
        *positions.columns,
        evaluate_once(later=f"filter({PACKED}, b -> b.bar_date > buy_date)"),
    )
    closes_expr = evaluate_once(
        closes="filter(later, b -> sell_date IS NULL OR b.bar_date <= sell_date).close_px"
    )
    trades = (
        positions_with_bars.where("size(later) > 0")
        .selectExpr("*", closes_expr)
        .selectExpr(
            *positions.columns,
            "later[0].bar_date AS entry_date",
            "later[0].open_px AS entry_px",
            "get(later, size(closes)).bar_date AS exit_date",
            "coalesce(get(later, size(closes)).open_px, element_at(later, -1).close_px) AS exit_px",
            "bigint(size(closes)) AS bars_held",
            "closes",
        )
    )
    merge_expr = named_struct(
        peak="greatest(s.peak, px)",
        fall="greatest(s.fall, 100 * (s.peak - px) / s.peak)",
    )
    max_drawdown_expr = f"aggregate(array_append(closes, exit_px), {named_struct(peak='entry_px', fall='0D')}, (s, px) -> {merge_expr}).fall"
    metrics = {
        "return_pct": percent_change(F.col("exit_px"), F.col("entry_px")),
        "drawdown_pct": F.expr(max_drawdown_expr),
    }
    return trades.withColumns(metrics).drop("closes")
