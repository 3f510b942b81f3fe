"""The screen's trading rules, based on the columns stoch_k, macd_black, macd_red, nvi_black and nvi_red.

All comparisons are strict and never match null or NaN. Spark orders NaN above all numbers, so each comparison
explicitly excludes NaN in its greater operand.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsignals.settings import DEFAULTS, Settings

BUY, SELL = "BUY", "SELL"
TRADE_SIDES = (BUY, SELL)
SIGNAL_LABELS = {BUY: "REBOUND", SELL: "COLLAPSE"}
NO_SIGNAL_LABEL = "NONE"
NO_TRADE = "NO_TRADE"
STABLE, WEAK = "STABLE", "WEAK"


@dataclass(frozen=True)
class Condition:
    """A strict greater-than comparison whose operands are column names or numbers."""

    greater: str | int
    lesser: str | int

    @property
    def holds(self) -> Column:
        return F.expr(f"{self.greater} > {self.lesser} AND NOT isnan({self.greater})")

    @property
    def shortfall(self) -> Column:
        """The amount by which `greater` falls short of `lesser`."""
        return F.expr(f"{self.lesser} - {self.greater}")


class SignalRule(NamedTuple):
    """The stochastic, MACD and NVI conditions for one trade side."""

    stoch: Condition
    macd: Condition
    nvi: Condition

    @property
    def leans(self) -> Column:
        """Whether the MACD and NVI conditions hold, regardless of the stochastic."""
        return self.macd.holds & self.nvi.holds

    @property
    def passes(self) -> Column:
        return self.stoch.holds & self.leans


def build_signal_rule(side: str, settings: Settings = DEFAULTS) -> SignalRule:
    """Build the rule for a side: buy when oversold with bullish MACD and NVI, sell in the opposite case."""
    if side == BUY:
        return SignalRule(
            stoch=Condition(settings.buy_below, "stoch_k"),
            macd=Condition("macd_black", "macd_red"),
            nvi=Condition("nvi_black", "nvi_red"),
        )
    if side == SELL:
        return SignalRule(
            stoch=Condition("stoch_k", settings.sell_above),
            macd=Condition("macd_red", "macd_black"),
            nvi=Condition("nvi_red", "nvi_black"),
        )
    raise ValueError(f"side must be one of {TRADE_SIDES}, not {side!r}")


def get_signal_side(settings: Settings = DEFAULTS) -> Column:
    """Return the side whose rule the row matches, or null. The rules are mutually exclusive."""
    return F.when(build_signal_rule(BUY, settings).passes, BUY).when(
        build_signal_rule(SELL, settings).passes, SELL
    )


def get_trend_side() -> Column:
    """Return the side whose MACD and NVI conditions the row matches, or null. Ignores the stochastic."""
    return F.when(build_signal_rule(BUY).leans, BUY).when(
        build_signal_rule(SELL).leans, SELL
    )


def get_signal_label(settings: Settings = DEFAULTS) -> Column:
    """Return REBOUND for a buy signal, COLLAPSE for a sell signal, and NONE otherwise."""
    buy = build_signal_rule(BUY, settings)
    sell = build_signal_rule(SELL, settings)
    return (
        F.when(buy.passes, SIGNAL_LABELS[BUY])
        .when(sell.passes, SIGNAL_LABELS[SELL])
        .otherwise(NO_SIGNAL_LABEL)
    )


def get_health_label() -> Column:
    """Return STABLE if the NVI is above its moving average, and WEAK otherwise."""
    return F.when(Condition("nvi_black", "nvi_red").holds, STABLE).otherwise(WEAK)


def choose_by_side(buy_value: object, sell_value: object) -> Column:
    """Return `buy_value` if the `side` column is BUY, and `sell_value` otherwise."""
    return F.when(F.col("side") == BUY, buy_value).otherwise(sell_value)


def explode_sides() -> Column:
    """Explode each row into one row per trade side, in a `side` column."""
    return F.explode(F.lit(list(TRADE_SIDES))).alias("side")
