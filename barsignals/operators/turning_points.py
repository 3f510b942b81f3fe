"""Evaluate the screen's conditions on every bar. As in the screen, compared values are rounded to two decimals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions import rules
from barsignals.functions.numbers import round_to_cents, percent_change
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.board import select_signal_values
from barsignals.operators.history import History
from barsignals.operators.indicators import (
    MacdLengths,
    with_macd,
    with_macd_variants,
    with_nvi,
)
from barsignals.operators.series import LAST_NON_NULL, ROW_NO, Series
from barsignals.settings import DEFAULTS, Settings


def find_macd_crossovers(bars: History) -> DataFrame:
    """Find the bars where the MACD line crosses its signal line. Equal values do not count as a crossover."""

    def with_directions(series: Series) -> Series:
        direction = "CASE WHEN macd_black > macd_red THEN 'UP' WHEN macd_black < macd_red THEN 'DOWN' END"
        labeled = _with_rounded_macd(series).with_columns(direction=direction)
        return labeled.shifted(-1, before="direction").running(
            LAST_NON_NULL, last_direction="before"
        )

    columns = (
        "ticker",
        "bar_ts",
        "direction",
        F.col("close").alias("price"),
        "macd_black",
        "macd_red",
    )
    directions = bars.select(with_directions, *columns, "last_direction")
    return directions.where("direction != last_direction").drop("last_direction")


def find_health_regimes(daily: BarDeliveries) -> DataFrame:
    """Group each ticker's consecutive daily bars with the same health into regimes, with the price change of each."""
    nvi = with_nvi(daily.closes().series())
    rounded = nvi.rows.where("nvi_red IS NOT NULL").withColumns(
        round_to_cents("nvi_black", "nvi_red")
    )
    labeled = nvi.with_rows(
        rounded.withColumn("health", rules.get_health_label())
    ).shifted(-1, before="health")
    with_regime_start = labeled.running(
        LAST_NON_NULL, first_row=f"if(health <=> before, NULL, {ROW_NO})"
    )
    regimes = with_regime_start.rows.groupBy("ticker", "first_row", "health").agg(
        F.min("bar_date").alias("start_date"),
        F.max("bar_date").alias("end_date"),
        F.count("*").alias("bars"),
        percent_change(
            F.max_by("close", "bar_date"), F.min_by("close", "bar_date")
        ).alias("change_pct"),
    )
    return regimes.select(
        "ticker", "start_date", "end_date", "health", "bars", "change_pct"
    )


def compute_bar_verdicts(
    intraday: BarDeliveries, signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each 15-minute bar's verdict from its MACD and the ticker's latest signal row from an earlier day."""
    day = F.col("bar_ts").cast("date").alias("day")
    bars = intraday.closes().select(
        _with_rounded_macd, "ticker", "bar_ts", day, "macd_black", "macd_red"
    )
    ticker_days = intraday.rows.select("ticker", day).distinct()
    joined = bars.join(
        _asof_join_signals(ticker_days, signals), ["ticker", "day"], "left"
    )
    metrics = ("macd_black", "macd_red", "stoch_k", "nvi_black", "nvi_red")
    return joined.select(
        "ticker",
        "bar_ts",
        "signal_date",
        *metrics,
        rules.get_signal_label(settings).alias("verdict"),
    )


def compare_macd_lengths(bars: History, candidates: Sequence[MacdLengths]) -> DataFrame:
    """Count bars with MACD above its signal line and summarize their next-bar returns, per ticker and candidate.

    All candidates are computed as columns in a single pass over the bars, and unpivoted only after the aggregation.
    """
    variants = {"macd_{}_{}_{}".format(*lengths): lengths for lengths in candidates}
    macd_cols = [f"{name}_{suffix}" for name in variants for suffix in ("black", "red")]
    next_return = percent_change(F.col("next_close"), F.col("close")).alias(
        "next_return"
    )
    per_bar = bars.select(
        lambda series: with_macd_variants(
            series.shifted(1, next_close="close"), variants
        ),
        *("ticker", next_return, F.expr("next_close > close AS rose"), *macd_cols),
    )

    def aggregate_variant(name: str, lengths: MacdLengths) -> Column:
        # Round here because Spark generates a separate method per aggregate. A single method that rounds all
        # MACD columns is too large to JIT-compile.
        macd_line, signal_line = round_to_cents(f"{name}_black", f"{name}_red").values()
        is_bullish = (macd_line > signal_line) & F.isnotnull("next_return")
        return F.struct(
            *(
                F.lit(length).alias(f"{field}_length")
                for field, length in lengths._asdict().items()
            ),
            F.count(F.when(is_bullish, 1)).alias("bullish_bars"),
            F.count(F.when(is_bullish & F.col("rose"), 1)).alias("rises"),
            F.avg(F.when(is_bullish, F.col("next_return"))).alias("mean_return"),
        )

    stats = F.array(
        *(aggregate_variant(name, lengths) for name, lengths in variants.items())
    ).alias("tallies")
    return per_bar.groupBy("ticker").agg(stats).select("ticker", F.inline("tallies"))


def _with_rounded_macd(bars: Series) -> Series:
    macd = with_macd(bars)
    return macd.with_rows(
        macd.rows.withColumns(round_to_cents("macd_black", "macd_red"))
    )


def _asof_join_signals(ticker_days: DataFrame, signals: DataFrame) -> DataFrame:
    """For each `ticker` and `day`, return the daily values of its latest signal row from an earlier day.

    This as-of join unions both sides into one timeline per ticker and forward-fills the signals. Lookup rows
    sort before signal rows of the same day, which excludes same-day matches.
    """
    signal_rows = select_signal_values(signals).selectExpr(
        "ticker",
        "trade_date AS day",
        "true AS is_stored",
        "struct(trade_date AS signal_date, stoch_k, nvi_black, nvi_red) AS signal",
    )
    combined = ticker_days.withColumn("is_stored", F.lit(False)).unionByName(
        signal_rows, allowMissingColumns=True
    )
    timeline = Series(combined, ("ticker",), ("day", "is_stored")).running(
        LAST_NON_NULL, latest="signal"
    )
    return timeline.rows.where("NOT is_stored").select("ticker", "day", "latest.*")
