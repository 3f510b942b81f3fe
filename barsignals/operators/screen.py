"""Stock screen for one run date: the latest daily and intraday indicator values, joined on ticker."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.numbers import round_to_cents
from barsignals.functions.recurrences import (
    ALL_INDICATORS,
    MACD,
    NVI,
    STOCH_RSI,
    Recurrence,
)
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.calendar import DateRange
from barsignals.operators.history import History
from barsignals.operators.indicators import INDICATOR_COLUMNS
from barsignals.operators.last_bar import compute_latest_values, get_indicator_columns
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.schemas import SIGNAL_KEY, SIGNAL_VALUE_COLUMNS

METRIC_COLUMNS = ("price", *INDICATOR_COLUMNS)
# A stored signal row takes its trend from the daily bars and its momentum from the 15-minute bars.
DAILY_INDICATORS = (STOCH_RSI, NVI)
DAILY_VALUES = ("price", "stoch_k", "nvi_black", "nvi_red")
INTRADAY_INDICATORS = (MACD,)
INTRADAY_VALUES = ("macd_black", "macd_red")


def compute_rounded_metrics(
    bars: History, min_bars: int, indicators: Sequence[Recurrence] = ALL_INDICATORS
) -> DataFrame:
    """Return the latest metrics, rounded to two decimals, for each series with at least `min_bars` bars."""
    latest_df = compute_latest_values(bars, indicators).where(F.col("bars") >= min_bars)
    return latest_df.withColumns(
        round_to_cents("price", *get_indicator_columns(indicators))
    )


@dataclass(frozen=True)
class Screen:
    """Input bars for one screening run. Indicators are initialized at each ticker's first bar in the lookback window.

    Attributes:
        daily: Daily deliveries within the lookback window.
        intraday: 15-minute deliveries within the lookback window.
        run_date: End date of both lookback windows, or None if there are no daily bars.
        settings: Screening parameters.
    """

    daily: BarDeliveries
    intraday: BarDeliveries
    run_date: date | None
    settings: Settings

    @classmethod
    def over(
        cls,
        daily: BarDeliveries,
        intraday: BarDeliveries,
        settings: Settings = DEFAULTS,
        run_date: date | None = None,
    ) -> Screen:
        """Build the screen as of `run_date`, which defaults to the latest daily bar date across all tickers."""
        run_date = run_date or daily.latest_day()
        return cls(
            daily.within(DateRange.looking_back(run_date, settings.daily_months)),
            intraday.within(DateRange.looking_back(run_date, settings.intraday_months)),
            run_date,
            settings,
        )

    def narrowed_to(self, tickers_df: DataFrame) -> Screen:
        """Restrict the screen to a small set of tickers. Other tickers' bars are filtered out on read."""
        return replace(
            self, daily=self.daily.of(tickers_df), intraday=self.intraday.of(tickers_df)
        )

    def full_record(self) -> DataFrame:
        """Join all daily and intraday metrics for tickers with enough bars of both sizes."""
        daily_df, intraday_df = (
            compute_rounded_metrics(bars.closes(), self.settings.min_bars).selectExpr(
                "ticker", *(f"{name} AS {name}_{bars.size}" for name in METRIC_COLUMNS)
            )
            for bars in (self.daily, self.intraday)
        )
        return daily_df.join(intraday_df, "ticker")

    def signal_rows(self) -> DataFrame:
        """Build the signal rows to store for tickers with enough bars of both sizes. Rows with nulls are kept."""
        daily_df, intraday_df = self._stored_metrics(self.settings.min_bars)
        df = daily_df.select("ticker", *DAILY_VALUES).join(
            intraday_df.select("ticker", *INTRADAY_VALUES), "ticker"
        )
        return df.withColumn("trade_date", F.lit(self.run_date).cast("date")).select(
            *SIGNAL_KEY, *SIGNAL_VALUE_COLUMNS
        )

    def status(self, tickers_df: DataFrame) -> DataFrame:
        """Return each ticker's bar counts and its first failed check, or 'ok'. Expects distinct tickers."""
        daily_df, intraday_df = self._stored_metrics(min_bars=1)
        metrics_df = (
            tickers_df.join(
                daily_df.selectExpr("ticker", "bars AS bars_1d", *DAILY_VALUES),
                "ticker",
                "left",
            )
            .join(
                intraday_df.selectExpr("ticker", "bars AS bars_15m", *INTRADAY_VALUES),
                "ticker",
                "left",
            )
            .fillna(0, ["bars_1d", "bars_15m"])
        )
        status_expr = f"""CASE
            WHEN bars_1d = 0 THEN 'no_bars_1d'
            WHEN bars_15m = 0 THEN 'no_bars_15m'
            WHEN bars_1d < {self.settings.min_bars} THEN 'short_1d'
            WHEN bars_15m < {self.settings.min_bars} THEN 'short_15m'
            WHEN {" OR ".join(f"{name} IS NULL" for name in SIGNAL_VALUE_COLUMNS)} THEN 'bad_math'
            ELSE 'ok' END"""
        return metrics_df.selectExpr(
            "ticker", "bars_1d", "bars_15m", f"{status_expr} AS status"
        )

    def _stored_metrics(self, min_bars: int) -> tuple[DataFrame, DataFrame]:
        return (
            compute_rounded_metrics(self.daily.closes(), min_bars, DAILY_INDICATORS),
            compute_rounded_metrics(
                self.intraday.closes(), min_bars, INTRADAY_INDICATORS
            ),
        )
