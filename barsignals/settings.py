"""User-configurable screener settings."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Screener parameters.

    Attributes:
        exchange_suffix: Suffix appended to a listed symbol to form its ticker.
        fallback_tickers: Tickers screened in place of a list whose latest download is invalid.
        extra_tickers: Funds added to every list.
        health_proxy: Ticker whose volume index is used as a proxy for the whole market.
        daily_months: Lookback window for daily bars, in calendar months.
        intraday_months: Lookback window for 15-minute bars, in calendar months.
        min_bars: Minimum number of bars of each size within the lookback windows for a ticker to be screened.
        buy_below: A buy signal requires a stochastic %K strictly below this threshold.
        sell_above: A sell signal requires a stochastic %K strictly above this threshold.
        picks_per_side: Number of picks in each of the buy and sell lists.
        max_trade_delay_minutes: Allowed lateness; trades with a longer delay are excluded from live bars.
    """

    exchange_suffix: str = ".NS"
    fallback_tickers: tuple[str, ...] = ("ZORVANE.NS", "QUELMIRA.NS", "TAVRIXBANK.NS")
    extra_tickers: tuple[str, ...] = ("ARGEVOFUND.NS", "AURIXOFUND.NS")
    health_proxy: str = "ZORVANE.NS"
    daily_months: int = 36
    intraday_months: int = 1
    min_bars: int = 260
    buy_below: int = 40
    sell_above: int = 75
    picks_per_side: int = 10
    max_trade_delay_minutes: int = 30

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            expected_type = type(field.default)
            if type(value) is not expected_type:
                raise ValueError(
                    f"{field.name} must be of type {expected_type.__name__}, not {value!r}"
                )
            if expected_type is int and value < 1:
                raise ValueError(f"{field.name} must be at least 1, not {value}")

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file, using the defaults for any omitted keys."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := overrides.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULTS = Settings()
