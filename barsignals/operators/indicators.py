"""Compute the screen's indicators for every bar of a series with `close` and `volume` columns.

Each function adds columns and can be chained with the others. Values are unrounded, and null where undefined.
Windows are row-based, so time gaps are ignored. Line pairs are named after the usual chart colours: black is the
indicator and red is its moving average.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from barsignals.functions import formulas
from barsignals.functions.formulas import (
    RSI_LONG,
    RSI_SHORT,
    STOCH_D,
    STOCH_K,
    STOCH_RANGE,
)
from barsignals.functions.numbers import finite_or_null
from barsignals.functions.sql import double_literal
from barsignals.operators.series import LAST_NON_NULL, PRODUCT, ROW_NO, Series
from barsignals.operators.smoothing import (
    DecayedSum,
    ema,
    presort_for_sums,
    with_decayed_sums,
    with_rolling,
)

INDICATOR_COLUMNS = (
    "macd_black",
    "macd_red",
    "rsi_2",
    "rsi_14",
    "stoch_k",
    "stoch_d",
    "nvi_black",
    "nvi_red",
)
RSI_LENGTHS = (RSI_SHORT, RSI_LONG)
NVI_AVERAGE = ema("nvi_black", formulas.NVI_AVERAGE)


class MacdLengths(NamedTuple):
    """The lengths of a MACD's three EMAs, with methods that build its column expressions."""

    fast: int = formulas.MACD_FAST
    slow: int = formulas.MACD_SLOW
    signal: int = formulas.MACD_SIGNAL

    def averages(self) -> dict[str, DecayedSum]:
        return _build_close_emas([self.fast, self.slow])

    def line(self) -> str:
        return f"ema_{self.fast} - ema_{self.slow}"

    def signal_of(self, macd_line: str) -> DecayedSum:
        return ema(macd_line, self.signal, from_row=max(self.fast, self.slow))


SCREEN_MACD = MacdLengths()


def with_emas(bars: Series, lengths: Sequence[int]) -> Series:
    """Add `ema_<length>` of the close for each length."""
    return with_decayed_sums(bars, **_build_close_emas(lengths))


def with_macd(bars: Series, lengths: MacdLengths = SCREEN_MACD) -> Series:
    """Add `macd_black` (fast minus slow EMA), its signal line `macd_red`, and their difference `histogram`."""
    return with_macd_variants(bars, {"macd": lengths}).with_columns(
        histogram="macd_black - macd_red"
    )


def with_macd_variants(bars: Series, variants: Mapping[str, MacdLengths]) -> Series:
    """Add `<name>_black` and `<name>_red` for each variant, computing shared EMAs only once."""
    emas = {
        name: decayed_sum
        for lengths in variants.values()
        for name, decayed_sum in lengths.averages().items()
    }
    macd_lines = {f"{name}_black": lengths.line() for name, lengths in variants.items()}
    signal_lines = {
        f"{name}_red": lengths.signal_of(lengths.line())
        for name, lengths in variants.items()
    }
    ema_bars = with_decayed_sums(presort_for_sums(bars, signal_lines), **emas)
    return with_decayed_sums(ema_bars, **signal_lines).with_columns(**macd_lines)


def with_price_changes(bars: Series) -> Series:
    """Add `gain`, `loss` and the rate of change `roc` since the previous bar. All are null on the first bar."""
    return bars.shifted(
        -1, previous_close="close", previous_volume="volume"
    ).with_columns(
        gain="if(close <= previous_close, 0D, close - previous_close)",
        loss="if(close >= previous_close, 0D, previous_close - close)",
        roc=formulas.rate_of_change("close", "previous_close"),
    )


def with_wilder_averages(bars: Series, length: int = RSI_LONG) -> Series:
    """Add `avg_gain` and `avg_loss`, exponentially weighted means with a decay of 1 - 1/length per bar."""
    total_weight = f"((1 - pow({double_literal(formulas.wilder_decay(length))}, {ROW_NO} - 1)) * {length})"
    with_sums = _with_gain_loss_sums(bars, [length])
    return with_sums.with_columns(
        avg_gain=f"rises_{length} / {total_weight}",
        avg_loss=f"falls_{length} / {total_weight}",
    )


def with_rsi(bars: Series, lengths: Sequence[int] = RSI_LENGTHS) -> Series:
    """Add `rsi_<length>` for each length: smoothed gains as a percentage of smoothed gains plus losses."""
    return _with_rsi_from_sums(_with_gain_loss_sums(bars, lengths), lengths)


def with_stochastic(bars: Series, input_col: str = f"rsi_{RSI_LONG}") -> Series:
    """Add `stoch_raw`, the position of `input_col` in its rolling range, and the smoothed `stoch_k` and `stoch_d`."""

    def compute_stochastic(series: Series) -> Series:
        with_range = with_rolling(
            series,
            low=("min", input_col, STOCH_RANGE),
            high=("max", input_col, STOCH_RANGE),
        )
        raw_stoch = with_range.with_columns(
            stoch_raw=formulas.stochastic(input_col, "low", "high")
        )
        # Spark evaluates every occurrence of a window function, so store each lagged value in a column.
        lag_columns = {
            f"_raw_{lag}": f"lag(stoch_raw, {lag}) {series.over()}"
            for lag in range(1, STOCH_K + STOCH_D - 1)
        }
        lines = formulas.stochastic_lines(
            lambda lag: f"_raw_{lag}" if lag else "stoch_raw"
        )
        return raw_stoch.with_rows(
            raw_stoch.with_columns(**lag_columns)
            .with_columns(**lines)
            .rows.drop(*lag_columns)
        )

    return bars.nearby(compute_stochastic, behind=STOCH_RANGE + STOCH_K + STOCH_D)


def with_stoch_rsi(bars: Series) -> Series:
    """Add the long RSI and its stochastic lines."""
    return with_stochastic(with_rsi(bars, [RSI_LONG]))


def with_nvi(bars: Series) -> Series:
    """Add the negative volume index `nvi_black` and its EMA `nvi_red`."""
    nvi_bars = _with_volume_index(with_price_changes(bars.numbered()))
    return _nullify_non_finite(
        with_decayed_sums(nvi_bars, nvi_red=NVI_AVERAGE), "nvi_black", "nvi_red"
    )


def with_all_indicators(bars: Series) -> Series:
    """Add all `INDICATOR_COLUMNS`. Their sums are computed together, in half the passes that chaining would take."""
    nvi_bars = _with_volume_index(with_price_changes(bars.numbered()))
    sums = {
        **SCREEN_MACD.averages(),
        **_build_gain_loss_sums(RSI_LENGTHS),
        "nvi_red": NVI_AVERAGE,
    }
    with_macd_line = with_decayed_sums(nvi_bars, **sums).with_columns(
        macd_black=SCREEN_MACD.line()
    )
    with_sums = with_decayed_sums(
        with_macd_line, macd_red=SCREEN_MACD.signal_of("macd_black")
    )
    return _nullify_non_finite(
        with_stochastic(_with_rsi_from_sums(with_sums, RSI_LENGTHS)), *INDICATOR_COLUMNS
    )


def _build_close_emas(lengths: Sequence[int]) -> dict[str, DecayedSum]:
    return {f"ema_{length}": ema("close", length) for length in lengths}


def _build_gain_loss_sums(lengths: Sequence[int]) -> dict[str, DecayedSum]:
    return {
        f"{prefix}_{length}": DecayedSum(
            input_col, formulas.wilder_decay(length), first_row=length + 1
        )
        for length in lengths
        for prefix, input_col in (("rises", "gain"), ("falls", "loss"))
    }


def _with_gain_loss_sums(bars: Series, lengths: Sequence[int]) -> Series:
    return with_decayed_sums(
        with_price_changes(bars.numbered()), **_build_gain_loss_sums(lengths)
    )


def _with_rsi_from_sums(bars: Series, lengths: Sequence[int]) -> Series:
    """Add RSI columns from the gain and loss sums, forward-filling over flat bars.

    A flat bar decays both sums equally and leaves the RSI unchanged, but over a long flat period the sums underflow.
    """
    rsi_exprs = {
        n: formulas.relative_strength(f"rises_{n}", f"falls_{n}") for n in lengths
    }
    rsi_on_change = {
        f"rsi_{n}": f"if(gain + loss > 0 OR {ROW_NO} = {n + 1}, {rsi_exprs[n]}, NULL)"
        for n in lengths
    }
    return bars.running(LAST_NON_NULL, **rsi_on_change)


def _with_volume_index(price_changes: Series) -> Series:
    with_growth = price_changes.running(
        PRODUCT, growth=formulas.nvi_factor("roc", "volume", "previous_volume")
    )
    return with_growth.with_columns(
        nvi_black=f"{double_literal(formulas.NVI_START)} * growth"
    )


def _nullify_non_finite(bars: Series, *columns: str) -> Series:
    return bars.with_rows(bars.rows.withColumns(finite_or_null(*columns)))
