"""Indicator periods and Spark SQL formulas shared by the per-bar and last-bar operators."""

from collections.abc import Callable

# The screen's indicators: MACD (12, 26, 9), RSI 2 and 14, stochastic RSI (14, 14, 3, 3), and the negative
# volume index (NVI), starting at 100, with its 255-bar EMA.
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_SHORT, RSI_LONG = 2, 14
STOCH_RANGE, STOCH_K, STOCH_D = 14, 3, 3
NVI_START, NVI_AVERAGE = 100.0, 255


def ema_decay(length: int) -> float:
    """Return the per-bar decay factor (1 - alpha) of an exponential moving average."""
    return 1 - ema_gain(length)


def ema_gain(length: int) -> float:
    """Return the EMA smoothing factor (alpha), the weight of the latest value."""
    return 2 / (length + 1)


def wilder_decay(length: int) -> float:
    """Return the per-bar decay factor for Wilder smoothing."""
    return 1 - 1 / length


def rate_of_change(close: str, previous_close: str) -> str:
    return f"try_divide({close} - {previous_close}, {previous_close})"


def nvi_factor(change: str, volume: str, previous_volume: str) -> str:
    """Return a bar's NVI multiplier. The index tracks the price only when volume strictly decreases."""
    return f"if({volume} < {previous_volume}, coalesce(1D + {change}, 1D), 1D)"


def relative_strength(gains: str, losses: str) -> str:
    """Compute RSI from the decayed sums of gains and losses; null if the price never changed."""
    return f"100D * try_divide({gains}, {gains} + {losses})"


def stochastic(value: str, low: str, high: str) -> str:
    """Scale `value` to 0-100 within its range; 0 if the range is within floating-point tolerance of zero."""
    return (
        f"if({high} - {low} < 1e-9, 0D, 100D * (({value} - {low}) / ({high} - {low})))"
    )


def stochastic_lines(raw_at_lag: Callable[[int], str]) -> dict[str, str]:
    """Return %K, the moving average of the raw stochastics from `raw_at_lag`, and %D, the moving average of %K."""
    k_lines = [
        _mean([raw_at_lag(lag + offset) for offset in range(STOCH_K)])
        for lag in range(STOCH_D)
    ]
    return {"stoch_k": k_lines[0], "stoch_d": _mean(k_lines)}


def _mean(values: list[str]) -> str:
    """Return the mean of the expressions; null if any of them is null."""
    return f"({' + '.join(values)}) / {len(values)}D"
