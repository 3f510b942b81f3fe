"""Reference pandas indicators for a single series, used to validate the distributed implementations."""

import numpy as np
import pandas as pd


def ema(values: pd.Series, period: int) -> pd.Series:
    """Compute the exponential moving average, seeded with the mean of the first `period` non-null values."""
    non_null = values.dropna()
    seeded = non_null.iloc[period - 1 :].copy()
    seeded.iloc[:1] = non_null.iloc[:period].mean()
    return seeded.ewm(span=period, adjust=False).mean().reindex(values.index)


def rsi(closes: pd.Series, period: int) -> pd.Series:
    """Compute the RSI. Flat bars leave it unchanged and are forward-filled because the sums can underflow."""
    deltas = closes.diff()
    bar_no = np.arange(1, len(closes) + 1)
    gains, losses = (
        delta.clip(lower=0).ewm(alpha=1 / period).sum() for delta in (deltas, -deltas)
    )
    raw_rsi = 100 * gains / (gains + losses)
    return raw_rsi.where(deltas != 0).ffill().where(bar_no > period)


def compute_all_indicators(closes: pd.Series, volumes: pd.Series) -> pd.DataFrame:
    macd_line = ema(closes, 12) - ema(closes, 26)
    rsi_14 = rsi(closes, 14)
    rsi_min = rsi_14.rolling(14).min()
    rsi_max = rsi_14.rolling(14).max()
    stoch_k = (
        (100 * (rsi_14 - rsi_min) / (rsi_max - rsi_min))
        .mask(rsi_max - rsi_min < 1e-9, 0)
        .rolling(3)
        .mean()
    )
    nvi_update_mask = (volumes.diff() < 0) & (closes.shift() != 0)
    nvi = 100 * (closes / closes.shift()).where(nvi_update_mask, 1).cumprod()
    return pd.DataFrame(
        {
            "macd_black": macd_line,
            "macd_red": ema(macd_line, 9),
            "rsi_2": rsi(closes, 2),
            "rsi_14": rsi_14,
            "stoch_k": stoch_k,
            "stoch_d": stoch_k.rolling(3).mean(),
            "nvi_black": nvi,
            "nvi_red": ema(nvi, 255),
        }
    )
