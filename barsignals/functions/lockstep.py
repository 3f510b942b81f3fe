"""Vectorized indicator folds that advance all series in a task together, one bar at a time.

Spark interprets a fold element by element. The cost is small relative to the shuffle when each series is folded
once, but not when dozens of historical runs each fold their own lookback window.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from barsignals.functions import formulas
from barsignals.functions.formulas import (
    MACD_FAST,
    MACD_SIGNAL,
    MACD_SLOW,
    NVI_AVERAGE,
    NVI_START,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SeriesSegments(NamedTuple):
    """Series stored as segments of `closes` and `volumes`, with offsets `starts` and sizes `counts`, longest first."""

    closes: np.ndarray
    volumes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def steps(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each zero-based position, the number of series with a bar there, and the indices of those bars."""
        active_counts = np.searchsorted(-self.counts, -np.arange(self.counts[0]))
        return (
            (pos, n, self.starts[:n] + pos)
            for pos, n in enumerate(active_counts.tolist())
        )


class IndicatorFold(NamedTuple):
    """An indicator's state schema as DDL, and a function that computes the state starting from the first bar."""

    fields: str
    states: Callable[[SeriesSegments], dict[str, np.ndarray | pa.Array]]


class Lookback(NamedTuple):
    """A point-in-time window of bars from `start` to `end` inclusive, as known on `as_of`."""

    as_of: date
    start: date
    end: date


def macd() -> IndicatorFold:
    advance_fast, advance_slow, advance_signal = map(
        _make_ema_step, (MACD_FAST, MACD_SLOW, MACD_SIGNAL)
    )

    def compute_states(bars: SeriesSegments) -> dict[str, np.ndarray]:
        fast, slow, signal = np.zeros((3, len(bars.starts)))
        for pos, n, indices in bars.steps():
            closes = bars.closes[indices]
            advance_fast(fast[:n], closes, pos)
            advance_slow(slow[:n], closes, pos)
            advance_signal(signal[:n], fast[:n] - slow[:n], pos - (MACD_SLOW - 1))
        return {"ema_fast": fast, "ema_slow": slow, "macd_signal": signal}

    return IndicatorFold(
        "ema_fast double, ema_slow double, macd_signal double", compute_states
    )


def build_rsi_fold(
    state_col: str, decay: float, history: int, underflow_threshold: float
) -> IndicatorFold:
    """Build a fold that tracks the decayed gain and loss sums at the last `history` bars, newest first.

    While the price is unchanged, the sums stop decaying once their total is below `underflow_threshold`.
    """

    def compute_states(bars: SeriesSegments) -> dict[str, pa.Array]:
        deltas = np.diff(bars.closes, prepend=0)
        deltas[bars.starts] = 0
        gains, losses = np.zeros((2, history, len(bars.starts)))
        for pos, n, indices in bars.steps():
            delta = deltas[indices]
            gain_sum = gains[(pos - 1) % history, :n]
            loss_sum = losses[(pos - 1) % history, :n]
            effective_decay = np.where(
                (delta == 0) & (gain_sum + loss_sum < underflow_threshold), 1, decay
            )
            gains[pos % history, :n] = effective_decay * gain_sum + np.maximum(delta, 0)
            losses[pos % history, :n] = effective_decay * loss_sum - np.minimum(
                delta, 0
            )
        newest_first = (bars.counts[:, None] - 1 - np.arange(history)) % history
        sums = [
            np.take_along_axis(buffer.T, newest_first, axis=1).ravel()
            for buffer in (gains, losses)
        ]
        pairs = pa.StructArray.from_arrays(sums, ["rises", "falls"])
        return {
            state_col: pa.ListArray.from_arrays(
                np.arange(0, len(pairs) + 1, history, dtype=np.int32), pairs
            )
        }

    return IndicatorFold(
        f"{state_col} array<struct<rises: double, falls: double>>", compute_states
    )


def nvi() -> IndicatorFold:
    advance_ema = _make_ema_step(NVI_AVERAGE)

    def compute_states(bars: SeriesSegments) -> dict[str, pa.Array]:
        prev_closes = np.roll(bars.closes, 1)
        update_mask = (bars.volumes < np.roll(bars.volumes, 1)) & (prev_closes != 0)
        update_mask[bars.starts] = False
        factors = np.where(
            update_mask, 1 + (bars.closes - prev_closes) / prev_closes, 1
        )
        level = np.full(len(bars.starts), NVI_START)
        ema = np.zeros(len(bars.starts))
        for pos, n, indices in bars.steps():
            level[:n] *= factors[indices]
            advance_ema(ema[:n], level[:n], pos)
        return {"nvi": pa.StructArray.from_arrays([level, ema], ["level", "average"])}

    return IndicatorFold("nvi struct<level: double, average: double>", compute_states)


def fold_lookbacks(
    batches: Iterator[pa.RecordBatch],
    time: str,
    lookbacks: Sequence[Lookback],
    folds: Sequence[IndicatorFold],
    min_bars: int,
) -> Iterator[pa.RecordBatch]:
    """Compute indicator states for each lookback window and each ticker with enough bars in it.

    Each input row holds a ticker and its bars in time order. Bars with a `known_from` field are valid from then
    until `known_until` (exclusive). The output has `as_of`, `ticker`, `trade_date`, `bars`, `price` and the states.
    """
    for batch in batches:
        tickers, bar_lists = batch.columns
        flat_bars, offsets = bar_lists.flatten(), bar_lists.offsets.to_numpy()
        fields = {
            field.name: flat_bars.field(field.name).to_numpy(zero_copy_only=False)
            for field in flat_bars.type
        }
        dates = fields[time].astype("datetime64[D]")
        for lookback in lookbacks:
            as_of, start, end = map(np.datetime64, lookback)
            is_visible = (dates >= start) & (dates <= end)
            if "known_from" in fields:
                is_visible &= (fields["known_from"] <= as_of) & (
                    fields["known_until"] > as_of
                )
            visible = np.flatnonzero(is_visible)
            starts = np.searchsorted(visible, offsets - offsets[0])
            counts = np.diff(starts)
            row_idx = np.argsort(-counts)[
                : np.count_nonzero(counts >= max(min_bars, 1))
            ]
            if not len(row_idx):
                continue
            bars = SeriesSegments(
                fields["close"][visible],
                fields["volume"][visible],
                starts[row_idx],
                counts[row_idx],
            )
            columns = {
                "as_of": pa.repeat(lookback.as_of, len(row_idx)),
                "ticker": tickers.take(row_idx),
                "trade_date": pa.repeat(lookback.end, len(row_idx)),
                "bars": bars.counts,
                "price": bars.closes[bars.starts + bars.counts - 1],
            }
            # Extreme prices may overflow. The resulting indicator values are converted to null downstream.
            with np.errstate(all="ignore"):
                for fold in folds:
                    columns |= fold.states(bars)
            yield pa.record_batch(columns)


def _make_ema_step(length: int) -> Callable[[np.ndarray, np.ndarray, int], None]:
    """Return a function that advances EMAs in place by one value, seeded with the mean of the first `length` values."""
    alpha = formulas.ema_gain(length)
    decay = formulas.ema_decay(length)

    def advance_ema(emas: np.ndarray, values: np.ndarray, pos: int) -> None:
        if pos >= length:
            emas[:] = alpha * values + decay * emas
        elif pos >= 0:
            emas += values / length

    return advance_ema
