"""Indicators expressed as recurrences that advance a compact state over an array of bars.

This computes values for the last bar only, avoiding the sort and window passes needed for per-bar values.
The state can be persisted and resumed later, as the incremental and streaming jobs do.

Spark aggregates an array much faster with a scalar accumulator than with a struct. Each indicator therefore
processes most bars with a few scalar aggregates and uses its full state as the accumulator only where necessary.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from barsignals.functions import formulas, lockstep
from barsignals.functions.formulas import (
    MACD_FAST,
    MACD_SIGNAL,
    MACD_SLOW,
    NVI_AVERAGE,
    STOCH_RANGE,
)
from barsignals.functions.sql import double_literal, named_struct

# Decayed sums below this are close to underflowing.
UNDERFLOW_THRESHOLD = 1e-200
# Compute the NVI average in segments of this many bars, so that repeated division by the decay can't overflow.
NVI_SEGMENT_SIZE = 10_000
# Number of bars needed to seed all MACD lines.
MACD_WARMUP_BARS = MACD_SLOW + MACD_SIGNAL - 1
_MACD_EMA_LENGTHS = {
    "ema_fast": MACD_FAST,
    "ema_slow": MACD_SLOW,
    "ema_third": MACD_SIGNAL,
}


@dataclass(frozen=True)
class Recurrence:
    """An indicator defined by Spark SQL expressions.

    Attributes:
        start: The state columns and their initial values.
        steps: Successive projections that advance the state. They can also reference `bars` (the bar count so far),
            `price` (the last close so far), and the time-ordered arrays `new_bars` and `closes`.
        readings: The indicator's output expressions by name, computed from the state and `bars`.
        fold: A vectorized fold that computes the same state from the first bar, for jobs that fold a series many times.
    """

    start: Mapping[str, str]
    steps: Sequence[Mapping[str, str]]
    readings: Mapping[str, str]
    fold: lockstep.IndicatorFold


def summarize_macd_segment(closes: str) -> dict[str, str]:
    """Pre-aggregate an array of closes for a seeded MACD: the bar count and the contribution to each EMA."""
    return {"bars": f"size({closes})"} | {
        name: _advance_ema("0D", closes, length)
        for name, length in _MACD_EMA_LENGTHS.items()
    }


def advance_macd_over_segments(segments: str) -> list[dict[str, str]]:
    """Return successive projections that advance a seeded state over time-ordered `summarize_macd_segment` structs."""
    emas = {
        name: f"aggregate({segments}, {name}, (t, s) -> t * pow({double_literal(formulas.ema_decay(n))}, s.bars) + s.{name})"
        for name, n in _MACD_EMA_LENGTHS.items()
    }
    return [
        {"ema_third": _derive_third_ema("ema_fast", "ema_slow", "macd_signal")},
        emas | {"bars": f"aggregate({segments}, bars, (n, s) -> n + s.bars)"},
        {
            "macd_signal": f"if(size({segments}) = 0, macd_signal, {_macd_signal_expr()})"
        },
    ]


def _build_macd_recurrence() -> Recurrence:
    """Build the MACD recurrence.

    Once seeded, an EMA of an EMA is a fixed linear combination of two plain EMAs. The signal line can therefore be
    derived from the fast EMA, the slow EMA and a third EMA with the signal line's length:

        signal = fast_weight * (fast - third) - slow_weight * (slow - third)

    Warm-up bars are processed one at a time until all lines are seeded. `third` is then initialized to satisfy this.
    """
    fast = _ema_step_with_warmup("s.fast", "x", MACD_FAST)
    slow = _ema_step_with_warmup("s.slow", "x", MACD_SLOW)
    signal = _ema_step_with_warmup(
        "s.signal", f"({fast} - {slow})", MACD_SIGNAL, from_bar=MACD_SLOW
    )
    state = named_struct(
        bars="bars", fast="ema_fast", slow="ema_slow", signal="macd_signal"
    )
    next_state = named_struct(bars="s.bars + 1L", fast=fast, slow=slow, signal=signal)
    third = _derive_third_ema("seeded.fast", "seeded.slow", "seeded.signal")
    return Recurrence(
        start={"ema_fast": "0D", "ema_slow": "0D", "macd_signal": "0D"},
        steps=[
            _split(
                "closes",
                f"{MACD_WARMUP_BARS} - bars",
                first="seed_closes",
                rest="later_closes",
            ),
            {"seeded": f"aggregate(seed_closes, {state}, (s, x) -> {next_state})"},
            {
                "ema_fast": _advance_ema("seeded.fast", "later_closes", MACD_FAST),
                "ema_slow": _advance_ema("seeded.slow", "later_closes", MACD_SLOW),
                "ema_third": _advance_ema(third, "later_closes", MACD_SIGNAL),
            },
            {
                "macd_signal": f"if(size(later_closes) = 0, seeded.signal, {_macd_signal_expr()})"
            },
        ],
        readings={
            "macd_black": f"if(bars >= {MACD_SLOW}, ema_fast - ema_slow, NULL)",
            "macd_red": f"if(bars >= {MACD_WARMUP_BARS}, macd_signal, NULL)",
        },
        fold=lockstep.macd(),
    )


def _derive_third_ema(fast: str, slow: str, signal: str) -> str:
    fast_weight, slow_weight = _signal_weights()
    return f"({fast_weight} * {fast} - {slow_weight} * {slow} - {signal}) / ({fast_weight} - {slow_weight})"


def _macd_signal_expr() -> str:
    fast_weight, slow_weight = _signal_weights()
    return f"{fast_weight} * (ema_fast - ema_third) - {slow_weight} * (ema_slow - ema_third)"


def _signal_weights() -> list[str]:
    return [
        double_literal(_ema_blend_weight(length, MACD_SIGNAL))
        for length in (MACD_FAST, MACD_SLOW)
    ]


def _build_rsi_recurrence(length: int, kept: int = 1) -> Recurrence:
    """Build an RSI recurrence that stores the decayed gain and loss sums at the last `kept` bars, newest first."""
    state_col, older_col, newest_col, sums_col = (
        f"rsi_{length}_{name}" for name in ("sums", "older", "newest", "older_sums")
    )
    decay = double_literal(formulas.wilder_decay(length))

    def advance_gains(acc: str) -> str:
        return f"{decay} * {acc} + if(move > 0D, move, 0D)"

    def advance_losses(acc: str) -> str:
        return f"{decay} * {acc} - if(move < 0D, move, 0D)"

    def is_near_underflow(sums: str) -> str:
        return f"{sums}.rises + {sums}.falls < {double_literal(UNDERFLOW_THRESHOLD)}"

    def advance_sums(sums: str) -> str:
        """Advance both sums by one bar. For flat prices, stop decaying before underflow to preserve their ratio."""
        decayed = named_struct(
            rises=advance_gains(f"{sums}.rises"), falls=advance_losses(f"{sums}.falls")
        )
        return f"if(move = 0D AND {is_near_underflow(sums)}, {sums}, {decayed})"

    scalar_sums = named_struct(
        rises=f"aggregate({older_col}, {state_col}[0].rises, (t, move) -> {advance_gains('t')})",
        falls=f"aggregate({older_col}, {state_col}[0].falls, (t, move) -> {advance_losses('t')})",
    )
    older_sums = f"if({is_near_underflow(sums_col)}, aggregate({older_col}, {state_col}[0], (s, move) -> {advance_sums('s')}), {sums_col})"
    next_state = f"""aggregate(
        {newest_col},
        concat(array({older_sums}), slice({state_col}, 2, {kept})),
        (recent, move) -> concat(array({advance_sums("recent[0]")}), recent),
        recent -> slice(recent, 1, {kept}))"""
    return Recurrence(
        start={state_col: f"array({named_struct(rises='0D', falls='0D')})"},
        steps=[
            {
                "moves": f"zip_with(closes, {_lag_array('closes', 'price')}, (x, before) -> x - before)"
            },
            _split("moves", f"size(moves) - {kept}", first=older_col, rest=newest_col),
            {sums_col: scalar_sums},
            {state_col: next_state},
        ],
        readings={f"rsi_{length}": f"{_recent_rsi(length)}[0]"},
        fold=lockstep.build_rsi_fold(
            state_col, formulas.wilder_decay(length), kept, UNDERFLOW_THRESHOLD
        ),
    )


def _build_stoch_rsi_recurrence(length: int) -> Recurrence:
    """Build an RSI recurrence that retains enough history to compute stochastic %K and %D."""
    raw_count = formulas.STOCH_K + formulas.STOCH_D - 1
    windows = f"transform(sequence(1, {raw_count}), at -> array_compact(slice(rsi, at, {STOCH_RANGE})))"
    stochastic = formulas.stochastic("w[0]", "array_min(w)", "array_max(w)")
    raw = _let(
        "rsi",
        _recent_rsi(length),
        f"transform({windows}, w -> if(size(w) = {STOCH_RANGE}, {stochastic}, NULL))",
    )
    lines = formulas.stochastic_lines(lambda lag: f"raw[{lag}]")
    rsi = _build_rsi_recurrence(length, kept=STOCH_RANGE + raw_count - 1)
    return replace(
        rsi,
        readings={
            **rsi.readings,
            **{name: _let("raw", raw, line) for name, line in lines.items()},
        },
    )


def _build_nvi_recurrence() -> Recurrence:
    """Build the NVI recurrence.

    The index is a cumulative product of factors. After n factors, with r[i] = factor[i] / decay, its EMA is

        (average + alpha * level * (r[1] + r[1] * r[2] + ...)) * decay^n

    The inner sum is evaluated in a single fold using Horner's rule.
    """

    def factor_expr(prev_close: str, prev_volume: str) -> str:
        return formulas.nvi_factor(
            formulas.rate_of_change("b.close", prev_close), "b.volume", prev_volume
        )

    def advance_state(state: str, factors: str, alpha: float, decay: float) -> str:
        level_sum = f"{state}.level * aggregate(reverse({factors}), 0D, (t, f) -> (t + 1D) * f / {double_literal(decay)})"
        return named_struct(
            level=f"aggregate({factors}, {state}.level, (t, f) -> t * f)",
            average=f"({state}.average + {double_literal(alpha)} * {level_sum}) * pow({double_literal(decay)}, size({factors}))",
        )

    first_factor = factor_expr("price", "volume")
    later_factor = factor_expr("before.close", "before.volume")
    factors = f"zip_with(new_bars, {_lag_array('new_bars')}, (b, before) -> if(before IS NULL, {first_factor}, {later_factor}))"
    seeded = advance_state("nvi", "seed_factors", alpha=1 / NVI_AVERAGE, decay=1)
    segment = f"slice(later_factors, at + 1, {NVI_SEGMENT_SIZE})"
    next_state = advance_state(
        "s", segment, formulas.ema_gain(NVI_AVERAGE), formulas.ema_decay(NVI_AVERAGE)
    )
    return Recurrence(
        start={
            "nvi": named_struct(level=double_literal(formulas.NVI_START), average="0D"),
            "volume": "bigint(NULL)",
        },
        steps=[
            {"factors": factors},
            _split(
                "factors",
                f"{NVI_AVERAGE} - bars",
                first="seed_factors",
                rest="later_factors",
            ),
            {
                "nvi": f"aggregate(sequence(0, size(later_factors), {NVI_SEGMENT_SIZE}), {seeded}, (s, at) -> {next_state})",
                "volume": "coalesce(try_element_at(new_bars, -1).volume, volume)",
            },
        ],
        readings={
            "nvi_black": "nvi.level",
            "nvi_red": f"if(bars >= {NVI_AVERAGE}, nvi.average, NULL)",
        },
        fold=lockstep.nvi(),
    )


def _advance_ema(ema: str, values: str, length: int) -> str:
    """Advance a seeded EMA over an array of new values."""
    return f"aggregate({values}, {ema}, (t, x) -> {_ema_step('t', 'x', length)})"


def _ema_step(ema: str, value: str, length: int) -> str:
    return f"{double_literal(formulas.ema_gain(length))} * {value} + {double_literal(formulas.ema_decay(length))} * {ema}"


def _ema_step_with_warmup(ema: str, value: str, length: int, from_bar: int = 1) -> str:
    """Advance an EMA by one bar after `s.bars` prior bars, seeding it with the mean of its first `length` values."""
    return f"""CASE WHEN s.bars < {from_bar - 1}L THEN 0D
        WHEN s.bars < {from_bar - 1 + length}L THEN {ema} + {value} / {double_literal(length)}
        ELSE {_ema_step(ema, value, length)} END"""


def _ema_blend_weight(inner_length: int, outer_length: int) -> float:
    """Return the weight w such that outer_ema(inner_ema(x)) = w * inner_ema(x) + (1 - w) * outer_ema(x)."""
    inner_decay = formulas.ema_decay(inner_length)
    return (
        formulas.ema_gain(outer_length)
        * inner_decay
        / (inner_decay - formulas.ema_decay(outer_length))
    )


def _recent_rsi(length: int) -> str:
    """Return the RSI for each bar retained in the state, newest first."""
    rsi = formulas.relative_strength("s.rises", "s.falls")
    return f"transform(rsi_{length}_sums, (s, age) -> if(bars - age > {length}, {rsi}, NULL))"


def _lag_array(values: str, default: str = "NULL") -> str:
    """Lag an array by one element, filling the first position with `default`."""
    return f"slice(concat(array({default}), {values}), 1, size({values}))"


def _split(values: str, count: str, first: str, rest: str) -> dict[str, str]:
    """Split an array after `count` elements into the columns `first` and `rest`. A negative count is treated as 0."""
    split_index = f"int(greatest({count}, 0))"
    return {
        first: f"slice({values}, 1, {split_index})",
        rest: f"slice({values}, {split_index} + 1, size({values}))",
    }


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


MACD = _build_macd_recurrence()
SHORT_RSI = _build_rsi_recurrence(formulas.RSI_SHORT)
STOCH_RSI = _build_stoch_rsi_recurrence(formulas.RSI_LONG)
NVI = _build_nvi_recurrence()
ALL_INDICATORS = (MACD, SHORT_RSI, STOCH_RSI, NVI)
