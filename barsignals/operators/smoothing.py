"""Exponential and rolling-window smoothing for every row of a series, implemented as window expressions.

The recurrence y[t] = x[t] + q * y[t-1] isn't a window function, but its closed form is a running sum:
y[t] = sum(x[i] * q^(n-i)) / q^(n-t), for any n. The weights stay within the range of a double only over a block of n
rows, so longer series are summed block by block. Applying the recurrence to the block totals then carries the state
from each block into the next. The chunks of a `LongSeries` are combined in the same way. The history is never
truncated. Any number of smoothers share one shuffle and one sort; series with many blocks need a second sort, by block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from barsignals.functions import formulas
from barsignals.functions.sql import columns, double_literal
from barsignals.operators.series import ROW_NO, CUMULATIVE_FRAME, LongSeries, Series

# Block sizes in descending order. Each divides the previous one, so the blocks nest.
BLOCK_ROWS = (62_500, 2_500, 500, 1)
# Weights lie between this and 1, so weighted prices never overflow and prices above 1e-58 keep full precision.
MIN_WEIGHT = 1e-250
# Compute up to this many extra running sums to avoid the sort and passes that per-block windows require.
MAX_EXTRA_SUMS = 10
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_BLOCK_COLUMNS = tuple(f"_block_{size}" for size in BLOCK_ROWS)
_BLOCK_ORDER = (*_BLOCK_COLUMNS, ROW_NO)
_ROW_INDEX = f"({ROW_NO} - 1)"


@dataclass(frozen=True)
class DecayedSum:
    """A running sum of `term`, with each value weighted by `decay` raised to its age in rows.

    Null terms count as 0, and the sum is null before `first_row`.
    """

    term: str
    decay: float
    first_row: int = 1

    @property
    def block_rows(self) -> int:
        """The largest block size whose weights are all at least `MIN_WEIGHT`."""
        return next(
            size for size in BLOCK_ROWS if self.decay ** (size - 1) >= MIN_WEIGHT
        )

    def later_blocks(self, num_rows: int) -> int:
        """Return the number of blocks after the first in a series of `num_rows` rows."""
        return max(num_rows - 1, 0) // self.block_rows

    def weighted(self, weight: str) -> str:
        return f"coalesce({self.term}, 0D) * {weight}"


def ema(value: str, length: int, from_row: int = 1) -> DecayedSum:
    """Build an exponential moving average starting at `from_row`, seeded with the mean of the first `length` values."""
    if length < 2:
        raise ValueError("a smoothing length must be at least 2")
    seed_end_row = from_row + length - 1
    decay = formulas.ema_decay(length)
    # Scale up each seed value to offset the decay applied to it by the end of the seed period.
    factor = (
        f"CASE WHEN {ROW_NO} > {seed_end_row} THEN {double_literal(formulas.ema_gain(length))} "
        f"WHEN {ROW_NO} >= {from_row} THEN pow({double_literal(decay)}, {ROW_NO} - {seed_end_row}) END"
    )
    divisor = f"if({ROW_NO} > {seed_end_row}, 1D, {double_literal(length)})"
    # Factor and divisor don't depend on the value, so Spark evaluates them once for all EMAs of this length and start.
    return DecayedSum(
        f"({value}) / {divisor} * {factor}", decay, first_row=seed_end_row
    )


def with_decayed_sums(series: Series, **sums: DecayedSum) -> Series:
    """Add one column per decayed sum. Sums added in the same call share their passes over the data."""
    numbered = series.numbered()
    summed = (
        _sum_in_chunks(numbered, sums)
        if isinstance(series, LongSeries)
        else _compute_sums(numbered, sums)
    )
    # Keep the sums outside the `if`, because Spark doesn't eliminate common subexpressions inside a branch.
    masked_sums = {
        name: f"{name} * if({ROW_NO} >= {spec.first_row}, 1D, NULL)"
        for name, spec in sums.items()
    }
    return summed.with_columns(**masked_sums)


def presort_for_sums(
    series: Series, downstream_sums: Mapping[str, DecayedSum]
) -> Series:
    """Sort by block early if downstream sums require it, before additional columns widen the rows."""
    if isinstance(series, LongSeries) or not _needs_block_windows(
        series, downstream_sums
    ):
        return series
    return _order_by_block(series.numbered(), _ROW_INDEX)


def with_rolling(series: Series, **windows: tuple[str, str, int]) -> Series:
    """Add rolling aggregates, each specified as (SQL function, column, window size in rows).

    Each window ends at the current row. The result is null unless the window is full and contains no nulls.
    """

    def add_aggregates(chunk: Series) -> Series:
        count_cols, aggregates, masked = {}, {}, {}
        for name, (function, column, size) in windows.items():
            window = chunk.over(f"ROWS {size - 1} PRECEDING")
            count_col = count_cols.setdefault(
                f"count({column}) {window}", f"_count_{name}"
            )
            aggregates[name], masked[name] = (
                f"{function}({column}) {window}",
                f"if({count_col} = {size}, {name}, NULL)",
            )
        aggregated = chunk.with_columns(
            **aggregates, **{name: expr for expr, name in count_cols.items()}
        )
        return aggregated.with_rows(
            aggregated.with_columns(**masked).rows.drop(*count_cols.values())
        )

    return series.nearby(
        add_aggregates, behind=max(size for _, _, size in windows.values()) - 1
    )


def _sum_in_chunks(series: LongSeries, sums: Mapping[str, DecayedSum]) -> Series:
    """Sum chunk by chunk. A chunk's final state is its local sum plus the previous state decayed over its length."""
    chunk_size = series.piece_rows
    row_index = f"(({ROW_NO} - 1) % {chunk_size})"
    carries = {
        f"_carried_{name}": DecayedSum(name, spec.decay**chunk_size)
        for name, spec in sums.items()
    }
    joined_df = series.carrying(
        within=lambda chunks: _compute_sums(chunks, sums, row_index),
        across=lambda chunk_ends: _compute_sums(chunk_ends.numbered(), carries),
        carried=list(carries),
    )
    final_sums = {
        name: _add_decayed_carry(name, spec, carry, row_index)
        for carry, (name, spec) in zip(carries, sums.items())
    }
    return series.with_rows(joined_df.withColumns(columns(**final_sums)).drop(*carries))


def _compute_sums(
    series: Series, sums: Mapping[str, DecayedSum], place: str = _ROW_INDEX
) -> Series:
    """Compute the sums with `place` as the 0-based row index. Series known to have few blocks use a single pass."""
    cols_by_expr, weights = {}, {}
    for name, spec in sums.items():
        weight_expr = f"pow({double_literal(spec.decay)}, {spec.block_rows - 1} - {place} % {spec.block_rows})"
        # Sums with the same decay share a weight column.
        weights[name] = cols_by_expr.setdefault(weight_expr, f"_weight_{name}")
    weighted = series.with_columns(
        **{name: expr for expr, name in cols_by_expr.items()}
    )
    sum_fn = (
        _sum_by_block if _needs_block_windows(series, sums) else _sum_in_single_pass
    )
    summed = sum_fn(weighted, sums, weights, place)
    return summed.with_rows(summed.rows.drop(*cols_by_expr.values()))


def _needs_block_windows(series: Series, sums: Mapping[str, DecayedSum]) -> bool:
    if series.most_rows is None or series.order == _BLOCK_ORDER:
        return True
    return (
        sum(spec.later_blocks(series.most_rows) for spec in sums.values())
        > MAX_EXTRA_SUMS
    )


def _sum_in_single_pass(
    series: Series,
    sums: Mapping[str, DecayedSum],
    weights: Mapping[str, str],
    place: str,
) -> Series:
    """Compute one running sum per block over the whole series. Each holds its block's total once the block ends."""
    terms, running_sums, final_sums = {}, {}, {}
    for name, spec in sums.items():
        size, term, weight = spec.block_rows, f"_term_{name}", weights[name]
        terms[term] = spec.weighted(weight)
        if not (extra_blocks := spec.later_blocks(series.most_rows)):
            running_sums[name] = (
                f"sum({term}) {series.over(CUMULATIVE_FRAME)} / {weight}"
            )
            continue
        block_index, partial_cols = f"{place} DIV {size}", [
            f"_part_{n}_{name}" for n in range(extra_blocks + 1)
        ]
        running_sums |= {
            col: f"sum(if({block_index} = {n}, {term}, 0D)) {series.over(CUMULATIVE_FRAME)}"
            for n, col in enumerate(partial_cols)
        }
        states = ["0D"]
        for col in partial_cols[:-1]:
            states.append(
                f"({states[-1]} * {double_literal(spec.decay**size)} + {col})"
            )
        local_sum = f"{_case_by_index(block_index, partial_cols)} / {weight}"
        final_sums[name] = _add_decayed_carry(
            local_sum, spec, _case_by_index(block_index, states), f"{place} % {size}"
        )
    summed = (
        series.with_columns(**terms)
        .with_columns(**running_sums)
        .with_columns(**final_sums)
    )
    return summed.with_rows(
        summed.rows.drop(*terms, *(running_sums.keys() - sums.keys()))
    )


def _sum_by_block(
    series: Series,
    sums: Mapping[str, DecayedSum],
    weights: Mapping[str, str],
    place: str,
) -> Series:
    """Compute the sums with one window partition per block, which supports any number of blocks."""
    multi_block = {
        name: s
        for name, s in sums.items()
        if series.most_rows is None or s.later_blocks(series.most_rows)
    }
    series, local_sums = _order_by_block(series, place), {}
    for name, spec in sums.items():
        block = _partition_by_block(series, spec) if name in multi_block else series
        local_sums[name] = (
            f"sum({spec.weighted(weights[name])}) {block.over(CUMULATIVE_FRAME)} / {weights[name]}"
        )
    summed = series.with_columns(**local_sums)
    return _with_block_carry(summed, multi_block, place) if multi_block else summed


def _with_block_carry(
    series: Series, sums: Mapping[str, DecayedSum], place: str
) -> Series:
    """Fold all preceding block totals on each block's first row, then propagate that state to the rest of the block."""
    block_totals, states, final_sums = {}, {}, {}
    for name, spec in sums.items():
        size = spec.block_rows
        carry_col = f"_earlier_{name}"
        block_totals[carry_col] = (
            f"collect_list(if({place} % {size} = {size - 1}, {name}, NULL)) {series.over(UNBOUNDED_FRAME)}"
        )
        merge_expr = f"(state, own) -> state * {double_literal(spec.decay**size)} + own"
        fold_expr = f"aggregate(slice({carry_col}, 1, int({place} DIV {size})), 0D, {merge_expr})"
        states[carry_col] = f"if({place} % {size} = 0, {fold_expr}, NULL)"
        state = f"first({carry_col}) {_partition_by_block(series, spec).over(CUMULATIVE_FRAME)}"
        final_sums[name] = _add_decayed_carry(name, spec, state, f"{place} % {size}")
    result = (
        series.with_columns(**block_totals)
        .with_columns(**states)
        .with_columns(**final_sums)
    )
    return result.with_rows(result.rows.drop(*block_totals))


def _add_decayed_carry(local_sum: str, spec: DecayedSum, state: str, place: str) -> str:
    """Build SQL for a block's or chunk's local sum plus the incoming `state`, decayed to 0-based row index `place`."""
    return f"{local_sum} + coalesce({state}, 0D) * pow({double_literal(spec.decay)}, {place} + 1)"


def _case_by_index(index: str, values: Sequence[str]) -> str:
    return f"CASE {index} {' '.join(f'WHEN {n} THEN {value}' for n, value in enumerate(values))} END"


def _order_by_block(series: Series, place: str) -> Series:
    """Express the same ordering with block columns so that Spark can reuse the sort for per-block windows."""
    if series.order == _BLOCK_ORDER:
        return series
    block_cols = {
        name: f"{place} DIV {size}" for name, size in zip(_BLOCK_COLUMNS, BLOCK_ROWS)
    }
    return replace(series.with_columns(**block_cols), order=_BLOCK_ORDER)


def _partition_by_block(series: Series, spec: DecayedSum) -> Series:
    """Return one series per block, using the block size of `spec`."""
    depth = BLOCK_ROWS.index(spec.block_rows) + 1
    return replace(
        series, keys=(*series.keys, *series.order[:depth]), order=series.order[depth:]
    )
