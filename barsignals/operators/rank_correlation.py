"""Cross-sectional rank correlation between indicators and forward returns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsignals.operators.bars import BarDeliveries
from barsignals.operators.indicators import with_all_indicators

HORIZON = 5
MEASURES = {name: name for name in ("rsi_2", "rsi_14", "stoch_k", "stoch_d")} | {
    "macd_gap": "try_divide(100 * (macd_black - macd_red), close)",
    "nvi_gap": "try_divide(100 * (nvi_black - nvi_red), nvi_red)",
}
MIN_TICKERS = 3


def measures_and_returns(bars: BarDeliveries) -> DataFrame:
    """Compute each bar's `MEASURES` and percentage forward return (`gain`). Missing values are null or NaN.

    Values are rounded to four decimals so that those differing only by floating-point error rank as ties.
    """
    exprs = MEASURES | {"gain": "try_divide(100 * (later - close), close)"}
    rounded_cols = [
        F.expr(f"rint(10000 * {expr}) / 10000 + 0 AS {name}")
        for name, expr in exprs.items()
    ]
    return bars.closes().select(
        lambda series: with_all_indicators(series.shifted(HORIZON, later="close")),
        *bars.sized_key(),
        *rounded_cols,
    )


def spearman(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Compute each measure's Spearman correlation with `gain` per group, where at least `MIN_TICKERS` have both.

    Ties get their average rank, and the correlation is null if either input is constant. A group has one row per
    ticker regardless of history length. Each row is shuffled once, and all its measures are ranked in the same task.
    """

    def compute_centred_ranks(values: np.ndarray) -> np.ndarray:
        _, inverse_indices, tie_counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        return (np.cumsum(tie_counts) - (tie_counts + len(values)) / 2)[inverse_indices]

    def correlate(values: np.ndarray, returns: np.ndarray) -> tuple[int, float | None]:
        valid_mask = ~(np.isnan(values) | np.isnan(returns))
        x = compute_centred_ranks(values[valid_mask])
        y = compute_centred_ranks(returns[valid_mask])
        denominator = np.sqrt((x * x).sum() * (y * y).sum())
        return len(x), (
            np.clip((x * y).sum() / denominator, -1, 1) if denominator else None
        )

    def correlate_group(group: pa.Table) -> pa.Table:
        returns = group["gain"].to_numpy()
        counts, correlations = zip(
            *(correlate(group[name].to_numpy(), returns) for name in measures)
        )
        keys = {name: pa.repeat(group[name][0], len(measures)) for name in group_cols}
        results = {
            "tickers": pa.array(counts, pa.int64()),
            "rank_correlation": pa.array(correlations, pa.float64()),
        }
        return pa.table({**keys, "measure": list(measures), **results})

    result_fields = StructType.fromDDL(
        "measure string, tickers bigint, rank_correlation double"
    )
    schema = StructType([*df.select(*group_cols).schema, *result_fields])
    corr_df = (
        df.select(*group_cols, "gain", *measures)
        .groupBy(*group_cols)
        .applyInArrow(correlate_group, schema)
    )
    return corr_df.where(F.col("tickers") >= MIN_TICKERS)
