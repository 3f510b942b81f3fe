"""Incrementally update saved daily indicator states from new deliveries, avoiding a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.recurrences import ALL_INDICATORS
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.last_bar import advance_states, compute_latest_states
from barsignals.operators.series import PACKED
from barsignals.sources.scratch import materialize


def roll_forward(
    states_df: DataFrame, new_bars: BarDeliveries, history: BarDeliveries
) -> DataFrame:
    """Apply `new_bars` to the saved states, matching `compute_latest_states` over `history`, which includes them.

    A ticker is updated incrementally if all its new bars are later than its saved bar. It is recomputed from
    `history` only if a new bar predates the saved bar or changes its values. This also makes the update
    idempotent.
    """
    revision_expr = f"""exists({PACKED}, b ->
        b.bar_date < bar_date OR (b.bar_date = bar_date AND (b.close != price OR b.volume != volume)))"""
    batch_df = new_bars.closes().packed().join(states_df, "ticker", "left")
    batch_df = materialize(
        batch_df.withColumn("revised", F.expr(f"coalesce({revision_expr}, false)")),
        "arrivals",
    )

    later_bars_expr = (
        f"filter({PACKED}, b -> bar_date IS NULL OR b.bar_date > bar_date)"
    )
    advanced_df = advance_states(
        batch_df.where("NOT revised"), ALL_INDICATORS, "bar_date", later_bars_expr
    )

    revised_tickers_df = materialize(
        batch_df.where("revised").select("ticker"), "revised-tickers"
    )
    recomputed_df = compute_latest_states(history.of(revised_tickers_df).closes())
    unchanged_df = states_df.join(batch_df, "ticker", "left_anti")
    return unchanged_df.unionByName(advanced_df.select(states_df.columns)).unionByName(
        recomputed_df
    )
