"""Streaming job that updates world index levels as quotes arrive."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.operators.board import compute_index_changes, get_index_closes
from barsignals.sources import layouts
from barsignals.sources.inputs import read_table
from barsignals.sources.scratch import materialize, resolve_output_dir
from barsignals.sources.tables import WriterStep
from barsignals.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream


def stream_index_pulse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update each world index's level and daily change from quotes that may arrive out of order.

    The streaming state holds the latest quote per index and day. That is only one small row per index per day, so
    no watermark is needed and late quotes are never dropped.
    """
    output = resolve_output_dir(spark, output_dir)
    pulse_table = layouts.LIVE_PULSE.within(spark, output)

    def apply_batch(closes_df: DataFrame, step: WriterStep) -> None:
        indices_df = read_table(spark, data_dir, "world_indices")
        pulse_table.replace(
            compute_index_changes(materialize(closes_df, "index-closes"), indices_df),
            step,
        )

    closes_stream = get_index_closes(pace.read(spark, data_dir, "index_quotes"))
    run_stream(
        closes_stream, apply_batch, output, "index_pulse", pace, output_mode="complete"
    )
    return pulse_table.read()
