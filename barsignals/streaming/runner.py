"""Run streaming queries that write to tables with exactly-once semantics."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsignals.session import session_options
from barsignals.sources.inputs import stream_table
from barsignals.sources.locations import Location
from barsignals.sources.scratch import temporary_results
from barsignals.sources.tables import WriterStep

log = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 10
# Defaults for options that the session doesn't set.
STREAM_OPTIONS = {
    # Use RocksDB so that the state for a backlog doesn't have to fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state store's row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output here waits on a watermark, so state eviction can be deferred to the next micro-batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Pace:
    """A stream's micro-batch size and trigger interval.

    Attributes:
        files_per_batch: Maximum files per micro-batch, oldest first. Set it only if files land in row order.
            If unset, all available files form one micro-batch, within which order doesn't matter.
        every: Processing-time interval at which to poll for new files, such as "1 minute". If unset, the stream
            stops once it has processed all available input.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        return stream_table(spark, data_dir, table_name, self.files_per_batch)


CATCH_UP_TRIGGER = Pace()


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, WriterStep], None],
    output_dir: str,
    stream_name: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Call `apply_batch` on each micro-batch, blocking until the stream terminates.

    After a restart, Spark may replay the last micro-batch. `apply_batch` must pass the step to every table it
    writes. Tables skip steps they have already committed, so each row is applied exactly once.
    """
    spark = stream_df.sparkSession
    checkpoint = Location(spark, f"{output_dir}/_streams/{stream_name}")
    writer_id = _get_writer_id(checkpoint)

    def apply_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams, but these are ordinary batch queries.
        with session_options(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), temporary_results():
            apply_batch(batch_df, WriterStep(writer_id, batch_id))

    trigger = (
        {"availableNow": True}
        if trigger_config.every is None
        else {"processingTime": trigger_config.every}
    )
    stream_writer = (
        stream_df.writeStream.foreachBatch(apply_batch_with_aqe)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with session_options(
        spark,
        {key: spark.conf.get(key, default) for key, default in STREAM_OPTIONS.items()},
    ):
        query = stream_writer.option("checkpointLocation", checkpoint.path).start()
    try:
        _monitor_query(query)
    finally:
        query.stop()


def report_out_of_order(row_count: int) -> None:
    if row_count:
        log.warning(
            "%d rows were skipped because their file landed after files with later rows",
            row_count,
        )


def _monitor_query(query: StreamingQuery) -> None:
    """Wait for the query to terminate, periodically logging the number of rows dropped by the watermark."""
    last_reported_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_reported_batch_id and progress.numInputRows:
                report_out_of_order(
                    sum(
                        state.numRowsDroppedByWatermark
                        for state in progress.stateOperators
                    )
                )
                last_reported_batch_id = progress.batchId


def _get_writer_id(checkpoint: Location) -> str:
    """Get or create the stream's writer id. It is stored in the checkpoint because batch ids are scoped to it."""
    writer_id_file = checkpoint / "writer"
    if not writer_id_file.exists():
        checkpoint.publish("writer", uuid.uuid4().hex)
    return writer_id_file.read_text()
