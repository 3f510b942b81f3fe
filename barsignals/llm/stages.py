"""Run corpus pipeline stages in sequence, each reading the materialized output of the previous stage."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barsignals.llm.frames import workspace
from barsignals.llm.jobs import read_corpus_table
from barsignals.sources.locations import Location

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
# Completion marker file in each stage directory. It contains the name of the successful attempt.
FINISHED = "finished"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the `documents` table. Outputs go to the shared directory; only the final one is retained."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with workspace(spark) as materialize_final:
        for stage_number, (name, stage) in enumerate(stages, start=1):
            with workspace(spark) as materialize_intermediate:
                materialize_output = (
                    materialize_final
                    if stage_number == len(stages)
                    else materialize_intermediate
                )
                docs = materialize_output(stage(spark, docs, data_dir), name)
    return docs


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Like `run_stages`, but checkpoint every stage's output in `output_dir` and skip completed stages.

    After an application failure, only the interrupted stage is rerun. Each attempt writes to its own directory, so
    nothing is overwritten. Input changes are not detected: use a new `output_dir` when the input changes.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = Location(spark, output_dir) / f"{stage_number}-{name}"
        if not (stage_dir / FINISHED).exists():
            attempt = f"attempt-{uuid.uuid4().hex}"
            with workspace(spark):
                stage(spark, docs, data_dir).write.parquet((stage_dir / attempt).path)
            stage_dir.publish(FINISHED, attempt)
        result_dir = stage_dir / (stage_dir / FINISHED).read_text()
        docs = spark.read.parquet(result_dir.path)
        log.info("%s left %d documents in %s", name, docs.count(), result_dir.path)
    return docs
