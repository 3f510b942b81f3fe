"""Test that an interrupted pipeline resumes after its last completed stage."""

import pytest
from pyspark.errors import SparkRuntimeException

from barsignals.llm.stages import resume_stages
from tests.support import collect_tuples


def test_resume_reruns_only_failed_stage(session, tmp_path):
    session.range(0, 6, 1, 2).toDF("doc_id").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stage_calls = []

    def run_pipeline(*conditions: str) -> list[tuple]:
        def make_filter_stage(condition: str):
            return lambda spark, docs_df, data_dir: stage_calls.append(
                condition
            ) or docs_df.where(condition)

        stages = [("filter", make_filter_stage(condition)) for condition in conditions]
        return sorted(
            collect_tuples(
                resume_stages(session, stages, str(tmp_path), str(tmp_path / "out"))
            )
        )

    failing_condition = "assert_true(doc_id < 5) IS NULL"
    with pytest.raises(SparkRuntimeException):
        run_pipeline("doc_id > 1", failing_condition)
    assert (
        run_pipeline("doc_id > 1", "doc_id < 4")
        == run_pipeline("doc_id > 1", "doc_id < 4")
        == [(2,), (3,)]
    )
    assert stage_calls == ["doc_id > 1", failing_condition, "doc_id < 4"]
