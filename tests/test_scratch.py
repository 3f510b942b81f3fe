"""Intermediate results stay in the folder that all executors share."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from barsignals.sources import scratch


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


@pytest.fixture
def without_shared_folder(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.barsignals.unset")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)


def test_results_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    unscoped_file = get_first_input_file(scratch.materialize(spark.range(3), "earlier"))
    with scratch.temporary_results():
        scoped_file = get_first_input_file(
            scratch.materialize(spark.range(3), "inside")
        )
        assert (
            scoped_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_retained_result_exists_until_outer_scope_exits(spark):
    with scratch.temporary_results():
        with scratch.temporary_results() as retain:
            retained_file = get_first_input_file(retain(spark.range(3), "kept"))
        assert retained_file.exists()
    assert not retained_file.exists()


def test_local_session_without_checkpoint_dir_uses_temp_dir(
    spark, without_shared_folder
):
    assert scratch.materialize(spark.range(3), "local").count() == 3


def test_cluster_without_checkpoint_dir_raises(
    spark, without_shared_folder, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_dir(spark, "cluster")
