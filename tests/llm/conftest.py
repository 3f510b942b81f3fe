import os
from pathlib import Path

import pytest

from barsignals.llm.frames import BROADCAST_BYTES_OPTION
from barsignals.operators.skew import CHUNK_ROWS_OPTION
from tests.support import new_session

LOW_PARALLELISM_OPTIONS = {"spark.sql.shuffle.partitions": "2"}


@pytest.fixture(scope="module")
def session(spark):
    return new_session(spark, LOW_PARALLELISM_OPTIONS)


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session that disables broadcast joins and treats keys with more than five rows as skewed."""
    limits = {
        BROADCAST_BYTES_OPTION: "0",
        CHUNK_ROWS_OPTION: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return new_session(
        spark,
        LOW_PARALLELISM_OPTIONS
        | limits
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
