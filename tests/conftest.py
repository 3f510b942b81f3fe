import os
from pathlib import Path

import pytest

from barsignals.session import build_session
from tests.odd_market import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.memory": "4g",
        # On tiny tables, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Disable artifact isolation so that test sessions can share generated classes.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("barsignals-tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd-market"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-market"))
