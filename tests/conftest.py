"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

import os
from pathlib import Path

import pytest

from evenkeel.runtime import BROADCAST_ROWS_KEY, GROUP_ROWS_KEY, build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Unix domain sockets reduce latency for short Python tasks. The socket path must be short.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
        # A time zone with DST exposes code that applies the session time zone to naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("evenkeel-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size limit so that ordinary symbols and portfolios are split as hot keys."""
    spark.conf.set(GROUP_ROWS_KEY, "12")
    yield
    spark.conf.unset(GROUP_ROWS_KEY)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins by setting the broadcast thresholds to -1."""
    threshold_keys = [BROADCAST_ROWS_KEY, "spark.sql.autoBroadcastJoinThreshold"]
    for key in threshold_keys:
        spark.conf.set(key, "-1")
    yield
    for key in threshold_keys:
        spark.conf.unset(key)
