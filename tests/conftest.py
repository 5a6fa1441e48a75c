"""Shared fixtures for the local SparkSession and test captures."""

import os

import pytest

from orbitrail.operators import slices
from orbitrail.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_capture

# Reduce compilation and local checksum file overhead, which dominates when running thousands of tiny jobs.
TEST_SPARK_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
    # Tiny Arrow batches force the groups passed to NumPy to span batch boundaries.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **TEST_SPARK_CONFIG,
    }
    session = build_session("orbitrail-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def small_capture():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_capture():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_capture(tmp_path_factory):
    return write_capture(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory):
    return write_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_capture", "awkward_capture"])
def capture(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def always_sliced(monkeypatch):
    """Force hot keys to be split into slices regardless of input size."""
    monkeypatch.setattr(slices, "UNSLICED_ROWS", 0)
