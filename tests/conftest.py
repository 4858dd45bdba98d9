import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import EdgeCaseData, write_dataset
from tillstream.sources.lake import Lake
from tillstream.sources.log import FileLog

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with default query planning, a time zone with daylight saving, and one retry per task."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    yield session
    # Another suite in this process may share the session and may already have stopped it.
    if session.sparkContext._jsc is not None:
        # Suppress errors that background threads may log during shutdown.
        session.sparkContext.setLogLevel("OFF")
        session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list]:
    return EdgeCaseData(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, awkward_tables) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def any_data(request) -> str:
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture(params=["typical", "awkward", "empty", "large"])
def every_data(request) -> str:
    """Extend `any_data` with the large dataset, for accuracy checks that need many rows."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def log(spark, tmp_path) -> FileLog:
    """Return an empty log that streams one file per micro-batch."""
    (tmp_path / "log").mkdir()
    return FileLog(
        spark,
        str(tmp_path / "log"),
        partitions=4,
        stream_options={"maxFilesPerTrigger": "1"},
    )
