"""Shared fixtures for the Spark session and test data."""

import os
from contextlib import contextmanager
from itertools import count

import pytest
from hypothesis import HealthCheck, settings

from askledger.operators.typed_logs import TypedLogs
from askledger.session import session_builder
from askledger.sources.files import Location
from askledger.sources.tables import ARCHIVE_TABLE, Table
from tests.builders import create_logs_df
from tests.two_days import ARCHIVED_ENTRIES

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The suite runs thousands of tiny jobs, so the optimizing JIT compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("askledger-tests")
        .master("local[*]")
        # Keep this low: streaming queries write files for each partition in every micro-batch.
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def snapshots():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_snapshot(snapshots):
    return f"{snapshots}/sf0.001"


@pytest.fixture(scope="session")
def snapshot(snapshots):
    return f"{snapshots}/sf0.01"


@pytest.fixture(scope="session")
def two_days(spark):
    return TypedLogs(create_logs_df(spark, ARCHIVED_ENTRIES))


@pytest.fixture
def archive(tmp_path):
    return str(tmp_path / "archive")


@pytest.fixture
def filled(spark, archive):
    """Return the path of a populated archive whose latest entry is from Tuesday at 08:30:05."""
    Table(spark, archive, ARCHIVE_TABLE).append(create_logs_df(spark, ARCHIVED_ENTRIES))
    return archive


@pytest.fixture
def labels(tmp_path):
    return str(tmp_path / "labels")


@pytest.fixture
def stop_next_write(monkeypatch):
    """Return a context manager that simulates a crash while committing a table write.

    The job fails after its data files are written and `moves` file moves have completed. The
    first move commits the change, and each later one moves a file into or out of the table.
    """
    original_move_to = Location.move_to

    @contextmanager
    def inject_failure(table_path: str = "", moves: int = 0):
        move_counter = count()

        def failing_move_to(source, target):
            if target.path.startswith(table_path) and next(move_counter) == moves:
                raise InterruptedError("stopped by the test")
            return original_move_to(source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "move_to", failing_move_to)
            yield

    return inject_failure
