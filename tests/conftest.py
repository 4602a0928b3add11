import os
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from shoptrail.sinks.batch_table import BatchTable
from shoptrail.storage import Location
from tests.awkward_data import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST to expose implicit UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the shared dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Provide a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing, which would hide partition-boundary bugs on small inputs."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def stop_after_commits(monkeypatch):
    """Provide a runner that injects a failure after each table commit and restarts the job until it completes."""
    original_create_marker = Location.create_marker

    def commit_then_fail(location):
        original_create_marker(location)
        raise InterruptedError("stopped on purpose")

    def run_with_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "create_marker", commit_then_fail)
            for attempt in range(20):
                try:
                    result = job()
                except (InterruptedError, StreamingQueryException) as exc:
                    assert "stopped on purpose" in str(exc)
                else:
                    assert attempt > 0, "the job committed nothing"
                    return result
        pytest.fail("the job makes no progress")

    return run_with_restarts


@pytest.fixture
def partitions_read(monkeypatch):
    """Provide a function that runs a callable and returns the partitions it scanned, keyed by table name."""
    original_scan = BatchTable._scan

    def track_partitions(func) -> dict[str, set[int]]:
        partitions_by_table = defaultdict(set)

        def scan_spy(*args):
            df = original_scan(*args)
            for path in df.inputFiles():
                if match := re.search(r"([^/]+)/data/\w+/_part=(-?\d+)/", path):
                    partitions_by_table[match[1]].add(int(match[2]))
            return df

        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "_scan", scan_spy)
            func()
        return dict(partitions_by_table)

    return track_partitions
