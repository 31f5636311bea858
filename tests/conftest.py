"""Shared pytest fixtures: the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from labcohort.operators.sizing import BROADCAST_BYTES, TASK_BYTES, TASK_ROWS
from labcohort.session import build_session
from labcohort.storage.store import Step
from tests.support.messy import generate_messy_tables
from tests.support.tables import LabDataBuilder, write_tables

# The tests run many tiny jobs, for which the JVM's optimizing compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST. No result may depend on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC {FAST_STARTUP_JVM_OPTIONS}",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("labcohort-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(settings):
    """Force the large-table code paths on small data: disable broadcasts and trigger key splitting."""
    settings(
        {
            TASK_BYTES: 0,
            TASK_ROWS: 12,
            BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test on both the default and the large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample():
    """Return the directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a directory of tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of tables that are empty except for one report run."""
    run = {"run_id": 1, "launched_at": "2024-03-05 10:00:00"}
    return write_tables(tmp_path_factory.mktemp("empty"), {"report_run": [run]})


@pytest.fixture
def small(tmp_path):
    """Return a builder for hand-written lab test data."""
    return LabDataBuilder(tmp_path / "labs")


@pytest.fixture
def written(monkeypatch):
    """Return a list that captures every DataFrame written as Parquet, including staged ones."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a function that injects one crash right after the first write matching ``predicate``."""

    def inject_failure(predicate=lambda step, table: True):
        original_write = Step.write
        failure_pending = [True]

        def failing_write(step, table, *args, **kwargs):
            original_write(step, table, *args, **kwargs)
            if failure_pending and predicate(step, table):
                failure_pending.clear()
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Step, "write", failing_write)

    return inject_failure
