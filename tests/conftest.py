"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chatlake.session import BROADCAST_THRESHOLD_KEY, TASK_ROWS_KEY, build_session
from chatlake.sources.files import Folder
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with a low skew threshold, broadcast joins disabled and a non-UTC time zone.

    This lets tiny tables exercise the code paths used for large, skewed tables on a cluster.
    """
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "20")
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "strained"])
def session(request):
    """Parametrize a test over the ``spark`` and ``strained`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def run_with_stops(monkeypatch):
    """Rerun a job until it completes, injecting a failure before its first table commit, then its second, and so on.

    The ``after_stop`` callback can check the state after each failure.
    """
    original_create_text = Folder.create_text

    def fail_after(max_writes: int):
        write_counter = count()

        def create_or_fail(folder, name, text):
            if next(write_counter) >= max_writes:
                raise InterruptedError("stopped by the test")
            original_create_text(folder, name, text)

        return create_or_fail

    def run(job, after_stop=lambda: None):
        for max_writes in count():
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "create_text", fail_after(max_writes))
                try:
                    return job()
                except (InterruptedError, StreamingQueryException) as error:
                    assert "stopped by the test" in str(error)
            after_stop()

    return run


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
