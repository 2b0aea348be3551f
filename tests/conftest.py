"""Shared pytest fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from shiplens.session import build_session
from tests.support.tables import write_tables
from tests.support.untidy import DirtyDataGenerator

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shiplens-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The optimising JIT compiler costs more than it saves on thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Use a zone far from UTC with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small inputs are partitioned like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample marketplace data at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    """Return the path of a sample large enough to measure model accuracy."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def untidy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("untidy"), **DirtyDataGenerator(seed=7).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path):
    """Return a function that writes the given rows as tables in a source directory."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
