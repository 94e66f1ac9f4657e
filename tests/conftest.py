"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cohortlens.session import build_session
from cohortlens.settings import IntSetting
from cohortlens.storage.filesystem import Location
from tests import awkward_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        f"local[{os.environ.get('TEST_CPUS', '*')}]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the edge-case input tables to a temporary data folder and return its path."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.make_all_tables()
    )


@pytest.fixture
def scratch(spark, tmp_path) -> Location:
    """Return a temporary output location that does not exist yet."""
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[IntSetting | str, object], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_values = {}

    def set_conf(setting: IntSetting | str, value: object) -> None:
        key = setting.key if isinstance(setting, IntSetting) else setting
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
