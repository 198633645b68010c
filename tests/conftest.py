"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spokecast.session import start_session
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def java_options() -> str:
    """JVM options that disable the optimizing JIT, as test queries are too short to benefit."""
    return "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory, java_options: str) -> SparkSession:
    """A Spark session in a time zone with daylight saving, which must not affect any result."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory whose feeds cover edge cases."""
    return samples.write_feeds(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_feeds()
    )


@pytest.fixture
def setting(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
