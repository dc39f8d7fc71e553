"""Shared fixtures for the Spark session and input data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spanpanel.session import session_builder
from tests.support.messy import write_messy_tables

# Code generated for hundreds of query plans exceeds the default JVM code cache.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST, to catch code that assumes UTC."""
    session = (
        session_builder("spanpanel-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config default for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a folder of realistic tables with about 13,000 bookings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of small tables with many ties, nulls and conflicting values."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder, seed=1)
    return str(folder)
