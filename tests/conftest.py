"""Shared fixtures for the Spark session and input data directories."""

import os
import sys
import tempfile
import threading
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbledger.gold import loading
from curbledger.session import build_session
from tests.messy_city import write_messy_city


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-"))


@pytest.fixture
def folder(scratch: Path) -> Path:
    """Create an empty temporary directory for one test."""
    return Path(tempfile.mkdtemp(dir=scratch))


@pytest.fixture(scope="session")
def spark(scratch: Path) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Jerusalem",
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def impact_computed_once() -> Iterator[None]:
    """Memoize ``load_impact`` so the many queries over one dataset share a single computation."""
    cached_load = cache(loading.load_impact)
    lock = threading.Lock()

    def load_once(*args, **kwargs):
        with lock:
            return cached_load(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        for name, module in list(sys.modules.items()):
            if name.startswith("curbledger.") and hasattr(module, "load_impact"):
                patch.setattr(module, "load_impact", load_once)
        yield


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_city() -> str:
    """Return the path to the smallest shared sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_city() -> str:
    """Return the path to a sample dataset large enough to measure model error."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_city(scratch: Path) -> str:
    return write_messy_city(scratch / "messy-city")
