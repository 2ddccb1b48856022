"""Shared fixtures for the Spark session and the shop test datasets."""

import os
from pathlib import Path

import pytest

from tests.shops import RandomShop, write_shop
from tillhouse import Store, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # The optimising JIT compiler is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    """Return the rows of a small shop dataset with many edge cases, keyed by table name."""
    return RandomShop(seed=1).tables


@pytest.fixture(scope="session")
def messy_folder(messy, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture
def store(spark, messy_folder, tmp_path) -> Store:
    """Return a writable branch of the `messy` dataset."""
    return Store.open(spark, messy_folder).branch(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that groups span partition boundaries even on tiny inputs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
