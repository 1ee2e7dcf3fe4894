"""Shared fixtures for the Spark session and the test data folders."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from pricelever.operators.skew import HOT_ROWS_OPTION
from pricelever.session import build_session
from pricelever.sources.extracts import WHOLE_FILE_OPTION
from tests.samples import make_dirty_copy

# These thresholds are low enough to split the larger products and extracts in sf0.001, but not the smaller ones.
SPLITTING_OPTIONS = {
    HOT_ROWS_OPTION: "20",
    WHOLE_FILE_OPTION: "3000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def with_options(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that sets session options, and restore the original values after the test."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for option, value in options.items():
            original_values.setdefault(option, spark.conf.get(option, None))
            spark.conf.set(option, value)

    yield set_options
    for option, value in original_values.items():
        spark.conf.unset(option)
        if value is not None:
            spark.conf.set(option, value)


@pytest.fixture
def as_on_a_cluster(with_options: Callable[[dict[str, str]], None]) -> None:
    """Force the large-data code paths on small inputs: split hot keys and files, and disable auto broadcast joins."""
    with_options(SPLITTING_OPTIONS)


@pytest.fixture(params=["whole", "split"])
def both_paths(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default options and with `as_on_a_cluster`."""
    if request.param == "split":
        request.getfixturevalue("as_on_a_cluster")


def tables(scale_factor: str) -> str:
    """Return the test data folder for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return tables("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_dirty_copy(small_dir, tmp_path_factory.mktemp("rough"))
