"""Shared fixtures for the Spark session, data directories and warehouses."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from watchloom.session import build_session
from watchloom.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to expose time zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("watchloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium-sized sample dataset."""
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of the largest sample dataset, used for accuracy tests."""
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case inputs with nulls, duplicates, ties and boundary values."""
    return made_up.write_inputs(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables."""
    return made_up.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the datasets. The edge-case dataset disables auto-broadcast to exercise shuffle joins."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def other_warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return a second warehouse with a space in its path."""
    return Warehouse(spark, str(tmp_path / "other warehouse"))


@pytest.fixture
def session_setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark settings for one test, then reset them to their defaults."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(session_setting: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins."""
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def no_coalescing(session_setting: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that even small inputs are spread across shuffle partitions."""
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
