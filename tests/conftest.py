"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import make_edge_case_tables, write_tables
from tests.support import settings, start_session, get_supplied_data_dir
from wattshed.sources.zones import Zones

# Disable automatic broadcast joins and AQE partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "supplied": get_supplied_data_dir("sf0.001"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["supplied", "odd", "empty"])
def data(
    request: pytest.FixtureRequest, spark: SparkSession, data_folders: dict[str, str]
) -> Iterator[str]:
    """Yield each data directory. Edge-case data runs with ``LARGE_DATA_CONF`` and a fractional-hour UTC offset."""
    edge_case_conf = {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    with settings(spark, edge_case_conf if request.param == "odd" else {}):
        yield data_folders[request.param]


@pytest.fixture
def zones(tmp_path: Path) -> Zones:
    (tmp_path / "data [1]" / "raw").mkdir(parents=True)
    return Zones(str(tmp_path / "data [1]"), str(tmp_path / "lake"))
