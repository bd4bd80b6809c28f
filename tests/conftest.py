import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from platewatch.session import build_session
from platewatch.sources.warehouse import Warehouse
from tests.hostile_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone far from UTC so that converting a date through a timestamp shows up as an off-by-one day.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[8]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse in a directory whose name requires URL encoding."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sf0.01", "hostile", "empty"])
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the input directory, parametrized over the standard, edge-case and empty datasets."""
    if request.param == "hostile":
        return request.getfixturevalue("hostile_dir")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"), {})
    return str(request.getfixturevalue("data_root") / request.param)
