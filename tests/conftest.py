from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a UTC offset with a half hour to catch day or hour logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Directory with small tables of edge-case rows and the stored models."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.build_tables(small_dir)
    )


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Directory with two files per data table: the smallest regular dataset and the edge-case rows."""
    folder = tmp_path_factory.mktemp("mixed")
    for name, table in odd_tables.build_tables(small_dir).items():
        regular = (
            {}
            if name.startswith("model_")
            else {"ordinary": pq.read_table(f"{small_dir}/{name}.parquet")}
        )
        (folder / f"{name}.parquet").mkdir()
        odd_tables.write(folder / f"{name}.parquet", {"awkward": table, **regular})
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Directory where every table is empty except for the stored models."""
    tables = odd_tables.build_tables(small_dir)
    truncated = {
        name: table if name.startswith("model_") else table.slice(0, 0)
        for name, table in tables.items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), truncated)
