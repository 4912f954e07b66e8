"""Fixtures for the shared Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_data import write_edge_case_tables
from tests.sessions import settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def as_at_scale(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        yield


def _data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name).resolve())


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small tables with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(odd_dir, tmp_path_factory) -> str:
    """Return a directory of empty tables with the same schemas as those in ``odd_dir``."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)
