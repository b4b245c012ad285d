"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from searchperf.session import build_session
from searchperf.sources.warehouse import Warehouse
from tests.made_up import (
    to_arrow_table,
    make_edge_case_tables,
    nullify_nullable_columns,
    write_snapshot,
)


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a DST time zone far from Tokyo. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A snapshot of realistic tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A snapshot of edge cases: nulls, ties, duplicates and boundary values."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    """A snapshot with every nullable column set to null."""
    return write_snapshot(
        tmp_path_factory.mktemp("blank"),
        **nullify_nullable_columns(make_edge_case_tables(seed=1))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A snapshot of empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "blank_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over all four snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """A factory that creates a DataFrame from tuples and a schema."""
    return lambda rows, schema: spark.createDataFrame(
        to_arrow_table(rows, schema), schema
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
