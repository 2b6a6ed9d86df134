"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from sluicebox import Warehouse, build_session
from sluicebox.sources.scratch import make_unique_name
from tests.odd_data import make_edge_case_tables
from tests.tables import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose results that depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with a unique, empty namespace."""
    return Warehouse(spark, make_unique_name("test"), str(tmp_path / "tables"))


@pytest.fixture
def stop_before(warehouse, monkeypatch):
    """Return a context manager that injects and expects a failure just before a table is written."""

    @contextmanager
    def inject_failure(method, table):
        original_write = getattr(warehouse, method)

        def write_or_fail(name, *args, **kwargs):
            if name == table:
                raise ConnectionError
            return original_write(name, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(warehouse, method, write_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, with about 32,000 trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of small multi-file tables with nulls, NaN, duplicates and boundary values."""
    return write_data_dir(
        tmp_path_factory.mktemp("odd") / "with space", make_edge_case_tables(), files=2
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory in which every table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
