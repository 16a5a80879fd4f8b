import os
from pathlib import Path

import pytest

from daybook.operators import joins
from daybook.session import build_session
from daybook.sinks.warehouse import Warehouse
from tests import odd_rows
from tests.support import write_tables


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # `measured` reads every stage of its jobs, and Spark evicts skipped stages first.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    """Sample tables large enough to evaluate the accuracy of estimates and models."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse whose path contains URI and glob special characters."""
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test twice: with default settings, and with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
