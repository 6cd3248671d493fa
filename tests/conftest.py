import os
from pathlib import Path

import pytest

from gridtally.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import Warehouse, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "Europe/Rome",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark) -> Warehouse:
    """Return a warehouse of realistic sample tables, large enough to train the models."""
    return Warehouse(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse of small edge-case tables."""
    return write_warehouse(
        spark, tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def warehouse(request) -> Warehouse:
    return request.getfixturevalue(request.param)
