"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from headwire.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_SLICE_ROWS_SETTING
from headwire.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers import test doubles by module name, so add the repository root to PYTHONPATH.
    search_path = [str(Path(__file__).parents[1]), os.getenv("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so a few dozen rows trigger group splitting and salted joins."""
    thresholds = {
        MIN_SLICE_ROWS_SETTING: "10",
        MAX_BROADCAST_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
