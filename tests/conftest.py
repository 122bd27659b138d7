"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from chartloom.session import build_session
from chartloom.sources.warehouse import Warehouse
from tests import awkward
from tests.support import write_tables

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark", max_examples=10, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "chartloom-tests",
        # Retry failed tasks, as a cluster would.
        master="local[*,2]",
        overrides={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes timestamps that are read as local time.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return input directories by name for the scale-factor, edge-case and empty datasets."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
