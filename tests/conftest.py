"""Shared fixtures, including the local Spark session and sample data folders."""

import os
import uuid
from contextlib import ExitStack

import pytest

from tallyhouse.operators import skew
from tallyhouse.session import build_session, defaulting_to
from tallyhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallyhouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as ``sf0.01`` to its sample data folder."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: os.path.join(root, scale)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def settings(spark):
    """Yield a function that applies Spark settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(defaulting_to(spark, conf))


@pytest.fixture
def as_on_a_cluster(settings, monkeypatch):
    """Simulate large tables: split hot keys and disable broadcasts and partition coalescing."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
