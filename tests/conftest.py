"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live below the folder named by ``TEST_DATA_DIR`` (holding
``sf0.001``, ``sf0.01`` and ``sf0.1``).  The session gets a checkpoint folder
of its own, as a cluster would name one in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out_dir(tmp_path):
    """A fresh folder for the sinks one test writes."""
    return str(tmp_path)
