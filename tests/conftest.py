"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from loadloom.fleet import Fleet
from loadloom.operators import ordering
from loadloom.session import build_session
from loadloom.sources.storage import materialize
from tests.builders import write_dirty_fleet


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure, monkeypatch):
    """Force large-scale query plans on small inputs: many range partitions and shuffle joins."""
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the smallest provided fleet dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a synthetic fleet with many data quality issues and return its directory."""
    return write_dirty_fleet(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def features(spark, data_dir):
    """Return the materialized feature table of the smallest fleet."""
    return materialize(Fleet(spark, data_dir).features)
