"""Shared fixtures: a Spark session and edge-case datasets."""

import logging
from threading import current_thread, main_thread

import pytest

from clickledger.operators.lookup import BROADCAST_LIMIT_SETTING
from clickledger.session import session_builder
from clickledger.sources.versioned import VersionedTable
from tests import odd_rows
from tests.support import Crash, sample_data_dir, write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST to expose time-zone-dependent results.

    Failed tasks are retried, as on a cluster.
    """
    session = (
        session_builder("tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates, ties, boundary values and malformed messages."""
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def any_data(request, odd_data) -> str:
    """Parametrize a test over the edge-case dataset and a sample dataset."""
    return odd_data if request.param == "odd" else sample_data_dir(request.param)


@pytest.fixture
def limit_broadcasts(spark):
    """Yield a function that caps the broadcast size in bytes for the rest of the test."""

    def set_limit(max_bytes: int) -> None:
        spark.conf.set(BROADCAST_LIMIT_SETTING, max_bytes)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    yield set_limit
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "clickledger")
    return caplog


@pytest.fixture
def crash_after_commits(monkeypatch):
    """Simulate a job crash immediately after every table commit."""
    original_commit = VersionedTable.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        # Streaming callbacks run in another thread, which only propagates `Exception` subclasses.
        raise Crash if current_thread() is main_thread() else RuntimeError("Crash")

    monkeypatch.setattr(VersionedTable, "commit", commit_and_crash)
