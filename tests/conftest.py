"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from stumpline.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run without a cluster: give the session a private shared folder.
    folder = tempfile.mkdtemp(prefix="stumpline-tests-")
    session = build_session("local[4]", "stumpline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": folder})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]
