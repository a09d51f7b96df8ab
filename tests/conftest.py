"""Shared fixtures: one local Spark session, and the folder of the test tables."""

from __future__ import annotations

import os
import pytest

from restshred.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
