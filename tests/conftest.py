"""Shared fixtures: one local Spark session and the test tables folder.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duck

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="strata-tests", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


__all__ = ["assert_same_rows", "duck"]
