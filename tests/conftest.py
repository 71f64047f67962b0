"""Shared fixtures: one local Spark session and the stored test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1
table folders (and the ``odd`` folder of tables with nulls, repeats and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tagwatch.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tagwatch-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
