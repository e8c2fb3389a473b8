"""Shared fixtures: one local Spark session and the exported test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` exports; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from chainlens.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="chainlens-test-")
    session = build_session(
        "local[4]",
        app_name="chainlens-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _release_cached_tables(request):
    """Each test runs its own jobs; drop what they persisted once it ends."""
    yield
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").catalog.clearCache()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")
