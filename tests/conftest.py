"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the samples (sf0.001, sf0.01, odd, ...) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cartwheel.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartwheel-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "ckpt"),
                            driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
