from __future__ import annotations

import os
import tempfile

import pytest

from basketry.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketry-test-")
    session = build_session(
        "local[4]",
        "basketry-tests",
        spark__sql__shuffle__partitions="8",
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
