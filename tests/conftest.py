import os
import tempfile

import pytest

from wordsift.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app="wordsift-tests",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordsift-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_root()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="wordsift-test-")
