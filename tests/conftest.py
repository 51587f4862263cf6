import os
import tempfile

import pytest

from zonedispatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="zonedispatch-tests-")
    session = build_session("local[4]", shuffle_partitions=4, **{"spark.checkpoint.dir": root})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
