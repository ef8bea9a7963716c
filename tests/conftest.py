import os

import pytest

from roomlens.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", app="roomlens-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
