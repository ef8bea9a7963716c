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
def small(spark):
    """Reads a table of the smallest data set."""
    return lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))
