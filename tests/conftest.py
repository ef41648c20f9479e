import os
import tempfile

import pytest

from litmine.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("litmine-tests", master="local[8]", shuffle_partitions=8,
                      driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="litmine-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows_of(df, cols=None):
    """Result rows as a sorted list of tuples (NaN-free, order-free comparison)."""
    cols = cols or df.columns
    return sorted([tuple(r[c] for c in cols) for r in df.select(*cols).collect()],
                  key=lambda t: tuple((x is None, str(x)) for x in t))
