import os
import tempfile

import pytest

from quarry.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", shuffle_partitions=8, app_name="quarry-tests",
        conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="quarry-test-warehouse-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_path("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_path("odd")
