import os
import tempfile

import pytest

from tillscope.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillscope-test-")
    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillscope-scratch-")
