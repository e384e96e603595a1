import os
import tempfile

import pytest

from mirrorline.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", app_name="mirrorline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
