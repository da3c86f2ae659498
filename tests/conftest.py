import os
import tempfile

import pytest

from zonecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "zonecast-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.sql.session.timeZone": "UTC",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zonecast-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="zonecast-test-")
