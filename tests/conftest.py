import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import build_session

    state = tempfile.mkdtemp(prefix="rivulet-tests-")
    session = build_session("rivulet-tests", master="local[4]", shuffle_partitions=8, checkpoint_dir=state)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def small_buckets(spark):
    """Force the bucketed running-scan plan even on tiny inputs."""
    key = "spark.rivulet.scan.rowsPerBucket"
    spark.conf.set(key, "7")
    yield
    spark.conf.unset(key)


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"
