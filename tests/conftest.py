import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from emporium.session import build_session

    scratch = tempfile.mkdtemp(prefix="emporium-test-", dir="/tmp")
    session = build_session(master="local[8]", app_name="emporium-tests", conf={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch + "/checkpoints",
        "spark.emporium.lake.dir": scratch + "/lake",
        "spark.driver.memory": "8g",
        # Small local data: many tasks per write, and list partition folders on the driver.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
