import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("request_log", "codes", "shops", "support_tickets")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("listinglens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="listinglens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="listinglens-out-")
