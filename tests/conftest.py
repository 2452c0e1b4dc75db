import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from eventide import session

    scratch = tempfile.mkdtemp(prefix="eventide-test-", dir="/tmp")
    spark = (
        SparkSession.builder.master("local[4]")
        .appName("eventide-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    session.prepare(spark)
    yield spark


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), os.environ.get("EVENTIDE_TEST_SNAPSHOT", "sf0.01"))


@pytest.fixture(scope="session")
def model(small_dir):
    from tests.brute import Model

    return Model(small_dir)
