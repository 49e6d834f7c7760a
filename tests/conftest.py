import os

import pytest

from pathcredit.operators.skew import HEAVY_ROWS_SETTING
from pathcredit.session import build_session
from pathcredit.sources.warehouse import Warehouse
from tests import made_up
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a non-UTC time zone, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "*",
        {
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            # The suite runs hundreds of tiny jobs, so reuse generated code and limit JIT overhead.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.pathcredit.buckets": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def short_legs(spark):
    """Treat keys with more than five rows as skewed, so small inputs also exercise key splitting."""
    spark.conf.set(HEAVY_ROWS_SETTING, "5")
    yield
    spark.conf.unset(HEAVY_ROWS_SETTING)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("odd"), **made_up.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))
