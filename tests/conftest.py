"""One Spark session for all tests, and the folder of sample tables named by ``TEST_DATA_DIR``."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import add_file
from tillscope.operators.joins import BROADCAST_SETTING
from tillscope.session import build_session
from tillscope.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Thousands of generated classes overflow the default JVM code cache.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces large-data code paths by disabling broadcasts and shuffle partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of sample tables"
    )


@pytest.fixture(scope="session")
def data_dir(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_file(base_dir, table_name, [])
    return str(base_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
