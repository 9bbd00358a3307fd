import os
from pathlib import Path

import pytest

from tests.helpers import write_inputs
from tests.odd_tables import write_edge_case_tables
from tests.small_shop import write_landing_files
from tillhouse.session import start_session
from tillhouse.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The optimising JIT compiler isn't worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Daylight saving time exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return a directory of realistic input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    """Return a directory of small input tables in which most rows have data quality issues."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> Path:
    """Return a landing directory with two days of raw CSV and JSON files."""
    return write_landing_files(tmp_path_factory.mktemp("landing"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def count_reads(spark):
    """Wrap a DataFrame and return it with an accumulator that counts every row read."""

    def with_read_counter(df):
        read_count = spark.sparkContext.accumulator(0)
        counting_rdd = df.rdd.map(lambda row: read_count.add(1) or row)
        return spark.createDataFrame(counting_rdd, df.schema), read_count

    return with_read_counter


@pytest.fixture
def run_on(spark, tmp_path):
    """Write the given rows as input tables and run a predefined query on them."""
    return lambda query, **tables: query(spark, str(write_inputs(tmp_path, **tables)))
