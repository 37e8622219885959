"""Shared fixtures.

Set TEST_DATA_DIR to the directory containing the sample tables for each scale factor. TEST_SCALE selects the scale
factor and defaults to the smallest.
"""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from fitmill.session import build_session
from tests.awkward_rows import copy_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("fitmill tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate large-table execution: no partition coalescing, no automatic broadcast joins and many Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample table directory for the selected scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.001")


@pytest.fixture(scope="session")
def tables(sample_dir, tmp_path_factory):
    """Return a data directory containing the sample tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_cases(sample_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tables, tmp_path_factory):
    """Return a data directory containing empty tables with the sample schemas."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(tables).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


def _connect_with_views(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).iterdir():
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


@pytest.fixture(scope="session")
def duck(tables):
    return _connect_with_views(tables)


@pytest.fixture(scope="session")
def empty_duck(empty_tables):
    return _connect_with_views(empty_tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
