from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from recordlake.session import build_session
from tests.builders import SKEW_SETTINGS, session_with


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The suite runs thousands of tiny jobs, so code generation and file listing dominate its runtime.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a session in which small inputs exercise the code paths for large, skewed data."""
    return session_with(spark, SKEW_SETTINGS)


@pytest.fixture(params=["ordinary", "crowded"])
def either_spark(request, spark, crowded_spark) -> SparkSession:
    return spark if request.param == "ordinary" else crowded_spark


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_tables) -> str:
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_tables) -> str:
    return os.path.join(sample_tables, "sf0.01")
