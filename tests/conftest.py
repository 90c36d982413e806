"""Spark session and table fixtures shared by all test modules."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starforge.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_CONF, create_session_with_conf

# Most tests run many jobs on a few rows, where compiling code takes longer than running it.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.leafNodeDefaultParallelism": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **FAST_STARTUP_SETTINGS,
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge(spark: SparkSession) -> SparkSession:
    """Return a session configured to exercise large-input code paths on small tables."""
    return create_session_with_conf(spark, LARGE_INPUT_CONF)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )
