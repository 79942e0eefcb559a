"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from offblock.models.fitting import LOGISTIC
from offblock.plans.preparation import FeatureTables, prepared_tables
from offblock.plans.training import train_models
from offblock.runtime import start_session
from tests.awkward_rows import generate_edge_case_tables
from tests.helpers import SMALL_BOOSTED, SMALL_FOREST, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "offblock-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Tests run thousands of tiny jobs, too short to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # They also write thousands of tiny files: skip checksums, _SUCCESS markers and listing jobs.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.offblock.buckets": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(scratch_dir / "shared"))
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values until the test ends."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def feature_tables(spark: SparkSession, medium_dir: str) -> FeatureTables:
    return prepared_tables(spark, medium_dir)


@pytest.fixture(scope="session")
def models_dir(
    spark: SparkSession,
    feature_tables: FeatureTables,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    output_dir = str(tmp_path_factory.mktemp("models"))
    train_models(
        spark,
        feature_tables.output.path,
        output_dir,
        [LOGISTIC, SMALL_FOREST, SMALL_BOOSTED],
    )
    return output_dir
