"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from lotline.session import build_session
from lotline.sources.scratch import CHECKPOINT_DIR_KEY
from lotline.sources.subfolders import MAX_WRITERS_KEY
from lotline.sources.warehouse import Warehouse
from tests.support import worked_example
from tests.support.awkward import generate_edge_case_tables
from tests.support.datasets import write_dataset
from tests.support.plans import CapturedWrite, get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A dataset of 2,000 properties with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small dataset that is mostly edge cases."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def writes(monkeypatch) -> list[CapturedWrite]:
    """Capture every `DataFrameWriter.parquet` call made during one test."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        max_writers = int(writer._spark.conf.get(MAX_WRITERS_KEY))
        captured_writes.append(
            CapturedWrite(path, get_query_plan(writer._df), max_writers)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


@pytest.fixture(scope="session")
def example_csv(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("example") / "feed.csv"
    path.write_text(worked_example.FEED, encoding="utf-8")
    return str(path)
