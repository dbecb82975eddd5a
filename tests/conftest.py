"""Shared fixtures for the Spark session, input data directories and trained models."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.models.search import QUICK_SEARCH
from riskloom.plans.run import Run
from riskloom.sources.inputs import conform_to_schema
from tests.odd_tables import to_arrow_table, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds an input table from a subset of its columns, filling the rest with nulls."""

    def build_table(name: str, columns: str, *rows: tuple):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return conform_to_schema(
            spark.createDataFrame(to_arrow_table(name, records)), name
        )

    return build_table


@pytest.fixture(scope="session")
def trained(spark, small_dir, tmp_path_factory) -> Run:
    """Return a shared run with its scorers and blender fitted and saved. Tests must not modify its models."""
    run = Run.at(
        spark,
        small_dir,
        output_dir=str(tmp_path_factory.mktemp("trained")),
        budget=QUICK_SEARCH,
    )
    run.fit_ensemble()
    return run


@pytest.fixture
def model_dir(trained, tmp_path) -> str:
    """Copy the saved models to a temporary directory that the test can modify."""
    return str(shutil.copytree(trained.models.folder, tmp_path / "models"))
