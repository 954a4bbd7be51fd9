"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pledgebook.jobs import JOBS
from pledgebook.session import build_session, default_settings
from pledgebook.sources.books import Books, read_books
from tests.building import write_books
from tests.comparing import assert_same_rows
from tests.odd_books import EdgeCaseBooksGenerator

# Disable auto broadcast joins and partition coalescing so tiny tables are planned like large ones.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a non-UTC zone with daylight saving: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("pledgebook tests", settings)


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, CLUSTER_LIKE_CONFIG):
        yield


def get_folder_from_env(env_var: str, contents: str) -> Path:
    """Return the folder path in an environment variable, failing the test if it is not set."""
    if not os.environ.get(env_var):
        pytest.fail(f"set {env_var} to the folder that holds {contents}", pytrace=False)
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(get_folder_from_env("TEST_DATA_DIR", "sf0.01 and sf0.1") / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(get_folder_from_env("TEST_DATA_DIR", "sf0.01 and sf0.1") / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseBooksGenerator(seed=2).tables()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, odd_rows: dict[str, list[dict]]
) -> str:
    return write_books(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_books(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows as tables in a new folder."""
    return lambda **rows: write_books(tmp_path_factory.mktemp("books"), **rows)


@pytest.fixture(scope="session")
def books_of(
    spark: SparkSession, folder_of: Callable[..., str]
) -> Callable[..., Books]:
    """Return a factory that builds `Books` from the given rows."""
    return lambda **rows: read_books(spark, folder_of(**rows))


@pytest.fixture(scope="session")
def expect(
    spark: SparkSession, folder_of: Callable[..., str]
) -> Callable[..., Callable]:
    """`expect(job, *columns, **tables)(*rows)` runs a job on the tables and checks its output."""

    def run_job(job: str, *columns: str, **tables: list[dict]) -> Callable:
        result = JOBS[job](spark, folder_of(**tables)).select(*columns or ["*"])
        return lambda *rows: assert_same_rows(result, rows)

    return run_job
