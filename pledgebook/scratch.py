"""Scratch storage in the checkpoint directory shared by all executors."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pledgebook import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="pledgebook-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join_path(get_checkpoint_dir(spark), f"{label}-{uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a directory at a `new_scratch_path` and delete it when the context exits."""
    path = new_scratch_path(spark, label)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch Parquet files, kept until application exit, and read them back.

    This truncates the lineage, so downstream steps see the same rows even if executors are lost.
    """
    path = new_scratch_path(rows.sparkSession, label)
    materialized_df = _materialize(rows, path)
    fs, hadoop_path = files.get_fs_and_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits.

    Streaming jobs run indefinitely, so they cannot rely on cleanup at application exit.
    """
    with temporary_folder(rows.sparkSession, label) as temp_dir:
        yield _materialize(rows, files.join_path(temp_dir, "rows"))


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
