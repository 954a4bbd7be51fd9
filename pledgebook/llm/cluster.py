"""Cluster utilities for corpus jobs: materialization, skew-aware joins and code distribution."""

import io
import zipfile
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pledgebook import files
from pledgebook.llm.columns import unique_column_name
from pledgebook.scratch import materialize, materialized, new_scratch_path
from pledgebook.session import default_settings

MAX_BROADCAST_BYTES = 32 << 20
LOOKUP_ROW_BYTES = 128
MAX_HOT_KEYS = 1000
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
SHARES_PER_TASK = 8

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_intermediate_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "passing_steps", default=None
)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        if cleanup_stack := _intermediate_cleanup.get():
            return cleanup_stack.enter_context(materialized(rows, label))
        return materialize(rows, label)


def store_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate results it stored."""
    with ExitStack() as cleanup_stack:
        reset_token = _intermediate_cleanup.set(cleanup_stack)
        try:
            result_df = compute()
        finally:
            _intermediate_cleanup.reset(reset_token)
        return store(result_df, label)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame, key: Column, lookup_df: DataFrame, output_col: str, salt: Column
) -> DataFrame:
    """Left join `lookup_df` on `key`, adding the match as the struct `output_col` (null if none).

    `lookup_df` has a unique `key`, the count `n_rows` of input rows with that key, and a few small
    fields. It is broadcast if its estimated size is small enough. Otherwise each hot key (over
    0.1% of the rows) is salted with a hash of `salt` to spread it across all tasks.
    """
    estimated_size = F.sum(octet_length(col("key").cast("string")) + LOOKUP_ROW_BYTES)
    n_bytes, n_rows = lookup_df.agg(estimated_size, F.sum("n_rows")).first()
    entries_df = lookup_df.select(struct("*").alias(output_col))
    key_matches = key == col(output_col)["key"]
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(entries_df), key_matches, "left")

    hot_keys_df = lookup_df.filter(col("n_rows") * MAX_HOT_KEYS > n_rows).select(
        xxhash64("key")
    )
    hot_key_hashes = [row[0] for row in hot_keys_df.collect()]

    def salt_bucket_count(join_key: Column) -> Column:
        n_buckets = SHARES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        return when(xxhash64(join_key).isin(hot_key_hashes), n_buckets).otherwise(1)

    salt_col = unique_column_name(rows, "share")
    salt_values = sequence(lit(0), salt_bucket_count(col(output_col)["key"]) - 1)
    salt_matches = pmod(F.hash(salt), salt_bucket_count(key)) == col(salt_col)
    salted_df = entries_df.withColumn(salt_col, explode(salt_values))
    return rows.join(salted_df, key_matches & salt_matches, "left").drop(salt_col)


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    file_system, zip_path = files.get_fs_and_path(
        spark, new_scratch_path(spark, package_dir.name) + ".zip"
    )
    stream = file_system.create(zip_path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(zip_path)
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())
