"""Helpers for reading file streams and running micro-batch jobs."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pledgebook import files
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.scratch import materialized
from pledgebook.session import default_settings
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.catalogue import Table

# Late data must never be dropped, so no job sets a watermark and state is never evicted.
# RocksDB keeps that state on disk, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the table's schema."""
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(table.schema).parquet(folder)


def start_streaming_job(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and a 1-based version.

    `process_batch` must be idempotent, since a restart may replay the last batch with the same
    rows and version. `every` is the trigger interval; without one, the job processes all available
    data and stops.
    """
    trigger = {"processingTime": f"{every.total_seconds()} seconds"} if every else {}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", files.join_path(folder, "progress"))
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id + 1))
    )
    with default_settings(stream.sparkSession, STATE_STORE_CONFIG):
        return writer.start()


def add_to_totals(
    totals: KeyedTable, version: int, deltas: DataFrame, count: str
) -> None:
    """Add deltas to the stored totals by key. Idempotent per version.

    A key is deleted when the column named by `count` drops to 0.
    """
    sums = [
        F.sum(name).alias(name)
        for name in totals.table.columns
        if name not in totals.keys
    ]
    with materialized(deltas.groupBy(*totals.keys).agg(*sums), "amounts") as net_deltas:
        stored = skewed_lookup_join(totals.read(), net_deltas, totals.keys, "left_semi")
        updated = stored.unionByName(net_deltas).groupBy(*totals.keys).agg(*sums)
        totals.commit(
            version, updated.filter(col(count) > 0), net_deltas.filter(col(count) < 0)
        )
