"""Maintain the lease master table by upserting records from the change log."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from pledgebook.operators.changes import get_latest_changes, is_delete
from pledgebook.operators.narrowing import IdFilter
from pledgebook.scratch import new_scratch_path
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import LEASE_CHANGES, LEASES


def open_master(leases: DataFrame, master_dir: str) -> KeyedTable:
    """Open the master table, initializing it from `leases` if the directory is new.

    The table stores the latest change per lease. Deletes are kept as tombstones so that an older,
    late-arriving change cannot restore the lease. Rows that never changed have null change columns.
    """
    spark = leases.sparkSession
    master = KeyedTable(spark, master_dir, LEASE_CHANGES, [LEASES.id_column])
    initial_snapshot = LEASE_CHANGES.empty(spark).unionByName(
        leases, allowMissingColumns=True
    )
    master.write_snapshot(0, initial_snapshot)
    return master


def read_master_rows(
    master: KeyedTable, leases: DataFrame, before: int | None = None
) -> DataFrame:
    """Read the master rows for the given leases, pruning unrelated pages."""
    id_filter = IdFilter(leases.select(LEASES.id_column))
    return id_filter.keep(
        master.read(before, id_filter.near(LEASES.id_column)), LEASES.id_column
    )


def merge_changes(
    master: KeyedTable, changes: DataFrame, version: int | None = None
) -> None:
    """Upsert the changes in a batch that are newer than the stored master rows.

    The result is unaffected by duplicates, replays, arrival order or batch boundaries.
    """
    sequence_key = struct("changed_at", "change_id")
    stored_changes = read_master_rows(master, changes).filter("change_id IS NOT NULL")
    newer_changes = (
        get_latest_changes(changes)
        .join(
            stored_changes.select(LEASES.id_column, sequence_key.alias("stored")),
            LEASES.id_column,
            "left",
        )
        .filter(isnull("stored") | (sequence_key > col("stored")))
    )
    master.commit(
        master.last_version() + 1 if version is None else version, newer_changes
    )


def get_current_leases(master: KeyedTable) -> DataFrame:
    """Return the non-deleted leases, each with its `last_change_id` (null if never changed)."""
    current_leases = master.read().filter(~is_delete())
    return current_leases.select(
        *LEASES.columns, col("change_id").alias("last_change_id")
    )


def split_change_log(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the change log into batches of contiguous `change_id` ranges."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return []
    bounds = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        changes.filter(col("change_id").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def lease_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change log in batches into the master table in `output_dir`."""
    leases = read_table(spark, data_dir, LEASES)
    master = open_master(leases, output_dir or new_scratch_path(spark, "lease-master"))
    for batch in split_change_log(read_table(spark, data_dir, LEASE_CHANGES), batches):
        merge_changes(master, batch)
    return get_current_leases(master)
