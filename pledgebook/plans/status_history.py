"""SCD Type 2 history of each lease's funder and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pledgebook import files
from pledgebook.operators.changes import LEASE_HISTORY_ORDER, find_state_transitions
from pledgebook.operators.ordered import Reach, running_min, running_sum
from pledgebook.scratch import new_scratch_path
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import LEASE_CHANGES, LEASES

TRACKED_COLUMNS = ("funder", "status", "status_detail")


def build_status_history(leases: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per lease and maximal period with unchanged `TRACKED_COLUMNS`.

    `valid_from` is null for the initial period from the master row, and `valid_to` is null for an
    open period. A delete closes the current period without adding a row.
    """
    periods = LEASE_HISTORY_ORDER.scan(
        find_state_transitions(leases, changes, TRACKED_COLUMNS),
        version_no=running_sum(col("state").isNotNull().cast("int")),
        valid_to=running_min(col("valid_from"), Reach.AFTER),
    )
    return periods.filter("state IS NOT NULL").select(
        "lease_id", col("version_no").cast("int"), "state.*", "valid_from", "valid_to"
    )


def lease_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `status_history` table under `output_dir` and read it back."""
    history_path = files.join_path(
        output_dir or new_scratch_path(spark, "history"), "status_history"
    )
    periods = build_status_history(
        read_table(spark, data_dir, LEASES), read_table(spark, data_dir, LEASE_CHANGES)
    )
    files.overwrite_writer(periods).parquet(history_path)
    return spark.read.schema(periods.schema).parquet(history_path)
