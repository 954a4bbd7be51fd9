"""Leases that were released by one funder and pledged to another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, trunc

from pledgebook.functions.dates import utc_date
from pledgebook.functions.money import total
from pledgebook.operators.changes import find_state_transitions
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import LEASE_CHANGES, LEASES


def count_transfers(leases: DataFrame, changes: DataFrame) -> DataFrame:
    """Count `transfers` and sum their `draw` by UTC month, funder pair and currency.

    A lease is counted once per transfer, using its currency and draw after the transfer. A null
    funder is treated as a distinct funder. Inserts and deletes are not transfers.
    """
    return (
        find_state_transitions(leases, changes, ["funder", "currency", "draw"])
        .filter("state IS NOT NULL AND previous IS NOT NULL")
        .filter("state.funder IS DISTINCT FROM previous.funder")
        .select(
            trunc(utc_date("valid_from"), "month").alias("month_start"),
            col("previous.funder").alias("from_funder"),
            col("state.funder").alias("to_funder"),
            "state.currency",
            "state.draw",
        )
        .groupBy("month_start", "from_funder", "to_funder", "currency")
        .agg(count("*").alias("transfers"), total("draw").alias("draw"))
    )


def pledge_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly lease transfers between funders from the change log."""
    return count_transfers(
        read_table(spark, data_dir, LEASES), read_table(spark, data_dir, LEASE_CHANGES)
    )
