"""Incrementally update daily collection totals per funder and currency from a payment stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from pledgebook import files
from pledgebook.functions.dates import utc_date
from pledgebook.functions.money import TOTAL_TYPE, zero_if_null
from pledgebook.functions.rules import is_cleared
from pledgebook.operators.joins import shuffle_join, skewed_lookup_join
from pledgebook.operators.matching import get_leases
from pledgebook.operators.narrowing import IdFilter
from pledgebook.sinks.clustered import get_or_create_clustered_copy
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.books import Books
from pledgebook.sources.catalogue import Table
from pledgebook.streaming.feeds import add_to_totals, start_streaming_job

LATE_BOOKING_DAYS = 7

DAY_KEY = {"payment_date": "date", "funder": "string", "currency": "string"}
DAY_SUMS = {
    "payments": "bigint",
    "amount": TOTAL_TYPE,
    "amount_vat": TOTAL_TYPE,
    "late_bookings": "bigint",
}
DAILY_TOTALS = Table("daily_collections", DAY_KEY | DAY_SUMS)


def open_daily_totals(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the daily totals table. Funder and currency are null for unknown invoices or leases."""
    return KeyedTable(
        spark, files.join_path(folder, "totals"), DAILY_TOTALS, list(DAY_KEY)
    )


def start_daily_collections(
    payments: DataFrame, books: Books, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Add each cleared payment to the daily totals for its value date, however late it arrives.

    Each invoice's funder and currency are snapshotted on the first run, clustered by invoice ID.
    """
    totals = open_daily_totals(payments.sparkSession, folder)
    is_late = datediff(utc_date("created_at"), "payment_date") > LATE_BOOKING_DAYS
    invoices = books.invoices.selectExpr("id AS invoice_id", "lease_id")
    leases = get_leases(books).select("lease_id", "funder", "currency")
    lookup = skewed_lookup_join(invoices, leases, ["lease_id"], "left").drop("lease_id")
    lookup = get_or_create_clustered_copy(
        lookup, files.join_path(folder, "invoices"), "invoice_id"
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        cleared = batch.filter(is_cleared() & col("payment_date").isNotNull())
        pruned_lookup = IdFilter(cleared.select("invoice_id")).seek(
            lookup, "invoice_id"
        )
        deltas = shuffle_join(
            cleared, pruned_lookup, ["invoice_id"], "left"
        ).withColumns(
            {
                "payments": lit(1),
                "amount": zero_if_null("amount"),
                "amount_vat": zero_if_null("amount_vat"),
                "late_bookings": zero_if_null(is_late.cast("int")),
            }
        )
        add_to_totals(totals, version, deltas, count="payments")

    return start_streaming_job(payments, folder, process_batch, every)
