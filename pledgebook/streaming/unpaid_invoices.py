"""Match the invoice and payment streams to track invoices that were not paid on time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pledgebook import files
from pledgebook.functions.dates import add_elapsed_time
from pledgebook.functions.rules import is_false_or_null, is_cleared, is_valid
from pledgebook.scratch import materialized
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.catalogue import Table
from pledgebook.streaming.feeds import start_streaming_job

TIME_TO_PAY = timedelta(days=45)

ALERTS = Table(
    "unpaid_invoices",
    {
        "invoice_id": "bigint",
        "lease_id": "bigint",
        "deadline": "timestamp",
        "first_paid_at": "timestamp",
    },
)


def _open_alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join_path(folder, "alerts"), ALERTS, ["invoice_id"])


def read_alerts(spark: SparkSession, folder: str, now: datetime) -> DataFrame:
    """Read the valid invoices whose deadline passed before `now` without a payment.

    An alert is stored as soon as its invoice arrives, so it becomes active without further input.
    """
    return _open_alerts_table(spark, folder).read().filter(col("deadline") < now)


def match_invoices_to_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each valid invoice's `deadline` and earliest payment so far, based on booking time.

    A stream-stream outer join needs a watermark, which would drop late rows. Aggregating the union
    gives the same result regardless of arrival order, with one state row per invoice.
    """
    issued = invoices.filter(is_valid()).select(
        col("id").alias("invoice_id"),
        "lease_id",
        add_elapsed_time("created_at", TIME_TO_PAY).alias("deadline"),
    )
    receipts = (
        payments.filter(is_cleared())
        .filter("amount > 0")
        .select("invoice_id", "created_at")
    )
    return (
        issued.unionByName(receipts, allowMissingColumns=True)
        .groupBy("invoice_id")
        .agg(
            F.max("lease_id").alias("lease_id"),
            F.max("deadline").alias("deadline"),
            F.min("created_at").alias("first_paid_at"),
        )
        .filter("deadline IS NOT NULL")
    )


def start_invoice_alerts(
    invoices: DataFrame,
    payments: DataFrame,
    folder: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the alerts. A payment booked on time deletes its alert, however late it arrives."""
    alerts = _open_alerts_table(invoices.sparkSession, folder)
    paid_on_time = col("first_paid_at") <= col("deadline")

    def process_batch(batch: DataFrame, version: int) -> None:
        with materialized(batch, "changed-invoices") as changed:
            resolved = alerts.read().join(
                changed.filter(paid_on_time), "invoice_id", "left_semi"
            )
            alerts.commit(
                version,
                changed.filter(is_false_or_null(paid_on_time)),
                cleared=resolved,
            )

    return start_streaming_job(
        match_invoices_to_payments(invoices, payments), folder, process_batch, every
    )
