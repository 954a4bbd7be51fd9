"""Deduplicate incoming payments into a ledger and quarantine incomplete records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull
from pyspark.sql.streaming import StreamingQuery

from pledgebook import files
from pledgebook.functions.rules import first_matching_label
from pledgebook.scratch import materialized
from pledgebook.sinks.batch_log import BatchLog
from pledgebook.sources.catalogue import PAYMENTS, Table
from pledgebook.streaming.feeds import start_streaming_job

REJECTED = Table("rejected_payment", {**PAYMENTS.columns, "reject_reason": "string"})
REQUIRED_COLUMNS = {
    "no_invoice_id": "invoice_id",
    "no_date": "payment_date",
    "no_amount": "amount",
}


def open_ledger(spark: SparkSession, folder: str) -> BatchLog:
    """Open the log of accepted payments, which may have any status or sign."""
    return BatchLog(spark, files.join_path(folder, "ledger"), PAYMENTS)


def open_quarantine(spark: SparkSession, folder: str) -> BatchLog:
    """Open the log of payments with a null in `REQUIRED_COLUMNS`, and their first reject reason."""
    return BatchLog(spark, files.join_path(folder, "quarantine"), REJECTED)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_payment_ingest(
    payments: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate payments on all columns and route each to the ledger or the quarantine."""
    spark = payments.sparkSession
    reason = first_matching_label(
        {label: isnull(column) for label, column in REQUIRED_COLUMNS.items()}
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        with materialized(
            batch.withColumn("reject_reason", reason), "new-payments"
        ) as df:
            open_ledger(spark, folder).write(
                version, df.filter("reject_reason IS NULL")
            )
            open_quarantine(spark, folder).write(
                version, df.filter("reject_reason IS NOT NULL")
            )

    return start_streaming_job(
        deduplicate_stream(payments), folder, process_batch, every
    )


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the union of the ledger and the quarantine. `reject_reason` is null for ledger rows."""
    rejected = open_quarantine(spark, folder).read()
    return (
        open_ledger(spark, folder)
        .read()
        .unionByName(rejected, allowMissingColumns=True)
    )
