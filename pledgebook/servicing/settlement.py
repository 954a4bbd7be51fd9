"""Instalment settlement dates, the shared input to all arrears reports and payment models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, greatest, lit

from pledgebook.functions.money import TOTAL_TYPE, net_amount_owed, total
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join
from pledgebook.operators.matching import CASHFLOW_KEY
from pledgebook.operators.ordered import GroupOrder
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

# Days past due after which an instalment counts as late or seriously late.
LATE_DAYS = 30
SERIOUSLY_LATE_DAYS = 90

SCHEDULE_ORDER = GroupOrder(["lease_id"], ["ddate", "cashflow_id"])


def get_due_instalments(books: Books, as_of: date) -> DataFrame:
    """Return the live cash flows due by `as_of` with a positive amount `owed`, excluding VAT."""
    return (
        matching.get_live_cashflows(books)
        .filter((col("ddate") <= as_of) & (net_amount_owed() > 0))
        .select(
            *CASHFLOW_KEY, "ddate", net_amount_owed().cast(TOTAL_TYPE).alias("owed")
        )
    )


def with_settlement(instalments: DataFrame, books: Books, as_of: date) -> DataFrame:
    """Add the amount `paid` by `as_of` and the settlement date to cash flows with an `owed` column.

    `settled_on` is the first date whose end-of-day cumulative receipts cover the amount owed; a
    later reversal does not reopen an instalment. The window runs over daily totals, not payments.
    """
    running_window = Window.partitionBy(*CASHFLOW_KEY).orderBy("payment_date")
    daily_receipts = (
        matching.get_receipts(books, as_of)
        .groupBy(*CASHFLOW_KEY, "payment_date")
        .agg(F.sum("net_amount").alias("received"))
        .withColumn("received_so_far", F.sum("received").over(running_window))
    )
    return (
        shuffle_join(instalments, daily_receipts, CASHFLOW_KEY, "left")
        .groupBy(*instalments.columns)
        .agg(
            total("received").alias("paid"),
            expr("min(if(received_so_far >= owed, payment_date, NULL))").alias(
                "settled_on"
            ),
        )
    )


def settle_instalments(books: Books, as_of: date) -> DataFrame:
    """Return `get_due_instalments` with `paid`, `settled_on`, `open_amount` and `days_late` added.

    Does not check that each instalment's lease exists, since that is cheaper after aggregating
    to one row per lease.
    """
    days_open = datediff(coalesce("settled_on", lit(as_of)), "ddate")
    return with_settlement(get_due_instalments(books, as_of), books, as_of).withColumns(
        {
            "open_amount": expr("if(settled_on IS NULL, owed - paid, 0)"),
            "days_late": greatest(days_open, lit(0)),
        }
    )


def instalment_settlement(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the amount paid, settlement date and days late for each instalment due to date."""
    books = read_books(spark, data_dir)
    return matching.filter_to_known_leases(settle_instalments(books, as_of), books)
