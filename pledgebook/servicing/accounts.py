"""Lease account statements and oldest-first (FIFO) payment allocation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from pledgebook.functions.money import total
from pledgebook.operators.matching import applied_payments, filter_to_known_leases
from pledgebook.operators.ordered import (
    GroupOrder,
    Reach,
    RunningAggregate,
    running_min,
    running_sum,
)
from pledgebook.servicing.settlement import SCHEDULE_ORDER, get_due_instalments
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

_ALLOCATION_ORDER = GroupOrder(["lease_id"], ["cut", "cashflow_id"])


def build_ledger(books: Books, as_of: date) -> DataFrame:
    """Return charges, receipts and the running balance per lease and entry date, excluding VAT."""
    charges = filter_to_known_leases(
        get_due_instalments(books, as_of), books
    ).selectExpr("lease_id", "ddate AS entry_date", "owed")
    receipts = applied_payments(books, as_of).selectExpr(
        "lease_id", "payment_date AS entry_date", "net_amount"
    )
    cumulative_window = Window.partitionBy("lease_id").orderBy("entry_date")
    return (
        charges.unionByName(receipts, allowMissingColumns=True)
        .groupBy("lease_id", "entry_date")
        .agg(total("owed").alias("charged"), total("net_amount").alias("received"))
        .withColumn("balance", expr("sum(charged - received)").over(cumulative_window))
    )


def allocate_oldest_first(debts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocate daily receipts to each lease's debts, FIFO. Any excess has a null `cashflow_id`.

    The running totals of debts and of daily receipts form interval boundaries on a shared axis.
    The segment after each boundary belongs to the next debt and the next payment date whose
    intervals end. Sorting the union of the boundaries avoids comparing every debt with every date.

    Args:
        debts: `lease_id`, `cashflow_id`, `ddate` and a positive `owed`.
        receipts: `lease_id`, `payment_date` and `net_amount`. Days without a positive net total
            are ignored.
    """
    is_skewed = SCHEDULE_ORDER.has_hot_group(debts)
    debt_boundaries = SCHEDULE_ORDER.scan(
        SCHEDULE_ORDER.slice(debts, is_skewed), cut=running_sum(col("owed"))
    ).select("lease_id", "cut", "cashflow_id")
    cumulative_window = Window.partitionBy("lease_id").orderBy("payment_date")
    day_end = "struct(cut, payment_date)"
    origin = "struct(0 AS cut, NULL AS payment_date)"
    cash_boundaries = (
        receipts.groupBy("lease_id", "payment_date")
        .agg(total("net_amount").alias("cash"))
        .filter("cash > 0")
        .withColumn("cut", F.sum("cash").over(cumulative_window))
        .selectExpr(
            "lease_id",
            f"inline(if(cut = cash, array({origin}, {day_end}), array({day_end})))",
        )
    )

    def next_boundary(key: str) -> RunningAggregate:
        return running_min(when(col(key).isNotNull(), struct("cut", key)), Reach.AFTER)

    boundaries = debt_boundaries.unionByName(cash_boundaries, allowMissingColumns=True)
    segments = _ALLOCATION_ORDER.scan(
        _ALLOCATION_ORDER.slice(boundaries, is_skewed),
        debt=next_boundary("cashflow_id"),
        day=next_boundary("payment_date"),
    )
    return segments.selectExpr(
        "lease_id",
        "day.payment_date",
        "debt.cashflow_id",
        "least(debt.cut, day.cut) - cut AS allocated",
        "(debt.cut <= day.cut) IS TRUE AS completes",
    ).filter("payment_date IS NOT NULL AND allocated > 0")


def lease_ledger(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build each lease's statement of account: charges, receipts and balance by day."""
    return build_ledger(read_books(spark, data_dir), as_of)


def oldest_first_allocation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reallocate each lease's payments to its oldest instalments, ignoring invoice references."""
    books = read_books(spark, data_dir)
    return allocate_oldest_first(
        get_due_instalments(books, as_of), applied_payments(books, as_of)
    )
