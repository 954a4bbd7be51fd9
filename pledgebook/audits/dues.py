"""Audit reported amounts due for formula differences, late bookings and duplicate payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, lag, lit, when

from pledgebook.functions.dates import utc_date
from pledgebook.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    principal_owed,
    total,
    vat_falling_due,
)
from pledgebook.functions.rules import is_false_or_null, is_cleared, is_paid_by
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join
from pledgebook.operators.matching import CASHFLOW_KEY
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF
from pledgebook.valuation.dues import compute_lease_dues
from pledgebook.valuation.periods import compute_first_and_final_dues

DOUBLE_ENTRY_GAP_DAYS = 3


def plain_dues(books: Books, as_of: date) -> DataFrame:
    """Compute `plain_due`, the amount due per lease under a standard payment waterfall.

    Each cash flow is counted once, payments are applied to interest before principal, and amounts
    are floored at 0.
    """
    receipt_totals = (
        matching.get_receipts(books, as_of)
        .groupBy(*CASHFLOW_KEY)
        .agg(F.sum("net_amount").alias("net"), F.sum("amount_vat").alias("tax"))
    )
    cashflows = matching.with_max_vat(matching.get_live_cashflows(books), books)
    principal_due = _clamp_non_negative(
        principal_owed()
        - _clamp_non_negative(zero_if_null("net") - zero_if_null("ipmt"))
    )
    vat_due = _clamp_non_negative(vat_falling_due() - _clamp_non_negative(col("tax")))
    return (
        shuffle_join(cashflows, receipt_totals, CASHFLOW_KEY, "left")
        .groupBy("lease_id")
        .agg(total(principal_due + vat_due).alias("plain_due"))
    )


def _clamp_non_negative(amount: Column) -> Column:
    return greatest(amount, lit(0))


def measure_formula_impact(books: Books, as_of: date) -> DataFrame:
    """Compare each lease's reported amount due with the result of `plain_dues`."""
    return (
        compute_lease_dues(books, as_of)
        .join(plain_dues(books, as_of), "lease_id")
        .join(matching.get_leases(books), "lease_id")
        .selectExpr(
            "lease_id", "currency", "curr_dmd_prin AS reported_due", "plain_due"
        )
        .withColumn("difference", col("reported_due") - col("plain_due"))
    )


def restate_dues(books: Books, as_of: date) -> DataFrame:
    """Compare each lease's amount due as known at the end of `as_of` (UTC) and as known now."""
    is_booked_late = utc_date("created_at") > as_of
    period = when(is_paid_by(as_of), zero_if_null(is_booked_late.cast("int")))
    late_counts = (
        matching.applied_payments(books, as_of)
        .filter(is_booked_late)
        .groupBy("lease_id")
        .count()
    )
    return (
        compute_first_and_final_dues(books, period)
        .join(matching.get_leases(books), "lease_id")
        .join(late_counts, "lease_id", "left")
        .selectExpr(
            "lease_id",
            "currency",
            "first_due",
            "final_due",
            "final_due - first_due AS restatement",
            "coalesce(count, 0) AS late_payments",
        )
    )


def find_double_entries(
    payments: DataFrame, max_gap_days: int = DOUBLE_ENTRY_GAP_DAYS
) -> DataFrame:
    """Find clusters of same-amount payments per invoice, with gaps of at most `max_gap_days`.

    `exact_repeats` counts the rows that duplicate another in every column, and `excess` is the
    amount recorded beyond one payment. The window runs over daily aggregates, not payment rows.
    """
    payment_key = ("invoice_id", "amount")
    daily_counts = (
        payments.filter(is_cleared())
        .filter("amount > 0 AND invoice_id IS NOT NULL AND payment_date IS NOT NULL")
        .groupBy(*payments.columns)
        .count()
        .groupBy(*payment_key, "payment_date")
        .agg(F.sum("count").alias("rows"), count("*").alias("distinct_rows"))
    )
    date_window = Window.partitionBy(*payment_key).orderBy("payment_date")
    is_within_gap = (
        datediff("payment_date", lag("payment_date").over(date_window)) <= max_gap_days
    )
    return (
        daily_counts.withColumn(
            "opens_on", when(is_false_or_null(is_within_gap), col("payment_date"))
        )
        .withColumn("first_date", F.max("opens_on").over(date_window))
        .groupBy(*payment_key, "first_date")
        .agg(
            F.max("payment_date").alias("last_date"),
            F.sum("rows").alias("payments"),
            expr("sum(rows - distinct_rows)").alias("exact_repeats"),
        )
        .filter("payments > 1")
        .withColumn("excess", expr("amount * (payments - 1)").cast(TOTAL_TYPE))
    )


def waterfall_formula_impact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how each lease's reported amount due differs from a standard payment waterfall."""
    return measure_formula_impact(read_books(spark, data_dir), as_of)


def late_payment_restatement(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Show how payments booked after month-end close restate each lease's amount due."""
    return restate_dues(read_books(spark, data_dir), as_of)


def duplicate_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments, which understate the amount due."""
    return find_double_entries(read_books(spark, data_dir).payments)
