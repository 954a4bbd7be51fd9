"""Compute how each lease's dues change from period to period as payments are received.

Valuing the books once per cutoff would multiply the work by the number of cutoffs. A schedule line
only changes in periods in which it receives a payment, usually just one. The waterfall therefore
runs once per line and paid period, and any number of cutoffs takes a single pass over the books.

Periods are numbered from 0. Period 0 holds the opening dues, net of the payments in that period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
    xxhash64,
)

from pledgebook.functions.money import TOTAL_TYPE
from pledgebook.functions.waterfall import remaining_dues
from pledgebook.operators.matching import get_cleared_payments
from pledgebook.sources.books import Books
from pledgebook.valuation.dues import COLLATERAL_DUES, round_dues
from pledgebook.valuation.parts import PART, BookPartitions
from pledgebook.valuation.payments import (
    LINE_SUMS,
    LINE_COLUMNS,
    PAYMENT_AGGREGATES,
    sum_per_line,
    aggregate_payments,
    with_totals,
)

# Additive form of a lease's dues: the exact sum of each due and the number of lines where it is
# not null. If that count is 0, the reported value is null.
DUE_TOTALS = {
    **{f"{due}_sum": TOTAL_TYPE for due in COLLATERAL_DUES},
    **{f"{due}_lines": "bigint" for due in COLLATERAL_DUES},
}


def reported_dues() -> list[Column]:
    """Derive the `REPORTED_DUES` columns from the `DUE_TOTALS` columns."""
    return round_dues(
        {due: f"if({due}_lines > 0, {due}_sum, NULL)" for due in COLLATERAL_DUES}
    )


def assign_period(cutoffs: Sequence[date]) -> Column:
    """Return the index of the first of the sorted cutoffs on or after the payment date, or null."""
    if not cutoffs or list(cutoffs) != sorted(cutoffs):
        raise ValueError(
            f"cutoffs must be one or more dates in rising order, not {cutoffs!r}"
        )
    cases = (
        f"WHEN payment_date <= DATE '{cutoff}' THEN {i}"
        for i, cutoff in enumerate(cutoffs)
    )
    return expr(f"CASE {' '.join(cases)} END")


def compute_line_increments(books: Books, period: Column) -> DataFrame:
    """Compute the increments to each line's `LINE_SUMS` per `period`, and add a `line_hash`.

    Args:
        books: The source tables. Every line gets a row for period 0.
        period: Expression for a payment's period. Payments with a null period are excluded.
    """
    payments = (
        get_cleared_payments(books)
        .withColumn("period", period)
        .filter("period IS NOT NULL")
    )
    partitions = BookPartitions(books)
    # Repartition explicitly: sizing by compressed bytes would give each sort task millions of rows.
    payment_totals = aggregate_payments(payments, "period").repartition(
        partitions.sizes.tasks, "invoice_id"
    )
    increments = sum_per_line(
        books, partitions, _with_unpaid_placeholders(payment_totals), "period"
    )
    return increments.withColumn("line_hash", xxhash64("lease_id", *LINE_COLUMNS))


def _with_unpaid_placeholders(payment_totals: DataFrame) -> DataFrame:
    """Add an unpaid placeholder row for each invoice that is first paid after period 0.

    The placeholder is a row of nulls, which counts as the single entry of an unpaid invoice. To
    offset it, `entries` is decremented in the invoice's first paid period.
    """
    first_paid_period = F.min("period").over(Window.partitionBy("invoice_id"))
    totals_struct = f"struct(period, {', '.join(PAYMENT_AGGREGATES)})"
    return (
        payment_totals.withColumn(
            "waited", (col("period") == first_paid_period) & (col("period") > 0)
        )
        .withColumn("entries", expr("entries - int(waited)"))
        .selectExpr(
            "invoice_id",
            f"inline(if(waited, array(NULL, {totals_struct}), array({totals_struct})))",
        )
    )


def compute_due_deltas(increments: DataFrame, *partition_columns: str) -> DataFrame:
    """Compute `DUE_TOTALS` deltas per `lease_id` and `period` from `compute_line_increments` rows.

    Unpaid rows for period 0 may be omitted if only later periods matter, except on lines of initial
    invoices, where they count the invoices still unpaid. Input that is already partitioned by
    `partition_columns`, which must co-locate each line's rows, is not shuffled again.
    """
    # Leading with the hash lets the sort compare one number per row instead of ten columns.
    line_window = Window.partitionBy(
        "line_hash", "lease_id", *LINE_COLUMNS, *partition_columns
    ).orderBy("period")
    was_unpaid = (row_number().over(line_window) == 1) & (col("period") > 0)
    previous_dues = {
        f"{due}_before": when(was_unpaid, col(unpaid_column)).otherwise(
            lag(due).over(line_window)
        )
        for due, unpaid_column in COLLATERAL_DUES.items()
    }
    lines = (
        increments.withColumns(
            {name: F.sum(name).over(line_window) for name in LINE_SUMS}
        )
        .transform(with_totals)
        .withColumns(remaining_dues())
        .withColumns(previous_dues)
    )
    sums = (
        f"sum(nvl({d}, 0) - nvl({d}_before, 0)) AS {d}_sum" for d in COLLATERAL_DUES
    )
    counts = (f"count({d}) - count({d}_before) AS {d}_lines" for d in COLLATERAL_DUES)
    return lines.groupBy("lease_id", "period").agg(*map(expr, [*sums, *counts]))


def dues_over_time(books: Books, period: Column) -> DataFrame:
    """Return the `REPORTED_DUES` per `lease_id`, valid from `period` until `next_period`.

    `next_period` is null on a lease's last row. Each window partition has at most one row per
    period.
    """
    lease_window = Window.partitionBy("lease_id").orderBy("period")
    running_totals = {name: F.sum(name).over(lease_window) for name in DUE_TOTALS}
    return (
        compute_due_deltas(compute_line_increments(books, period), PART)
        .withColumns(
            {**running_totals, "next_period": lead("period").over(lease_window)}
        )
        .select("lease_id", "period", "next_period", *reported_dues())
    )


def compute_first_and_final_dues(books: Books, period: Column) -> DataFrame:
    """Return each lease's `curr_dmd_prin` after period 0 (`first_due`) and the last period."""
    return (
        dues_over_time(books, period)
        .groupBy("lease_id")
        .agg(
            min_by("curr_dmd_prin", "period").alias("first_due"),
            max_by("curr_dmd_prin", "period").alias("final_due"),
        )
    )
