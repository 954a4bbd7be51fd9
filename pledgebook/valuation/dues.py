"""Outstanding amounts after payments, per schedule line and per lease."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgebook.functions.money import TOTAL_TYPE
from pledgebook.functions.waterfall import remaining_dues
from pledgebook.operators.matching import get_leases, filter_to_known_leases
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF
from pledgebook.valuation.payments import compute_paid_lines

# Maps each due that counts as collateral to its amount before payments. Interest is excluded.
COLLATERAL_DUES = {"ppmt_due": "ppmt", "vat_due": "vatkept", "rv_due": "rv"}
REPORTED_DUES = (*COLLATERAL_DUES, "curr_dmd_prin")


def round_dues(sum_exprs: Mapping[str, str]) -> list[Column]:
    """Build the `REPORTED_DUES`, rounded to whole units, from SQL expressions for a lease's sums.

    `curr_dmd_prin` totals the sums before rounding, and is null if any of them is null.
    """
    amounts = {**sum_exprs, "curr_dmd_prin": " + ".join(sum_exprs.values())}
    return [
        expr(f"CAST(round({x}) AS {TOTAL_TYPE}) AS {name}")
        for name, x in amounts.items()
    ]


def compute_lease_dues(books: Books, as_of: date) -> DataFrame:
    """Compute `REPORTED_DUES` per `lease_id` with an active cash flow, including unknown leases."""
    lines = compute_paid_lines(books, as_of).withColumns(remaining_dues())
    return lines.groupBy("lease_id").agg(
        *round_dues({d: f"sum({d})" for d in COLLATERAL_DUES})
    )


def apply_waterfall(books: Books, as_of: date) -> DataFrame:
    """Return the schedule lines of known leases, with the amount still due on each component."""
    return (
        filter_to_known_leases(compute_paid_lines(books, as_of), books)
        .withColumns(remaining_dues())
        .drop("total_payment", "total_payment_vat")
        .withColumnRenamed("lease_id", "idleaseparameters")
    )


def amounts_due(books: Books, as_of: date) -> DataFrame:
    """Return past and future principal, VAT and residual value due per lease, in its currency."""
    return (
        compute_lease_dues(books, as_of)
        .join(get_leases(books), "lease_id")
        .selectExpr("lease_id AS idleaseparameters", "currency", "fx", *REPORTED_DUES)
    )


def cashflow_waterfall(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the interest, principal, VAT and residual value still due on each cash flow."""
    return apply_waterfall(read_books(spark, data_dir), as_of)


def lease_amounts_due(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the total principal, VAT and residual value still due on each lease."""
    return amounts_due(read_books(spark, data_dir), as_of)
