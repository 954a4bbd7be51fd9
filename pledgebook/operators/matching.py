"""Filtered views of the source tables, and the joins that link a payment to its lease.

The source system names its ID columns differently in each table. These views standardise them to
`lease_id`, `cashflow_id` and `invoice_id` so that the tables can be joined by column name.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pledgebook.functions import rules
from pledgebook.functions.money import net_amount
from pledgebook.operators.joins import shuffle_join, skewed_lookup_join
from pledgebook.sources.books import Books

# Composite join key: an invoice or VAT row matches a cash flow only if the lease matches too.
CASHFLOW_KEY = ("cashflow_id", "lease_id")


def get_leases(books: Books) -> DataFrame:
    """Return all leases, regardless of status."""
    return books.leases.withColumnRenamed("idleaseparameters", "lease_id")


def get_active_metrics(books: Books) -> DataFrame:
    """Return `ltv` and `irr` for active metric versions. A lease may have none or several."""
    active_df = books.metrics.filter(rules.is_in_force())
    return active_df.selectExpr("idlease AS lease_id", "ltvfacilityde AS ltv", "irr")


def metrics_per_lease(books: Books) -> DataFrame:
    """Return each lease's count of active `versions` and their maximum `ltv` and `entered_irr`.

    An `irr` of 0 means that no value was entered.
    """
    return (
        get_active_metrics(books)
        .groupBy("lease_id")
        .agg(
            count("*").alias("versions"),
            F.max("ltv").alias("ltv"),
            F.max(when(col("irr") != 0, col("irr"))).alias("entered_irr"),
        )
    )


def get_all_cashflows(books: Books) -> DataFrame:
    """Return all cash flows, including superseded ones and deposits."""
    return books.cashflows.withColumnsRenamed(
        {"idtotalleasecf": "cashflow_id", "idlease": "lease_id"}
    )


def get_live_cashflows(books: Books) -> DataFrame:
    """Return current cash flows, excluding deposits. They may reference missing leases."""
    return (
        get_all_cashflows(books)
        .filter(rules.is_live())
        .drop("re_sync_status", "is_initial")
    )


def get_vat_rows(books: Books) -> DataFrame:
    """Return all VAT rows, including duplicates."""
    return books.vat.withColumnsRenamed({"idcf": "cashflow_id", "idlease": "lease_id"})


def get_valid_invoices(books: Books) -> DataFrame:
    """Return non-void invoices with their cash flow and lease IDs."""
    valid_df = books.invoices.filter(rules.is_valid())
    return valid_df.selectExpr("id AS invoice_id", *CASHFLOW_KEY, "is_initial")


def get_cleared_payments(books: Books) -> DataFrame:
    """Return cleared payments of any date, including duplicates."""
    return books.payments.filter(rules.is_cleared()).drop("status_id")


def filter_to_known_leases(df: DataFrame, books: Books) -> DataFrame:
    """Return the rows whose `lease_id` is in the lease master."""
    return skewed_lookup_join(
        df, get_leases(books).select("lease_id"), ["lease_id"], "left_semi"
    )


def with_max_vat(cashflows_df: DataFrame, books: Books) -> DataFrame:
    """Add the maximum `vatkept` of each cash flow's VAT rows, without duplicating cash flows."""
    max_vat_df = (
        get_vat_rows(books)
        .groupBy(*CASHFLOW_KEY)
        .agg(F.max("vatkept").alias("vatkept"))
    )
    return shuffle_join(cashflows_df, max_vat_df, CASHFLOW_KEY, "left")


def get_receipts(books: Books, as_of: date) -> DataFrame:
    """Return payments cleared by `as_of` on valid invoices, with `net_amount` and invoice keys."""
    payments_df = get_cleared_payments(books).filter(rules.is_paid_by(as_of))
    receipts_df = shuffle_join(payments_df, get_valid_invoices(books), ["invoice_id"])
    return receipts_df.withColumn("net_amount", net_amount())


def applied_payments(books: Books, as_of: date) -> DataFrame:
    """Return the `get_receipts` rows used in the valuation, joined to their cash flow and lease."""
    matched_df = shuffle_join(
        get_receipts(books, as_of), get_live_cashflows(books), CASHFLOW_KEY
    )
    return skewed_lookup_join(matched_df, get_leases(books), ["lease_id"])
