"""Suggest instalments for unapplied cash: payments received but never applied to a cash flow.

Unapplied cash makes a lease look overdue and overstates its collateral. These payments have
unreliable foreign keys, so they are matched on amount and date only.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, unix_date, when

from pledgebook.audits.exclusions import trace_payments
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import filter_to_known_leases
from pledgebook.scratch import materialize
from pledgebook.servicing.settlement import settle_instalments
from pledgebook.sources.books import read_books
from pledgebook.terms import DEFAULT_AS_OF

# The outcomes of `trace_payments` in which a link between a payment and its cash flow is broken.
UNAPPLIED_OUTCOMES = ("no_invoice", "void_invoice", "no_cashflow", "lease_mismatch")

MAX_DAYS_APART = 45


def suggest_instalments(
    payments: DataFrame, instalments: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Add each payment's count of `candidates` and the candidate with the nearest due date.

    A candidate's open amount equals the payment's `net_amount`, and it is due within `max_days`
    of the payment. Ties are broken by earliest due date, then lowest id. The same instalment may
    be suggested for several payments.

    Both inputs are unioned, aggregated by amount and date, and scanned with window functions. This
    avoids a many-to-many join between payments and candidates on common amounts.
    """
    daily_candidates = (
        instalments.selectExpr(
            "open_amount AS net_amount", "ddate AS payment_date", "*"
        )
        .unionByName(
            payments.select("net_amount", "payment_date"), allowMissingColumns=True
        )
        .groupBy("net_amount", "payment_date")
        .agg(
            count("cashflow_id").alias("due"),
            F.min("cashflow_id").alias("suggested_cashflow_id"),
            min_by("lease_id", "cashflow_id").alias("suggested_lease_id"),
            F.min("ddate").alias("suggested_due"),
        )
    )
    amount_window = Window.partitionBy("net_amount").orderBy(unix_date("payment_date"))
    candidate = when(
        col("due") > 0,
        struct("suggested_due", "suggested_cashflow_id", "suggested_lease_id"),
    )
    later_is_nearer = """
        earlier IS NULL OR datediff(later.suggested_due, payment_date)
                           < datediff(payment_date, earlier.suggested_due)"""
    nearest_matches = (
        daily_candidates.withColumns(
            {
                "candidates": F.sum("due").over(
                    amount_window.rangeBetween(-max_days, max_days)
                ),
                "earlier": F.max(candidate).over(
                    amount_window.rangeBetween(-max_days, 0)
                ),
                "later": F.min(candidate).over(amount_window.rangeBetween(1, max_days)),
            }
        )
        .withColumn("nearest", expr(f"if({later_is_nearer}, later, earlier)"))
        .select("net_amount", "payment_date", "candidates", "nearest.*")
    )
    return skewed_lookup_join(payments, nearest_matches, ["net_amount", "payment_date"])


def unapplied_cash_matches(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Match cleared payments excluded from the valuation to candidate open instalments."""
    books = read_books(spark, data_dir)
    unapplied = (
        trace_payments(books, as_of)
        .filter(col("outcome").isin(*UNAPPLIED_OUTCOMES) & (col("net_amount") > 0))
        .select("invoice_id", "payment_date", "net_amount", "outcome")
    )
    unsettled = filter_to_known_leases(
        settle_instalments(books, as_of).filter("settled_on IS NULL"), books
    )
    return suggest_instalments(materialize(unapplied, "unapplied"), unsettled)
