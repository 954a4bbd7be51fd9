"""Explain why leases and payments are excluded from the valuation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, size

from pledgebook.functions import rules
from pledgebook.functions.money import TOTAL_TYPE, net_amount
from pledgebook.functions.rules import (
    all_matching_labels,
    is_false_or_null,
    first_matching_label,
)
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join, skewed_lookup_join
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF, DEFAULT_TERMS, ValuationTerms


def explain_leases(books: Books, terms: ValuationTerms) -> DataFrame:
    """Return all exclusion reasons and the report row count for each lease."""
    cashflow_counts = matching.get_live_cashflows(books).groupBy("lease_id").count()
    reasons = {
        **{
            name: is_false_or_null(check)
            for name, check in rules.eligibility_checks(terms).items()
        },
        "no_metrics": isnull("versions"),
        "no_cashflow": isnull("count"),
    }
    return (
        matching.get_leases(books)
        .join(matching.metrics_per_lease(books), "lease_id", "left")
        .join(cashflow_counts, "lease_id", "left")
        .withColumn("reasons", all_matching_labels(reasons))
        .withColumn("eligible", size("reasons") == 0)
        .selectExpr(
            "lease_id",
            "reasons",
            "eligible",
            "if(eligible, versions, 0) AS report_rows",
        )
    )


def trace_payments(books: Books, as_of: date) -> DataFrame:
    """Label each payment row with an `outcome`: its first failed check, or `applied`."""
    cashflows = matching.get_all_cashflows(books).select(
        "cashflow_id",
        col("lease_id").alias("scheduled_lease_id"),
        is_false_or_null(rules.is_live()).alias("is_dead"),
    )
    leases = matching.get_leases(books).selectExpr("lease_id", "true AS has_lease")
    invoice_outcome = first_matching_label(
        {
            "void_invoice": is_false_or_null(rules.is_valid()),
            "no_cashflow": isnull("is_dead"),
            "lease_mismatch": is_false_or_null(
                col("lease_id") == col("scheduled_lease_id")
            ),
            "no_lease": isnull("has_lease"),
            "not_live": col("is_dead"),
        },
        otherwise="applied",
    )
    invoice_cashflows = shuffle_join(books.invoices, cashflows, ["cashflow_id"], "left")
    invoices = skewed_lookup_join(
        invoice_cashflows, leases, ["lease_id"], "left"
    ).select(
        col("id").alias("invoice_id"),
        "cashflow_id",
        "lease_id",
        invoice_outcome.alias("outcome"),
    )
    payment_exclusion_reason = first_matching_label(
        {
            "not_cleared": is_false_or_null(rules.is_cleared()),
            "undated": isnull("payment_date"),
            "after_cutoff": ~rules.is_paid_by(as_of),
        }
    )
    return shuffle_join(books.payments, invoices, ["invoice_id"], "left").select(
        "invoice_id",
        "payment_date",
        "amount",
        "amount_vat",
        net_amount().cast(TOTAL_TYPE).alias("net_amount"),
        "cashflow_id",
        "lease_id",
        coalesce(payment_exclusion_reason, "outcome", lit("no_invoice")).alias(
            "outcome"
        ),
    )


def lease_exclusion_reasons(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Report whether each lease is included in the valuation and, if not, why."""
    return explain_leases(read_books(spark, data_dir), terms)


def payment_application(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Trace every payment to its cash flow and lease, or report why the valuation excludes it."""
    return trace_payments(read_books(spark, data_dir), as_of)
