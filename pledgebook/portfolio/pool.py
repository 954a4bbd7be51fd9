"""The lease pool used by the portfolio reports, with one row per lease in the valuation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_replace, trim

from pledgebook.functions.money import exact_cents
from pledgebook.functions.rules import is_eligible
from pledgebook.operators.matching import get_leases, metrics_per_lease
from pledgebook.servicing.arrears import age_arrears
from pledgebook.sources.books import Books
from pledgebook.terms import ValuationTerms
from pledgebook.valuation.report import (
    filter_eligible_books,
    compute_lease_balances,
    report_columns,
)


def get_pledged_leases(
    books: Books, balances: DataFrame, terms: ValuationTerms
) -> DataFrame:
    """Join eligible leases to their metrics and balances, in their original currency."""
    eligible = get_leases(books).filter(is_eligible(terms))
    return eligible.join(metrics_per_lease(books), "lease_id").join(
        balances, "lease_id"
    )


def build_valued_pool(books: Books, terms: ValuationTerms) -> DataFrame:
    """Return one report row per lease, with its maximum `ltv` and its `exposure`.

    Exposure is the outstanding principal in dollars at the run's FX rate, exact to the cent.
    """
    leases = get_pledged_leases(books, compute_lease_balances(books, terms), terms)
    report = leases.withColumnRenamed("entered_irr", "irr").select(
        *report_columns(terms)
    )
    return report.withColumn("exposure", exact_cents("base_curr_as_of_fx_date"))


def build_outstanding_pool(books: Books, terms: ValuationTerms) -> DataFrame:
    """Return the leases from `build_valued_pool` with positive exposure."""
    return build_valued_pool(books, terms).filter(col("exposure") > 0)


def with_days_past_due(pool: DataFrame, books: Books, as_of: date) -> DataFrame:
    """Add each lease's `days_past_due`, 0 if nothing is overdue."""
    overdue = age_arrears(books, as_of).select("lease_id", "days_past_due")
    return pool.join(overdue, "lease_id", "left").fillna({"days_past_due": 0})


def build_aged_pool(books: Books, terms: ValuationTerms) -> DataFrame:
    """Return the outstanding pool with `days_past_due`, aging only the eligible leases."""
    return with_days_past_due(
        build_outstanding_pool(books, terms),
        filter_eligible_books(books, terms),
        terms.as_of,
    )


def lessee() -> Column:
    """Derive the lessee from `lease_name`, or null if the result is empty.

    Normalises whitespace and strips any trailing sequence number.
    """
    normalised = trim(regexp_replace("lease_name", r"[ \t\r\n]+", " "))
    return nullif(regexp_replace(normalised, r" [0-9]+\z", ""), lit(""))
