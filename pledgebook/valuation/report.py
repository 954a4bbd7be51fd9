"""Build the valuation report: the collateral value of each eligible lease, in dollars."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, months_between, upper, when

from pledgebook.functions.money import DOLLAR, to_dollars
from pledgebook.functions.rules import is_eligible
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import get_leases, get_active_metrics
from pledgebook.operators.narrowing import prefilter_books_by_leases
from pledgebook.sources.books import Books, read_books
from pledgebook.sources.catalogue import Table
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.dues import COLLATERAL_DUES, compute_lease_dues
from pledgebook.valuation.principal import compute_scheduled_principal

REPORT = Table(
    "valuation",
    {
        "lease_id": "bigint",
        "funder": "string",
        "lease_name": "string",
        "product": "string",
        "status": "string",
        "draw": "double",
        "base_as_of_fx_date": "double",
        "base_curr_as_of_fx_date": "double",
        "base_as_of_closing_fx": "double",
        "base_curr_as_of_closing_fx": "double",
        "currency": "string",
        "closing_fx": "double",
        "industry": "string",
        "equipment_type": "string",
        "ltv": "double",
        "coupon": "double",
        "irr": "double",
        "first_payment_date": "date",
        "term": "int",
        "season": "double",
        "life": "double",
        "closing_date": "date",
    },
)


def report_columns(terms: ValuationTerms) -> list[Column]:
    """Derive the `REPORT` columns from a lease's master row, `ltv`, `irr` and its two balances.

    `base_*` is the scheduled principal `dmd_prin`, and `base_curr_*` is the outstanding principal
    `curr_dmd_prin`. Each is converted at both the run's FX rate and the lease's closing FX rate.
    `season` and `life` are the whole months since the first payment and until the term ends.
    """
    age_months = months_between(lit(terms.clock), "firstpaymentdate")
    derived = {
        "lease_name": upper("leasename"),
        "draw": to_dollars("draw", "fx"),
        "base_as_of_fx_date": to_dollars("dmd_prin", terms.run_rate),
        "base_curr_as_of_fx_date": to_dollars("curr_dmd_prin", terms.run_rate),
        "base_as_of_closing_fx": to_dollars("dmd_prin", "fx"),
        "base_curr_as_of_closing_fx": to_dollars("curr_dmd_prin", "fx"),
        "currency": upper("currency"),
        "closing_fx": when(col("currency") == DOLLAR, 0.0).otherwise(col("fx")),
        "equipment_type": col("equipmenttype"),
        "first_payment_date": col("firstpaymentdate"),
        "term": col("duration"),
        "season": _whole_months(age_months),
        "life": _whole_months(col("duration") - age_months),
        "closing_date": col("closingdate"),
    }
    return [derived[c].alias(c) if c in derived else col(c) for c in REPORT.columns]


def _whole_months(months: Column) -> Column:
    return when(months < 0, 0.0).otherwise(F.round(months))


def filter_eligible_books(books: Books, terms: ValuationTerms) -> Books:
    """Prefilter the books to the rows needed to compute the dues of eligible leases."""
    eligible = books.leases.filter(is_eligible(terms))
    return prefilter_books_by_leases(books, eligible.select("idleaseparameters"))


def compute_balances_with(
    compute_dues: Callable[[Books], DataFrame], books: Books, terms: ValuationTerms
) -> DataFrame:
    """Compute dues by `lease_id` after `filter_eligible_books`, and add each lease's `dmd_prin`.

    Both sides contain the same leases. A left join is used so that Spark can eliminate it, along
    with its scans, from any report that does not use the column.
    """
    filtered_books = filter_eligible_books(books, terms)
    # The principal also counts VAT that was booked under another lease, eligible or not.
    principal = compute_scheduled_principal(filtered_books.replace(vat=books.vat))
    scheduled = principal.selectExpr("idlease AS lease_id", "dmd_prin")
    return (
        compute_dues(filtered_books)
        .drop(*COLLATERAL_DUES)
        .join(scheduled, "lease_id", "left")
    )


def compute_lease_balances(books: Books, terms: ValuationTerms) -> DataFrame:
    """Compute `dmd_prin` and `curr_dmd_prin` per `lease_id`, for at least the eligible leases."""
    return compute_balances_with(
        lambda filtered_books: compute_lease_dues(filtered_books, terms.as_of),
        books,
        terms,
    )


def value_leases(
    books: Books, balances: DataFrame, terms: ValuationTerms, *extra_columns: str
) -> DataFrame:
    """Build the report from the output of `compute_lease_balances`.

    Only the lease master and the credit metrics are read from `books`. An eligible lease has one
    row per active version of its metrics. Any `extra_columns` of `balances` are appended.
    """
    leases = get_leases(books).filter(is_eligible(terms)).join(balances, "lease_id")
    leases_with_metrics = skewed_lookup_join(
        get_active_metrics(books), leases, ["lease_id"]
    )
    return leases_with_metrics.select(*report_columns(terms), *extra_columns)


def value_books(books: Books, terms: ValuationTerms) -> DataFrame:
    """Run the full valuation, from the six source tables to the `REPORT` rows."""
    return value_leases(books, compute_lease_balances(books, terms), terms)


def value_with_balances(books: Books, terms: ValuationTerms) -> DataFrame:
    """Return `value_books` plus the exact `dmd_prin` and `curr_dmd_prin` in the lease currency."""
    return value_leases(
        books, compute_lease_balances(books, terms), terms, "dmd_prin", "curr_dmd_prin"
    )


def lease_valuation(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Value every eligible lease at the run's FX rate and at its closing FX rate."""
    return value_books(read_books(spark, data_dir), terms)
