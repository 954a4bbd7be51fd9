"""Business rule predicates for source tables. String matches are exact; nulls never match."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, when

from pledgebook.terms import ValuationTerms

# Source system status codes for open, paid and underpaid invoices, and for cleared payments.
VALID_INVOICE_STATUSES = (1, 3, 4)
CLEARED_PAYMENT_STATUSES = (1, 3)


def is_live() -> Column:
    """Match cash flows in the active schedule, excluding the deposit due at signing."""
    return (col("re_sync_status") == "Active") & (col("is_initial") == 0)


def is_valid() -> Column:
    """Match invoices that have not been voided."""
    return col("status_id").isin(*VALID_INVOICE_STATUSES)


def is_cleared() -> Column:
    """Match payments that have cleared."""
    return col("status_id").isin(*CLEARED_PAYMENT_STATUSES)


def is_paid_by(cutoff_date: date) -> Column:
    """Match payments with a value date on or before `cutoff_date`."""
    return col("payment_date") <= lit(cutoff_date)


def is_in_force() -> Column:
    """Match credit metrics versions that have not been soft-deleted."""
    return col("deleted_at").isNull()


def has_usable_coupon() -> Column:
    """Match leases with an annual coupon rate between 0 and 1, as required for pricing."""
    return col("coupon").between(0, 1)


def eligibility_checks(terms: ValuationTerms) -> dict[str, Column]:
    """Return the checks a lease master record must pass to be valued, keyed by name."""
    detail = col("status_detail")
    return {
        "status": col("status").isin(*terms.statuses),
        "status_detail": detail.isNotNull() & ~detail.isin(*terms.ignored_details),
        "closing_date": col("closingdate").between(terms.first_closing, terms.as_of),
    }


def is_eligible(terms: ValuationTerms) -> Column:
    """Match leases that pass all `eligibility_checks`."""
    status_check, detail_check, closing_date_check = eligibility_checks(terms).values()
    return status_check & detail_check & closing_date_check


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or `otherwise` if none match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching conditions, in input order."""
    return array_compact(array(*(when(cond, label) for label, cond in cases.items())))
