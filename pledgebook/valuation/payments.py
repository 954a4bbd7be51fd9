"""Match cleared payments to scheduled cash flows through their invoices.

The totals are defined over the join of each cash flow with its VAT rows, its invoices and their
payments, so duplicate rows fan out. That join is never materialized. Each side is pre-aggregated
to sums and counts, and multiplying by the counts reproduces the fan-out.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.functions.rules import is_paid_by
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join, skewed_lookup_join
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF
from pledgebook.valuation.parts import PART, BookPartitions

# Schedule lines are keyed by these columns, not by cash flow id. Identical cash flows of a lease
# therefore merge, and a cash flow with two VAT amounts or two invoice types produces two lines.
LINE_COLUMNS = (
    "dmonth",
    "ipmt",
    "ppmt",
    "pmt",
    "vatkept",
    "rv",
    "is_residualvalue",
    "is_initial",
    "ddate",
)

# Per-invoice payment aggregates: the row count, and the non-null count and sum of each amount.
PAYMENT_AGGREGATES = {
    "entries": "count(*)",
    "with_amount": "count(amount)",
    "with_vat": "count(amount_vat)",
    "amount": "sum(amount)",
    "vat": "sum(amount_vat)",
}

# Contribution of the payment aggregates to a line, with amounts counted once per duplicate VAT row.
# On an invoice flagged initial, each payment counts as the scheduled amount, whatever was paid.
LINE_SUMS = {
    "amount": "if(is_initial = 1, nullif(with_amount, 0) * pmt, amount) * vat_copies",
    "vat": "if(is_initial = 1, nullif(with_vat, 0) * (pmt + financed_vat), vat) * vat_copies",
    "without_amount": "entries - with_amount",
    "without_vat": "entries - with_vat",
}


def aggregate_payments(payments: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the `PAYMENT_AGGREGATES`, grouped by `invoice_id` and any `extra_keys`."""
    agg_exprs = (
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in PAYMENT_AGGREGATES.items()
    )
    return payments.groupBy("invoice_id", *extra_keys).agg(*agg_exprs)


def sum_per_line(
    books: Books,
    partitions: BookPartitions,
    payment_totals: DataFrame,
    *extra_keys: str,
) -> DataFrame:
    """Roll up the output of `aggregate_payments` to schedule lines.

    An invoice without payments, or a cash flow without an invoice, counts as one entry with null
    amounts and 0 in the `extra_keys`. This does not check that a line's lease exists.

    Returns:
        `lease_id`, the `LINE_COLUMNS`, `PART`, the `extra_keys` and the `LINE_SUMS`.
        `is_initial` comes from the invoices.
    """
    unpaid_defaults = {"entries": 1, "with_amount": 0, "with_vat": 0} | dict.fromkeys(
        extra_keys, 0
    )
    invoices = shuffle_join(
        matching.get_valid_invoices(books), payment_totals, ["invoice_id"], "left"
    )
    invoice_totals = partitions.deal(
        invoices.fillna(unpaid_defaults).drop("invoice_id"), *PAYMENT_AGGREGATES
    )
    return (
        partitions.beside_cashflows(invoice_totals)
        .fillna(unpaid_defaults)
        .groupBy("lease_id", *LINE_COLUMNS, PART, *extra_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in LINE_SUMS.items()))
    )


def with_totals(lines: DataFrame) -> DataFrame:
    """Replace the `LINE_SUMS` columns with `total_payment` and `total_payment_vat`.

    An entry with a null amount contributes 0, so a total is null only if every entry counts as a
    scheduled amount that is itself null.
    """
    totals = {
        "total_payment": F.expr(
            "nvl(amount, if(is_initial = 1 AND without_amount = 0, NULL, 0))"
        ),
        "total_payment_vat": F.expr(
            "nvl(vat, if(is_initial = 1 AND without_vat = 0, NULL, 0))"
        ),
    }
    return lines.withColumns(totals).drop(*LINE_SUMS)


def compute_paid_lines(books: Books, as_of: date) -> DataFrame:
    """Total the payments up to `as_of` for every line, keyed by `lease_id` and `LINE_COLUMNS`."""
    payments = matching.get_cleared_payments(books).filter(is_paid_by(as_of))
    return with_totals(
        sum_per_line(books, BookPartitions(books), aggregate_payments(payments))
    ).drop(PART)


def match_payments(books: Books, as_of: date) -> DataFrame:
    """Join `compute_paid_lines` to known leases, adding the lease name, draw, currency and rate."""
    return skewed_lookup_join(
        compute_paid_lines(books, as_of), matching.get_leases(books), ["lease_id"]
    ).selectExpr(
        "lease_id AS idleaseparameters",
        "leasename",
        "draw",
        "dmonth",
        "ipmt",
        "ppmt",
        "pmt",
        "vatkept",
        "currency",
        "fx",
        "rv",
        "is_residualvalue",
        "is_initial",
        "ddate",
        "total_payment",
        "total_payment_vat",
    )


def cashflow_payments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Total the amount and VAT paid on each scheduled cash flow."""
    return match_payments(read_books(spark, data_dir), as_of)
