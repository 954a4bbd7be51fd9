"""Deliver the monthly valuation report to each funder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pledgebook import files
from pledgebook.scratch import materialize, new_scratch_path
from pledgebook.sinks.funder_delivery import CONTROL_COLUMN, Layout, write_delivery
from pledgebook.sinks.report_archive import month_folder
from pledgebook.sources.books import read_checked_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.report import REPORT, value_books

# CSV headers expected by most funders' import jobs, in report column order.
DEFAULT_HEADINGS = """
    Lease_ID Funder Lease_Name Product Status DRAW
    Borrowing_base_as_of_fx_Date Borrowing_base_curr_as_of_fx_Date
    Borrowing_base_as_of_Closing_FX Borrowing_base_curr_as_of_Closing_FX
    Currency Closing_FX Industry Equipment_Type LTV Coupon IRR
    First_Payment_Date Term Season Life Closing_Date
""".split()

DEFAULT_LAYOUT = Layout(tuple(zip(REPORT.columns, DEFAULT_HEADINGS, strict=True)))
FUNDER_LAYOUTS = {
    "Tesquin Trust": Layout(
        (
            ("lease_name", "Razón social"),
            ("lease_id", "Contract No."),
            (CONTROL_COLUMN, "Balance, USD"),
        )
    )
}


def funder_report_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: ValuationTerms = DEFAULT_TERMS,
    default_layout: Layout = DEFAULT_LAYOUT,
    layouts: Mapping[str | None, Layout] = FUNDER_LAYOUTS,
) -> DataFrame:
    """Write a CSV report per funder under `deliveries`; return a manifest with control totals."""
    deliveries_dir = files.join_path(
        output_dir or new_scratch_path(spark, "delivery"), "deliveries"
    )
    report = materialize(
        value_books(read_checked_books(spark, data_dir), terms), "valuation"
    )
    return write_delivery(
        report, month_folder(deliveries_dir, terms.as_of), default_layout, layouts
    )
