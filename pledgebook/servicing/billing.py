"""Cash flows that fell due without being billed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, lit, when

from pledgebook.functions.money import TOTAL_TYPE, zero_if_null, net_amount_owed
from pledgebook.functions.rules import is_false_or_null, first_matching_label, is_valid
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join
from pledgebook.operators.matching import CASHFLOW_KEY
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF


def find_unbilled(books: Books, as_of: date) -> DataFrame:
    """Return live cash flows due by `as_of` with no valid invoice on their lease, and the cause."""
    due_cashflows = (
        matching.get_live_cashflows(books)
        .filter(col("ddate") <= as_of)
        .select(
            *CASHFLOW_KEY, "ddate", net_amount_owed().cast(TOTAL_TYPE).alias("owed")
        )
    )
    billed = books.invoices.groupBy(
        "cashflow_id", col("lease_id").alias("billed_lease_id")
    ).agg(count("*").alias("invoices"), bool_or(is_valid()).alias("has_valid"))
    is_correctly_billed = col("has_valid") & (col("billed_lease_id") == col("lease_id"))
    cause = first_matching_label(
        {"other_lease": bool_or("has_valid"), "void_only": F.sum("invoices") > 0},
        otherwise="never_billed",
    )
    unbilled = (
        shuffle_join(due_cashflows, billed, ["cashflow_id"], "left")
        .groupBy(*due_cashflows.columns)
        .agg(
            datediff(lit(as_of), "ddate").alias("days_overdue"),
            zero_if_null(F.sum("invoices")).alias("invoices"),
            when(is_false_or_null(bool_or(is_correctly_billed)), cause).alias("cause"),
        )
        .filter("cause IS NOT NULL")
    )
    return matching.filter_to_known_leases(unbilled, books)


def unbilled_cashflows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the cash flows that are already due but have no valid invoice, with the cause."""
    return find_unbilled(read_books(spark, data_dir), as_of)
