"""Compare two valuation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    lit,
    when,
)

from pledgebook.functions.rules import first_matching_label
from pledgebook.operators.changes import get_latest_changes, get_undeleted_leases
from pledgebook.operators.compare import COUNTS_DIFFER, count_rows_by_side
from pledgebook.operators.narrowing import filter_books_by_leases
from pledgebook.scratch import materialize
from pledgebook.sources.books import Books, read_books, read_table
from pledgebook.sources.catalogue import LEASE_CHANGES, LEASES
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.report import REPORT, compute_lease_balances, value_leases

COMPARED_COLUMNS = [column for column in REPORT.columns if column != "lease_id"]


def diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return one row per lease that was added, removed or changed between two reports."""
    row_counts = materialize(count_rows_by_side(old_report, new_report), "report-tally")
    change_type = first_matching_label(
        {"added": col("old_rows") == 0, "removed": col("new_rows") == 0},
        otherwise="changed",
    )
    lease_diffs = (
        row_counts.groupBy("lease_id")
        .agg(
            F.sum("left_rows").alias("old_rows"),
            F.sum("right_rows").alias("new_rows"),
            expr("max(base_curr_as_of_fx_date) FILTER (WHERE left_rows > 0)").alias(
                "old_base"
            ),
            expr("max(base_curr_as_of_fx_date) FILTER (WHERE right_rows > 0)").alias(
                "new_base"
            ),
            bool_or(expr(COUNTS_DIFFER)).alias("differs"),
        )
        .filter("differs")
        .withColumn("movement", change_type)
    )
    changed_columns = when(col("movement") == "changed", col("changed_columns"))
    return lease_diffs.join(_changed_columns(row_counts), "lease_id", "left").select(
        "lease_id",
        "movement",
        "old_rows",
        "new_rows",
        "old_base",
        "new_base",
        coalesce(changed_columns, array()).alias("changed_columns"),
    )


def _changed_columns(row_counts: DataFrame) -> DataFrame:
    """List each lease's columns with a value found in only one report, in report column order."""
    id_cols = ["lease_id", "left_rows", "right_rows"]
    ordered_columns = array_intersect(lit(COMPARED_COLUMNS), collect_set("column"))
    return (
        row_counts.selectExpr(
            *id_cols,
            *(f"CAST({column} AS string) AS {column}" for column in COMPARED_COLUMNS),
        )
        .unpivot(id_cols, COMPARED_COLUMNS, "column", "value")
        .groupBy("lease_id", "column", "value")
        .agg(least(F.max("left_rows"), F.max("right_rows")).alias("rarer_side"))
        .filter("rarer_side = 0")
        .groupBy("lease_id")
        .agg(ordered_columns.alias("changed_columns"))
    )


def diff_after_changes(
    books: Books, changes: DataFrame, terms: ValuationTerms
) -> DataFrame:
    """Run `diff_reports` on the valuations before and after changes to the lease master.

    Only changed leases can differ, and their balances are the same in both runs, so their cash
    flows are valued once and all other leases are skipped.
    """
    latest_changes = materialize(get_latest_changes(changes), "deciding-changes")
    old_leases = books.leases.join(latest_changes, LEASES.id_column, "left_semi")
    new_leases = get_undeleted_leases(latest_changes)
    changed_books = filter_books_by_leases(
        books, latest_changes.select(LEASES.id_column)
    )
    combined_books = changed_books.replace(leases=old_leases.unionByName(new_leases))
    balances = materialize(compute_lease_balances(combined_books, terms), "balances")

    def build_report(leases: DataFrame) -> DataFrame:
        return value_leases(books.replace(leases=leases), balances, terms)

    return diff_reports(build_report(old_leases), build_report(new_leases))


def valuation_run_diff(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """List the lease valuations added, removed or changed by corrections in the change log."""
    changes = read_table(spark, data_dir, LEASE_CHANGES)
    return diff_after_changes(read_books(spark, data_dir), changes, terms)
