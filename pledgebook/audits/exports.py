"""Reconcile CSV exports of the lease master with the master itself."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct, when

from pledgebook.functions.rules import all_matching_labels, first_matching_label
from pledgebook.operators.compare import compare_sequences, count_rows_by_side
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.scratch import materialize
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import LEASE_EXPORTS, LEASES
from pledgebook.sources.lease_exports import get_accepted_files, parse_lines

LEASE_ID = LEASES.id_column


def parse_valid_rows(lines: DataFrame) -> DataFrame:
    """Parse export lines into typed columns and keep the rows that pass load validation."""
    # Materialize so Spark does not inline the full parse into the filter for every column tested.
    parsed = materialize(parse_lines(lines).drop("line_text"), "parsed-lines")
    return parsed.filter("reject_reason IS NULL")


def diff_leases(leases: DataFrame, exported: DataFrame) -> DataFrame:
    """Return one row per lease id whose exported rows do not match its master row one-to-one.

    Both sides go through the same two aggregations instead of a join, so duplicate ids cannot
    cause fan-out.
    """
    verdict = first_matching_label(
        {
            "missing": col("export_rows") == 0,
            "extra": col("source_rows") == 0,
            "changed": col("equal_rows") < col("export_rows"),
            "repeated": col("export_rows") > 1,
        }
    )
    changed_columns = when(col("verdict") == "changed", col("varying")).otherwise(
        array()
    )
    return (
        count_rows_by_side(leases, exported.select(*LEASES.columns))
        .groupBy(LEASE_ID)
        .agg(
            F.sum("left_rows").alias("source_rows"),
            F.sum("right_rows").alias("export_rows"),
            expr("sum(if(left_rows > 0, right_rows, 0))").alias("equal_rows"),
            all_matching_labels(
                {c: _has_multiple_values(c) for c in LEASES.columns if c != LEASE_ID}
            ).alias("varying"),
        )
        .withColumn("verdict", verdict)
        .filter("verdict IS NOT NULL")
        .withColumn("changed_columns", changed_columns)
        .drop("varying")
    )


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that checks for multiple distinct values, counting null as a value."""
    return expr(
        f"min({column}) < max({column}) OR count({column}) NOT IN (0, count(*))"
    )


def validate_export_files(leases: DataFrame, lines: DataFrame) -> DataFrame:
    """Check that each accepted file has the master rows for its ids, once each, ordered by id."""
    row_struct = struct(*LEASES.columns)
    master = leases.select(LEASE_ID, row_struct.alias("master_row"))
    joined = skewed_lookup_join(parse_valid_rows(lines), master, [LEASE_ID], "left")

    # Reduce each row to its id and a match flag to avoid sorting wide rows.
    matches_master = row_struct.eqNullSafe(col("master_row"))
    actual = joined.select(
        "file_name", "line_no", LEASE_ID, matches_master.alias("is_faithful")
    )
    expected = (
        joined.filter("master_row IS NOT NULL")
        .selectExpr(
            "file_name", f"{LEASE_ID} AS line_no", LEASE_ID, "true AS is_faithful"
        )
        .distinct()
    )
    comparison = compare_sequences(actual, expected, ["file_name"], "line_no")
    return (
        get_accepted_files(lines)
        .join(comparison, "file_name", "left")
        .selectExpr(
            "file_name",
            "coalesce(left_rows, 0) AS actual_rows",
            "coalesce(right_rows, 0) AS expected_rows",
            "coalesce(same_rows, true) AS same_rows",
            "first_difference IS NULL AS same_order",
            "first_difference",
        )
    )


def lease_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, extra, duplicated and changed leases in the exports, with changed columns."""
    exported = parse_valid_rows(read_table(spark, data_dir, LEASE_EXPORTS))
    return diff_leases(read_table(spark, data_dir, LEASES), exported)


def export_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file matches the master, ignoring and respecting row order."""
    return validate_export_files(
        read_table(spark, data_dir, LEASES), read_table(spark, data_dir, LEASE_EXPORTS)
    )
