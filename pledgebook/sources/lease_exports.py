"""Validate and parse the raw lines of lease master CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count_if,
    expr,
    forall,
    get,
    isnull,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    when,
)

from pledgebook.functions.rules import first_matching_label
from pledgebook.functions.text import parse_as, split_record, without_carriage_return
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import LEASE_EXPORTS, LEASES


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line, if any, into lowercase `names` and an `accepted` flag."""
    header = regexp_replace(without_carriage_return("line_text"), r"\A\ufeff", "")
    return (
        lines.filter("line_no = 1")
        .select("file_name", split(lower(header), ",").alias("names"))
        .withColumn("accepted", col("names") == lit(LEASES.header))
    )


def get_accepted_files(lines: DataFrame) -> DataFrame:
    """Return each `file_name` whose header has exactly the expected columns, in order."""
    return _parse_headers(lines).filter("accepted").select("file_name")


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected header and count its data lines."""
    expected = lit(LEASES.header)
    actual = coalesce("names", array())
    all_prefixed = forall("names", lambda name: name.startswith(LEASES.prefix))
    return (
        lines.groupBy("file_name")
        .agg(count_if(col("line_no") != 1).alias("data_lines"))
        .join(_parse_headers(lines), "file_name", "left")
        .select(
            "file_name",
            array_except(expected, actual).alias("missing_columns"),
            F.filter(actual, lambda n: ~array_contains(expected, n)).alias(
                "unexpected_columns"
            ),
            all_prefixed.eqNullSafe(True).alias("all_prefixed"),
            col("accepted").eqNullSafe(True).alias("accepted"),
            "data_lines",
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed lease columns, or set `reject_reason` if it is invalid."""
    fields = split_record(without_carriage_return("line_text"), len(LEASES.columns))
    parsed_columns = [
        parse_as(get("fields", position), dtype).alias(column)
        for position, (column, dtype) in enumerate(LEASES.columns.items())
    ]
    parse_failures = (
        f"(fields[{position}] IS NOT NULL AND lease.{column} IS NULL)"
        for position, column in enumerate(LEASES.columns)
    )
    reject_reason = first_matching_label(
        {
            "bad_header": expr("accepted IS NOT TRUE"),
            "bad_shape": isnull("fields"),
            "bad_value": expr(" OR ".join(parse_failures)),
            "no_id": isnull(f"lease.{LEASES.id_column}"),
        }
    )
    return (
        skewed_lookup_join(
            lines.filter("line_no != 1"), _parse_headers(lines), ["file_name"], "left"
        )
        .withColumn("fields", fields)
        .withColumn("lease", struct(*parsed_columns))
        .withColumn("reject_reason", reject_reason)
        .withColumn("lease", when(isnull("reject_reason"), col("lease")))
        .select(*LEASE_EXPORTS.columns, "reject_reason", "lease.*")
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each export before it is loaded."""
    return check_headers(read_table(spark, data_dir, LEASE_EXPORTS))
