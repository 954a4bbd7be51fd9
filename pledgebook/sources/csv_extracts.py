"""CSV extracts of the source tables: prefixed headers such as `l.fx`, and day-first dates."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    when,
)

from pledgebook import files
from pledgebook.functions.text import (
    CSV_DIALECT,
    format_as,
    parse_as,
    without_carriage_return,
)
from pledgebook.sources.catalogue import SchemaError, Table

RECORD_DELIMITER = "\r\n"

# Cap the part file size, since a compressed file is read by a single task. Must be a power of two,
# because `monotonically_increasing_id` starts each partition at a multiple of 2 ** 33.
RECORDS_PER_PART = 1 << 20


def extract_path(folder: str, table: Table) -> str:
    """Return a table's extract path: one file or a folder of part files, each with a header."""
    return files.join_path(folder, f"{table.name}.csv")


def write_extract(
    rows: DataFrame, folder: str, table: Table, compression: str = "none"
) -> None:
    """Write a table as a CSV extract with CRLF record delimiters, preserving embedded line breaks.

    Records are serialized manually because Spark's CSV writer would rewrite those line breaks.
    A header-only part file ensures that even an empty table has a header. `compression` is a
    codec such as `gzip`, which readers infer from the file extension.
    """
    fields = (format_as(col(column), dtype) for column, dtype in table.columns.items())
    header = lit(",".join(table.header))
    starts_file = monotonically_increasing_id() % RECORDS_PER_PART == 0
    records = concat_ws(
        RECORD_DELIMITER, when(starts_file, header), concat_ws(",", *fields)
    )
    # Use two partitions: a union of two single-partition DataFrames would collapse into one
    # partition with a duplicate header.
    header_df = (
        rows.sparkSession.range(2, numPartitions=2).filter("id = 0").select(header)
    )
    lines = header_df.union(table.cast(rows).select(records))
    writer = files.overwrite_writer(lines).option("maxRecordsPerFile", RECORDS_PER_PART)
    writer.text(extract_path(folder, table), compression, lineSep=RECORD_DELIMITER)


def read_extract(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a CSV extract using the table's schema. Empty strings are read as null.

    The job fails on a header mismatch in any part file (ignoring case), a wrong field count, or a
    value that cannot be parsed as its type. String columns may contain line breaks, so files of
    tables that have them are not splittable: deliver many part files with consistent record
    delimiters (all LF or all CRLF). Uncompressed files of other tables are splittable.
    """
    try:
        raw_df = _read_fields(spark, extract_path(folder, table), table)
    except AnalysisException as error:
        raise SchemaError(f"table {table.name} cannot be read from {folder}") from error
    return raw_df.select(*(_parse_column(table, column) for column in table.columns))


def _read_fields(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read all fields as strings, preserving line breaks inside quoted values.

    Spark's line separator detection would also convert quoted CRLF to LF. Tables with string
    columns are therefore split on LF, and the last field's trailing carriage return is stripped.
    """
    options, suffix = CSV_DIALECT, ""
    if "string" in table.columns.values():
        options = {**CSV_DIALECT, "multiLine": True, "lineSep": "\n"}
        first_header = spark.read.options(**options).csv(path).columns
        suffix = "\r" if ",".join(first_header).endswith("\r") else ""
    *names, last = table.header
    reader = spark.read.schema(
        ", ".join(f"`{name}` string" for name in [*names, last + suffix])
    )
    raw_df = reader.options(**options, enforceSchema=False, mode="FAILFAST").csv(path)
    *_, last_column = table.columns
    stripped = nullif(without_carriage_return(last_column), lit(""))
    return raw_df.toDF(*table.columns).withColumn(last_column, stripped)


def _parse_column(table: Table, column: str) -> Column:
    raw, dtype = col(column), table.columns[column]
    if dtype == "string":
        return raw
    parse_error = raise_error(
        concat(lit(f"{table.name}.{column} is not a {dtype}: "), raw)
    )
    return when(raw.isNotNull(), coalesce(parse_as(raw, dtype), parse_error)).alias(
        column
    )
