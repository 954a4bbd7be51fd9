"""Load CSV exports of the lease master into a typed table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from pledgebook import files
from pledgebook.scratch import materialize, new_scratch_path
from pledgebook.sources.books import read_table, table_path
from pledgebook.sources.catalogue import LEASE_EXPORTS, LEASES, Table
from pledgebook.sources.lease_exports import parse_lines

LINE_KEY = {"file_name": "string", "line_no": "int"}
LOADED = Table("loaded", {**LINE_KEY, **LEASES.columns})
QUARANTINE = Table("quarantine", {**LEASE_EXPORTS.columns, "reject_reason": "string"})


def load_exports(lines: DataFrame, output_dir: str) -> None:
    """Append valid lines to `LOADED` and rejected lines, unchanged, to `QUARANTINE`.

    Lines already in either table are skipped, so the load is idempotent: reloading a file adds
    nothing, and a rerun completes a load that failed between the two writes.
    """
    spark = lines.sparkSession
    new_lines = parse_lines(lines)
    for table in (LOADED, QUARANTINE):
        if files.exists(spark, table_path(output_dir, table)):
            new_lines = new_lines.join(
                read_table(spark, output_dir, table), list(LINE_KEY), "anti"
            )
    new_lines = materialize(new_lines, "parsed-lines")
    for table, null_check in ((LOADED, "IS NULL"), (QUARANTINE, "IS NOT NULL")):
        rows = table.cast(new_lines.filter(f"reject_reason {null_check}"))
        rows.write.mode("append").parquet(table_path(output_dir, table))


def lease_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all exports into `output_dir` and return each line's typed values or reject reason."""
    output_dir = output_dir or new_scratch_path(spark, "export-load")
    load_exports(read_table(spark, data_dir, LEASE_EXPORTS), output_dir)
    loaded, rejected = (
        read_table(spark, output_dir, table) for table in (LOADED, QUARANTINE)
    )
    load_results = loaded.unionByName(rejected, allowMissingColumns=True)
    return load_results.select(*LINE_KEY, "reject_reason", *LEASES.columns)
