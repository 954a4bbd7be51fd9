"""Point-in-time credit metrics, reconstructed from soft-deleted versions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from pledgebook.functions.dates import utc_date
from pledgebook.functions.rules import is_in_force
from pledgebook.sources.books import read_books

QUARTER_ENDS = (
    date(2023, 3, 31),
    date(2023, 6, 30),
    date(2023, 9, 30),
    date(2023, 12, 31),
)


def get_metrics_as_of(metrics: DataFrame, quarter_ends: Sequence[date]) -> DataFrame:
    """Return the metrics version in effect for each lease on each date.

    This is the first version soft-deleted after that UTC day, or else the current one. `tied_rows`
    counts versions with the same `deleted_at`; ties are broken by highest `ltv`, then `irr`.
    """
    versions = (
        metrics.filter("idlease IS NOT NULL")
        .groupBy(col("idlease").alias("lease_id"), "deleted_at")
        .agg(
            F.max(struct(col("ltvfacilityde").alias("ltv"), "irr")).alias("values"),
            count("*").alias("tied_rows"),
        )
    )
    effective_version = F.min(
        struct(is_in_force(), "deleted_at", "values", "tied_rows")
    )
    return (
        versions.withColumn("quarter_end", explode(lit(list(quarter_ends))))
        .filter(is_in_force() | (utc_date("deleted_at") > col("quarter_end")))
        .groupBy("lease_id", "quarter_end")
        .agg(effective_version.alias("held"))
        .select(
            "lease_id",
            "quarter_end",
            "held.values.*",
            "held.deleted_at",
            "held.tied_rows",
        )
    )


def keymetrics_as_of(
    spark: SparkSession, data_dir: str, quarter_ends: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return each lease's loan-to-value ratio and yield as of past quarter ends."""
    return get_metrics_as_of(read_books(spark, data_dir).metrics, quarter_ends)
