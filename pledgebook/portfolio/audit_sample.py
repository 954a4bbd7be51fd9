"""Monetary-unit sampling of each funder's leases for a field audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pledgebook.operators.ordered import GroupOrder, Reach, running_sum
from pledgebook.portfolio.pool import build_outstanding_pool
from pledgebook.scratch import materialize
from pledgebook.sources.books import read_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms

SAMPLE_POINTS = 25

_SAMPLING_ORDER = GroupOrder(["funder"], ["lease_id"])


def draw_sample(pool: DataFrame, num_points: int = SAMPLE_POINTS) -> DataFrame:
    """Sample leases at evenly spaced points along each funder's cumulative exposure.

    The points are the midpoints of equal sampling intervals, so the sample is deterministic and
    selection is proportional to exposure. `hits` counts the points that fall within a lease, and
    `represented` is `hits` times the sampling interval.
    """

    def count_points_up_to(position_sql: str) -> str:
        return f"({2 * num_points} * ({position_sql}) + total) div (2 * total)"

    exposure = col("exposure")
    leases = _SAMPLING_ORDER.scan(
        _SAMPLING_ORDER.slice(
            materialize(pool.select("lease_id", "funder", "exposure"), "pool")
        ),
        through=running_sum(exposure),
        later=running_sum(exposure, Reach.AFTER),
    )
    hits_sql = (
        f"{count_points_up_to('through')} - {count_points_up_to('through - exposure')}"
    )
    return (
        leases.withColumn("total", expr("through + coalesce(later, 0)"))
        .withColumn("hits", expr(hits_sql).cast("int"))
        .filter("hits > 0")
        .select(
            "lease_id",
            "funder",
            exposure.cast("double"),
            "hits",
            (expr("double(hits * total)") / num_points).alias("represented"),
        )
    )


def collateral_audit_sample(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Draw a deterministic, exposure-weighted sample of each funder's leases."""
    return draw_sample(build_outstanding_pool(read_books(spark, data_dir), terms))
