"""Measure industry and lessee concentration in each funder's pool and apply industry limits."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    grouping,
    least,
    lit,
    rank,
    row_number,
    when,
)

from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.portfolio.pool import build_outstanding_pool, lessee
from pledgebook.scratch import materialize
from pledgebook.sources.books import read_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms

INDUSTRY_LIMIT = Decimal("0.15")
TOP_LESSEES = 10


def select_industry_exposures(pool: DataFrame) -> DataFrame:
    """Select each lease's funder, exposure and normalized (trimmed, uppercase) industry."""
    industry_sql = "coalesce(nullif(upper(trim(industry)), ''), 'UNKNOWN') AS industry"
    return pool.selectExpr("lease_id", "funder", industry_sql, "exposure")


def _aggregate_by_industry(leases: DataFrame) -> DataFrame:
    return leases.groupBy("funder", "industry").agg(
        count("*").alias("leases"), F.sum("exposure").alias("held")
    )


def rank_industries(pool: DataFrame, limit: Decimal = INDUSTRY_LIMIT) -> DataFrame:
    """Rank each funder's industries, with share, `excess` over the limit and the funder's `hhi`."""
    funder_window = Window.partitionBy("funder")
    exposure = col("held").cast("double")
    excess = greatest(col("held") - col("total") * limit, lit(0))
    return (
        _aggregate_by_industry(select_industry_exposures(pool))
        .withColumn("total", F.sum("held").over(funder_window))
        .withColumn("share", exposure / col("total"))
        .select(
            "funder",
            "industry",
            "leases",
            exposure.alias("exposure"),
            "share",
            rank().over(funder_window.orderBy(desc("held"))).alias("place"),
            excess.cast("double").alias("excess"),
            F.sum(col("share") ** 2).over(funder_window).alias("hhi"),
        )
    )


def cap_industries(pool: DataFrame, limit: Decimal = INDUSTRY_LIMIT) -> DataFrame:
    """Compute each lease's `admitted` value in the largest `pool` with no industry over the limit.

    The limit is a share of the capped pool, so capping one industry can push another over it.
    This has a closed-form solution: if the k largest industries are capped, the pool is at most
    (the other industries' exposure) / (1 - k * limit). The bound holds for every k, and the minimum
    is attained. The pool size is 0 if there are too few industries to satisfy the limit.
    """
    leases = materialize(select_industry_exposures(pool), "pool")
    funder_window = Window.partitionBy("funder")
    ascending_window = funder_window.orderBy("held", "industry")
    num_industries = count("*").over(funder_window)
    uncapped_share = 1 - (num_industries - row_number().over(ascending_window)) * limit
    upper_bound = when(col("room") > 0, col("rest").cast("double") / col("room"))
    pool_size = when(num_industries * limit < 1, 0.0).otherwise(
        F.min(upper_bound).over(funder_window)
    )
    industry_totals = (
        _aggregate_by_industry(leases)
        .withColumns(
            {"room": uncapped_share, "rest": F.sum("held").over(ascending_window)}
        )
        .withColumn("pool", pool_size)
    )
    exposure = col("exposure").cast("double")
    admitted_share = least(lit(1.0), col("pool") * limit / col("held"))
    return skewed_lookup_join(leases, industry_totals, ["funder", "industry"]).select(
        "lease_id",
        "funder",
        "industry",
        exposure.alias("exposure"),
        (exposure * admitted_share).alias("admitted"),
        "pool",
    )


def rank_lessees(pool: DataFrame, top_n: int = TOP_LESSEES) -> DataFrame:
    """Return each funder's top lessees by exposure, with their share of its total pool."""
    # Compute the funder total as a separate grouping-set row. Each task then shuffles only its top
    # rows, and no window partition has to hold all of a funder's lessees.
    rank_window = Window.partitionBy("funder", "is_total").orderBy(
        desc("exposure"), "lessee"
    )
    top_rows = (
        pool.withColumn("lessee", lessee())
        .groupingSets([["funder", "lessee"], ["funder"]], "funder", "lessee")
        .agg(
            count("*").alias("leases"),
            F.sum("exposure").alias("exposure"),
            (grouping("lessee") == 1).alias("is_total"),
        )
        .filter("is_total OR lessee IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    exposure = col("exposure").cast("double")
    funder_total = F.max(when(col("is_total"), exposure)).over(
        Window.partitionBy("funder")
    )
    return (
        top_rows.withColumn("share", exposure / funder_total)
        .filter("NOT is_total")
        .select(
            "funder", "place", "lessee", "leases", exposure.alias("exposure"), "share"
        )
    )


def industry_concentration(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Rank the industries in each funder's pool and report the exposure above the limit."""
    return rank_industries(build_outstanding_pool(read_books(spark, data_dir), terms))


def capped_collateral_pool(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Compute each lease's admitted value after applying the industry concentration limit."""
    return cap_industries(build_outstanding_pool(read_books(spark, data_dir), terms))


def top_lessee_exposures(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """List each funder's ten largest lessees."""
    return rank_lessees(build_outstanding_pool(read_books(spark, data_dir), terms))
