"""Composition of each funder's pool: totals, weighted averages and stratification."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from pledgebook.functions.money import exact_cents
from pledgebook.portfolio.pool import build_outstanding_pool, build_valued_pool
from pledgebook.sources.books import read_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms

SUMMARY_LEVELS = ("funder", "currency", "product")

# Band boundaries per metric. A value equal to a boundary falls in the upper band.
BAND_BOUNDARIES = {
    "ltv": (0.6, 0.7, 0.8, 0.9),
    "coupon": (0.10, 0.15, 0.20),
    "season": (12, 24, 36, 48),
    "life": (12, 24, 36, 48),
    "draw": (50_000, 250_000, 1_000_000),
}


def summarise(pool: DataFrame) -> DataFrame:
    """Roll up the pool by `SUMMARY_LEVELS`; `depth` is the number of levels a row is grouped by."""
    depth = len(SUMMARY_LEVELS) - bit_count(grouping_id())
    totals = pool.rollup(*SUMMARY_LEVELS).agg(
        count("*").alias("leases"),
        count_if(isnull("exposure")).alias("unvalued"),
        F.sum(exact_cents("draw")).cast("double").alias("draw"),
        F.sum(exact_cents("base_as_of_fx_date")).cast("double").alias("base"),
        F.sum("exposure").cast("double").alias("exposure"),
        *(
            _weighted_mean(name).alias(f"avg_{name}")
            for name in ("coupon", "ltv", "life")
        ),
        depth.alias("depth"),
    )
    return totals.select("depth", *totals.columns[:-1])


def _weighted_mean(col_name: str) -> Column:
    """Return the exposure-weighted mean over leases with positive exposure and a non-null value."""
    exposure = col("exposure").cast("double")
    value = col(col_name)
    weight = when((exposure > 0) & value.isNotNull(), exposure)
    return F.sum(weight * value) / F.sum(weight)


def stratify(
    pool: DataFrame, edges: Mapping[str, Sequence[float]] = BAND_BOUNDARIES
) -> DataFrame:
    """Compute the lease count, exposure and share of the funder's exposure per band.

    Bands are numbered from 0. Null values go in band -1.
    """
    bands = (
        struct(
            lit(metric).alias("metric"),
            _assign_band(metric, metric_edges).alias("band"),
        )
        for metric, metric_edges in edges.items()
    )
    exposure = col("exposure").cast("double")
    funder_total = F.sum("exposure").over(Window.partitionBy("funder", "metric"))
    return (
        pool.select("funder", "exposure", inline(array(*bands)))
        .groupBy("funder", "metric", "band")
        .agg(count("*").alias("leases"), F.sum("exposure").alias("exposure"))
        .withColumns({"exposure": exposure, "share": exposure / funder_total})
    )


def _assign_band(metric: str, edges: Sequence[float]) -> Column:
    band_index = sum((col(metric) >= edge).cast("int") for edge in edges)
    return coalesce(band_index, lit(-1))


def funder_collateral_summary(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Summarise pledged collateral by funder, currency and product."""
    return summarise(build_valued_pool(read_books(spark, data_dir), terms))


def portfolio_stratification(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Stratify each funder's pool by loan-to-value, coupon, seasoning, life and size."""
    return stratify(build_outstanding_pool(read_books(spark, data_dir), terms))
