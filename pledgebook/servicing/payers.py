"""Sketch-based estimates of distinct paying leases and payment delays per funder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    datediff,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    year,
)

from pledgebook.functions.dates import month_number
from pledgebook.functions.sketches import QUANTILE_ACCURACY, SKETCH_BITS
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join, skewed_lookup_join
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TRAILING_MONTHS = 12


def estimate_delay_quantiles(books: Books, as_of: date) -> DataFrame:
    """Estimate payment delay quantiles in days per funder and year. Early payments are negative."""
    delay = datediff("payment_date", "ddate")
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        matching.applied_payments(books, as_of)
        .filter("amount > 0 AND ddate IS NOT NULL")
        .groupBy("funder", year("payment_date").alias("payment_year"))
        .agg(count("*").alias("payments"), quantiles.alias("quantiles"))
        .withColumns(
            {name: get("quantiles", i) for i, name in enumerate(DELAY_QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_distinct_payers(books: Books) -> DataFrame:
    """Estimate distinct paying leases per funder for each month and its trailing 12 months.

    The trailing count unions monthly HyperLogLog sketches to avoid reading each payment 12 times.
    """
    payments = matching.get_cleared_payments(books).filter(
        "amount > 0 AND payment_date IS NOT NULL"
    )
    invoiced_payments = shuffle_join(
        payments, matching.get_valid_invoices(books), ["invoice_id"]
    )
    trailing_window = (
        Window.partitionBy("funder")
        .orderBy(month_number("month_start"))
        .rangeBetween(1 - TRAILING_MONTHS, Window.currentRow)
    )
    return (
        skewed_lookup_join(invoiced_payments, matching.get_leases(books), ["lease_id"])
        .groupBy("funder", trunc("payment_date", "month").alias("month_start"))
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("lease_id", SKETCH_BITS).alias("seen"),
        )
        .withColumn("paying_leases", hll_sketch_estimate("seen"))
        .withColumn("seen", hll_union_agg("seen").over(trailing_window))
        .withColumn("paying_leases_12m", hll_sketch_estimate("seen"))
        .drop("seen")
    )


def approx_payment_delay_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the median and tail quantiles of payment delays per funder and year."""
    return estimate_delay_quantiles(read_books(spark, data_dir), as_of)


def approx_paying_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month counts of distinct paying leases per funder."""
    return estimate_distinct_payers(read_books(spark, data_dir))
