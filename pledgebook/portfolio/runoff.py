"""Quarterly runoff of scheduled cash flows on each funder's active leases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, trunc

from pledgebook.functions.money import zero_if_null, total
from pledgebook.operators.matching import get_leases, get_live_cashflows
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

RUNNING_STATUSES = ("ACTIVE", "BOOKED", "CURRENT")


def project_runoff(books: Books, as_of: date) -> DataFrame:
    """Sum interest, principal and residual value due after `as_of` by funder, currency and quarter.

    `remaining` is the principal and residual value left after the quarter. Payments are ignored.
    """
    lease_quarters = (
        get_live_cashflows(books)
        .filter(col("ddate") > as_of)
        .groupBy("lease_id", trunc("ddate", "quarter").alias("quarter_start"))
        .agg(
            F.sum("ipmt").alias("interest"),
            F.sum("ppmt").alias("principal"),
            F.sum(zero_if_null("residualval") + zero_if_null("buyout")).alias(
                "residual"
            ),
        )
        .withColumn(
            "last_quarter", F.max("quarter_start").over(Window.partitionBy("lease_id"))
        )
    )
    active_leases = get_leases(books).filter(col("status").isin(*RUNNING_STATUSES))
    future_window = (
        Window.partitionBy("funder", "currency")
        .orderBy(desc("quarter_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lease_quarters.join(active_leases, "lease_id")
        .groupBy("funder", "currency", "quarter_start")
        .agg(
            count("*").alias("leases"),
            *(
                total(name).alias(name)
                for name in ("interest", "principal", "residual")
            ),
            expr("count_if(quarter_start = last_quarter)").alias("maturing_leases"),
        )
        .withColumn(
            "remaining",
            zero_if_null(expr("sum(principal + residual)").over(future_window)),
        )
    )


def runoff_ladder(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project each funder's remaining scheduled cash flows by quarter."""
    return project_runoff(read_books(spark, data_dir), as_of)
