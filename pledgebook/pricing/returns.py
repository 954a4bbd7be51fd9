"""Internal rates of return (IRR): contractual per lease, and realised per terminated pool.

Cash flows are aggregated by day before being collected for the solver, so the array size for a
lease or pool is bounded by its date range regardless of row count.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, year

from pledgebook.functions.money import zero_if_null, net_amount_owed, total
from pledgebook.functions.returns import annual_factor, collect_dated_flows
from pledgebook.operators import matching
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.session import spread
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

POOL_KEY = ("funder", "currency", "vintage")

_IS_FUNDED = "draw > 0 AND closingdate IS NOT NULL"


def contractual_returns(books: Books) -> DataFrame:
    """Compute each funded lease's annual IRR factor from its draw and schedule, including VAT."""
    leases = matching.get_leases(books).filter(_IS_FUNDED)
    inflows = (
        matching.with_max_vat(matching.get_live_cashflows(books), books)
        .withColumn("amount", net_amount_owed() + zero_if_null("vatkept"))
        .filter("amount > 0")
        .groupBy("lease_id", "ddate")
        .agg(count("*").alias("inflows"), expr("sum(double(amount))").alias("amount"))
        .transform(spread, "lease_id")
        .join(leases.select("lease_id", "closingdate"), "lease_id")
        .withColumn("days", datediff("ddate", "closingdate"))
        .filter("days > 0")
        .groupBy("lease_id")
        .agg(
            F.sum("inflows").alias("inflows"),
            collect_dated_flows("days", "amount").alias("flows"),
        )
    )
    return (
        leases.join(inflows, "lease_id", "left")
        .join(matching.metrics_per_lease(books), "lease_id", "left")
        .select(
            "lease_id",
            zero_if_null("inflows").alias("inflows"),
            annual_factor(col("flows"), col("draw")).alias("annual_factor"),
            "entered_irr",
        )
    )


def compute_realised_returns(books: Books, as_of: date) -> DataFrame:
    """Compute the annual IRR factor per pool of terminated leases from its outlay and receipts.

    Each receipt includes VAT and is discounted to the closing date of its own lease.
    """
    terminated = books.leases.filter(
        f"status = 'TERMINATED' AND {_IS_FUNDED}"
    ).withColumn("vintage", year("closingdate"))
    pools = terminated.groupBy(*POOL_KEY).agg(
        count("*").alias("leases"), total("draw").alias("outlay")
    )
    receipts = (
        matching.applied_payments(books.replace(leases=terminated), as_of)
        .filter("amount > 0 AND payment_date > closingdate")
        .groupBy(*POOL_KEY, datediff("payment_date", "closingdate").alias("days"))
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*POOL_KEY)
        .agg(
            total("amount").alias("received"),
            collect_dated_flows("days", "amount").alias("flows"),
        )
    )
    return skewed_lookup_join(pools, receipts, POOL_KEY, "left").select(
        *pools.columns,
        zero_if_null("received").alias("received"),
        annual_factor(col("flows"), col("outlay")).alias("annual_factor"),
    )


def lease_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lease's contractual IRR alongside the entered IRR."""
    return contractual_returns(read_books(spark, data_dir))


def realised_pool_irr(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the realised IRR of terminated leases by funder, currency and closing year."""
    return compute_realised_returns(read_books(spark, data_dir), as_of)
