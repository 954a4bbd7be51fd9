"""Present value of each lease's future cash flows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, try_divide, when

from pledgebook.functions.money import net_amount_owed, total
from pledgebook.functions.returns import DAYS_PER_YEAR
from pledgebook.functions.rules import has_usable_coupon
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import get_leases, get_live_cashflows
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

STRESS = 0.02


def discount_leases(books: Books, as_of: date, stress: float = STRESS) -> DataFrame:
    """Discount cash flows due after `as_of` at the coupon, and at the coupon plus `stress`.

    Interest compounds monthly. `duration_years` is the Macaulay duration. A lease without a usable
    coupon is kept, with null `present_value`, `stressed_value` and `duration_years`.
    """
    years = datediff("ddate", lit(as_of)) / DAYS_PER_YEAR
    coupon = when(has_usable_coupon(), col("coupon"))

    def discount_at(rate: Column) -> Column:
        return col("amount") * F.pow(1 + rate / 12, -12 * years)

    future_cashflows = (
        get_live_cashflows(books)
        .select("lease_id", "ddate", net_amount_owed().alias("amount"))
        .filter((col("ddate") > as_of) & (col("amount") > 0))
    )
    return (
        skewed_lookup_join(future_cashflows, get_leases(books), ["lease_id"])
        .withColumn("worth", discount_at(coupon))
        .groupBy("lease_id")
        .agg(
            count("*").alias("cashflows"),
            total("amount").alias("undiscounted"),
            F.sum("worth").alias("present_value"),
            F.sum(discount_at(coupon + stress)).alias("stressed_value"),
            try_divide(F.sum(years * col("worth")), F.sum("worth")).alias(
                "duration_years"
            ),
        )
    )


def lease_present_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Discount each lease's future cash flows at its coupon and at a stressed rate."""
    return discount_leases(read_books(spark, data_dir), as_of)
