"""Arrears aging, late payment streaks and vintage curves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
    year,
)

from pledgebook.functions.dates import month_number
from pledgebook.functions.money import zero_if_null, total
from pledgebook.operators.matching import get_leases, filter_to_known_leases
from pledgebook.operators.ordered import running_sum
from pledgebook.servicing.settlement import (
    LATE_DAYS,
    SCHEDULE_ORDER,
    SERIOUSLY_LATE_DAYS,
    get_due_instalments,
    settle_instalments,
)
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

AGING_BUCKETS = {
    "due_0_30": "days_late <= 30",
    "due_31_60": "days_late BETWEEN 31 AND 60",
    "due_61_90": "days_late BETWEEN 61 AND 90",
    "due_over_90": "days_late > 90",
}
MIN_STREAK_LENGTH = 3
VINTAGE_AGES = tuple(range(6, 61, 6))


def age_arrears(books: Books, as_of: date) -> DataFrame:
    """Sum open amounts into `AGING_BUCKETS` for each lease with an instalment due."""
    is_open = isnull("settled_on")
    aged = (
        settle_instalments(books, as_of)
        .groupBy("lease_id")
        .agg(
            count_if(is_open).alias("open_instalments"),
            *(
                total(when(expr(condition), col("open_amount"))).alias(bucket)
                for bucket, condition in AGING_BUCKETS.items()
            ),
            F.min(when(is_open, col("ddate"))).alias("oldest_due"),
            zero_if_null(F.max(when(is_open, col("days_late")))).alias("days_past_due"),
        )
    )
    return (
        get_leases(books)
        .select("lease_id", "funder", "currency")
        .join(aged, "lease_id")
    )


def find_late_streaks(
    books: Books, as_of: date, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive late instalments per lease.

    Uses gaps and islands: instalments in a streak share the same running count of on-time ones.
    """
    instalments = settle_instalments(books, as_of).drop("owed", "paid", "settled_on")
    is_late = col("days_late") > LATE_DAYS
    with_streak_key = SCHEDULE_ORDER.scan(
        SCHEDULE_ORDER.slice(
            instalments, SCHEDULE_ORDER.has_hot_group(get_due_instalments(books, as_of))
        ),
        punctual_before=running_sum((~is_late).cast("int")),
    )
    streaks = (
        with_streak_key.filter(is_late)
        .groupBy("lease_id", "punctual_before")
        .agg(
            F.min(struct("ddate", "cashflow_id"))["cashflow_id"].alias(
                "first_cashflow_id"
            ),
            F.min("ddate").alias("first_due"),
            F.max("ddate").alias("last_due"),
            count("*").alias("instalments"),
            F.max("days_late").alias("worst_days_late"),
            F.sum("open_amount").alias("open_amount"),
        )
        .filter(col("instalments") >= min_length)
    )
    return filter_to_known_leases(streaks.drop("punctual_before"), books)


def build_vintage_curves(books: Books, as_of: date) -> DataFrame:
    """Compute the cumulative default rate by closing year and age in months.

    A lease defaults on the day an instalment first becomes seriously delinquent, even if it is
    settled later. It is observed only at the ages it has reached by `as_of`.
    """
    default_due_date = F.min(when(col("days_late") > SERIOUSLY_LATE_DAYS, col("ddate")))
    closing_month = month_number("closingdate")
    leases = (
        settle_instalments(books, as_of)
        .groupBy("lease_id")
        .agg(date_add(default_due_date, SERIOUSLY_LATE_DAYS + 1).alias("went_bad"))
        .join(get_leases(books), "lease_id")
        .select(
            year("closingdate").alias("vintage"),
            (month_number(lit(as_of)) - closing_month).alias("age_now"),
            (month_number("went_bad") - closing_month).alias("age_gone_bad"),
        )
    )
    return (
        leases.withColumn("age_months", explode(lit(list(VINTAGE_AGES))))
        .filter("age_months <= age_now")
        .groupBy("vintage", "age_months")
        .agg(
            count("*").alias("observed"),
            expr("count_if(age_gone_bad <= age_months)").alias("gone_bad"),
        )
        .withColumn("bad_rate", col("gone_bad") / col("observed"))
    )


def arrears_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Group each lease's unsettled instalments into aging buckets."""
    return age_arrears(read_books(spark, data_dir), as_of)


def late_payment_streaks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find streaks of instalments more than 30 days late, as a watchlist signal."""
    return find_late_streaks(read_books(spark, data_dir), as_of)


def vintage_curves(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare cumulative default rates across closing-year vintages by lease age."""
    return build_vintage_curves(read_books(spark, data_dir), as_of)
