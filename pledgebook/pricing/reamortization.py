"""Reamortize the remaining schedule of each lease as level payments at a higher coupon."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    element_at,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    trunc,
    when,
)

from pledgebook.functions.money import TOTAL_TYPE
from pledgebook.functions.rules import has_usable_coupon
from pledgebook.operators.matching import get_leases, get_live_cashflows
from pledgebook.session import spread
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

COUPON_STEP_UP = Decimal("0.02")

# Limit precision so that balance * rate / 12 keeps a scale of 9 and rounds to the correct cent.
_BALANCE_TYPE = "decimal(28,2)"
_RATE_TYPE = "decimal(5,4)"


def reamortize(
    books: Books, as_of: date, step_up: Decimal = COUPON_STEP_UP
) -> DataFrame:
    """Build a schedule with one row per lease and month with an instalment after `as_of`.

    The remaining scheduled principal is repaid in level payments, exact to the cent, and the final
    payment absorbs rounding differences. Each balance depends on the previous rounded balance, so
    balances are computed with `F.aggregate` over a per-lease array of months. The array size is
    bounded by the schedule's date range.
    """
    remaining = (
        get_live_cashflows(books)
        .filter((col("is_residualvalue") == 0) & (col("ddate") > as_of))
        .groupBy("lease_id")
        .agg(
            F.sum("ppmt").cast(_BALANCE_TYPE).alias("balance"),
            sort_array(collect_set(trunc("ddate", "month"))).alias("months"),
        )
        .filter("balance > 0")
    )
    rate = (col("coupon").cast(_RATE_TYPE) + step_up).cast(_RATE_TYPE)
    leases = (
        get_leases(books)
        .filter(has_usable_coupon())
        .select("lease_id", rate.alias("rate"))
    )
    periods = (
        spread(remaining.join(leases, "lease_id"))
        .withColumn("level", _level_payment())
        .withColumn("openings", _opening_balances())
        .select(
            "lease_id",
            "rate",
            "openings",
            posexplode("months").alias("n", "month_start"),
        )
        .withColumn("opening", get("openings", "n"))
        .withColumn("closing", expr("coalesce(get(openings, n + 1), 0)"))
    )
    return periods.select(
        "lease_id",
        (col("n") + 1).alias("period_no"),
        "month_start",
        col("opening").cast(TOTAL_TYPE),
        _interest(col("opening")).cast(TOTAL_TYPE).alias("interest"),
        (col("opening") - col("closing")).cast(TOTAL_TYPE).alias("principal"),
        col("closing").cast(TOTAL_TYPE),
    )


def _level_payment() -> Column:
    rate = col("rate").cast("double") / 12
    periods = size("months")
    annuity = col("balance") * rate / (1 - F.pow(1 + rate, -periods))
    return (
        when(rate == 0, col("balance") / periods).otherwise(annuity).cast(_BALANCE_TYPE)
    )


def _interest(opening_balance: Column) -> Column:
    return (opening_balance * col("rate") / 12).cast(_BALANCE_TYPE)


def _opening_balances() -> Column:
    def append_next_balance(balances: Column, _: Column) -> Column:
        opening = element_at(balances, -1)
        closing = greatest(opening + _interest(opening) - col("level"), lit(0))
        return array_append(balances, closing.cast(_BALANCE_TYPE))

    later_months = F.slice("months", 2, size("months"))
    return aggregate(later_months, array("balance"), append_next_balance)


def schedule_reamortization(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reamortize each remaining schedule at a coupon two percentage points higher."""
    return reamortize(read_books(spark, data_dir), as_of)
