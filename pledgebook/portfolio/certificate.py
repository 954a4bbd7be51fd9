"""The borrowing base certificate: how much each funder lends against the leases pledged to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from pledgebook.functions.money import TOTAL_TYPE, zero_if_null, total
from pledgebook.functions.rules import is_false_or_null, first_matching_label
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.portfolio.facilities import Facility, with_lending_terms
from pledgebook.portfolio.pool import build_aged_pool, lessee
from pledgebook.scratch import materialize
from pledgebook.sources.books import read_books, read_table
from pledgebook.sources.catalogue import FACILITIES
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms

ELIGIBILITY_CATEGORIES = ("past_due", "high_ltv", "long_life", "eligible")


def classify_eligibility() -> Column:
    """Label a lease in an aged pool with its first failed `LENDING_TERMS` check, or `eligible`."""

    def violates_limit(value_col: str, limit_col: str) -> Column:
        return col(limit_col).isNotNull() & is_false_or_null(
            col(value_col) <= col(limit_col)
        )

    ineligibility_rules = {
        "past_due": violates_limit("days_past_due", "max_days_past_due"),
        "high_ltv": violates_limit("ltv", "max_ltv"),
        "long_life": violates_limit("life", "max_life"),
    }
    return first_matching_label(ineligibility_rules, otherwise="eligible")


def obligor() -> Column:
    """Return the grouping key for the lessee limit. Each unnamed lease is a separate obligor."""
    unnamed_lease_id = when(lessee().isNull(), col("lease_id"))
    return struct(lessee().alias("lessee"), unnamed_lease_id.alias("unnamed_lease"))


def compute_share(amount: Column, share: Column) -> Column:
    """Multiply `amount` by `share`, rounding once to the nearest cent."""
    return (amount.cast("decimal(26,2)") * share).cast(TOTAL_TYPE)


def compute_borrowing_base(pool: DataFrame) -> DataFrame:
    """Compute each funder's `borrowing_base` breakdown from an aged pool with `LENDING_TERMS`.

    The `ELIGIBILITY_CATEGORIES` sum to `gross`. `lessee_excess` is the `eligible` exposure above
    the per-lessee limit, and `net_pool` is the remainder. A null limit is not enforced, and a null
    advance rate gives a zero borrowing base. Amounts are in dollars, rounded to the cent.
    """
    category_totals = (
        total(when(classify_eligibility() == name, col("exposure"))).alias(name)
        for name in ELIGIBILITY_CATEGORIES
    )
    lessee_totals = materialize(
        pool.groupBy(
            "funder", "lessee_limit", "advance_rate", obligor().alias("obligor")
        ).agg(
            count("*").alias("leases"),
            total("exposure").alias("gross"),
            *category_totals,
        ),
        "lessees",
    )
    cap = compute_share(F.sum("eligible"), F.max("lessee_limit"))
    excess = expr("sum(greatest(eligible - cap, 0))")
    net_pool = F.sum("eligible") - excess
    return (
        skewed_lookup_join(
            lessee_totals,
            lessee_totals.groupBy("funder").agg(cap.alias("cap")),
            ["funder"],
        )
        .groupBy("funder")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("leases", "gross", *ELIGIBILITY_CATEGORIES)
            ),
            excess.alias("lessee_excess"),
            net_pool.alias("net_pool"),
            zero_if_null(compute_share(net_pool, F.max("advance_rate"))).alias(
                "borrowing_base"
            ),
        )
    )


def borrowing_base_certificate(
    spark: SparkSession,
    data_dir: str,
    terms: ValuationTerms = DEFAULT_TERMS,
    facility: Facility | None = None,
) -> DataFrame:
    """Compute each funder's borrowing base after eligibility, lessee limits and the advance rate.

    Uses each funder's terms on the as-of date, unless `facility` overrides them for all funders.
    """
    pool = build_aged_pool(read_books(spark, data_dir), terms)
    if facility:
        return compute_borrowing_base(facility.imposed_on(pool))
    return compute_borrowing_base(
        with_lending_terms(pool, read_table(spark, data_dir, FACILITIES), terms.as_of)
    )
