"""Cross-default exposure: performing leases whose lessee has defaulted on another lease."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, upper

from pledgebook.functions.money import TOTAL_TYPE, to_dollars, total
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import get_leases
from pledgebook.portfolio.pool import build_outstanding_pool, lessee
from pledgebook.scratch import materialize
from pledgebook.servicing.arrears import AGING_BUCKETS, age_arrears
from pledgebook.servicing.settlement import SERIOUSLY_LATE_DAYS
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms


def find_cross_defaults(books: Books, terms: ValuationTerms) -> DataFrame:
    """Return the pool's performing leases whose lessee has defaulted on another lease.

    Defaults on any lease in the master count, pledged or not. `defaulted_arrears` is the overdue
    amount on those leases in dollars, and `defaulted_exposure` is their exposure in the pool.
    `visible_to_funder` is false if none of them is in the funder's own pool, so its reports show
    no default. Defaults are aggregated per lessee to avoid a lease-to-lease self-join.
    """
    overdue = age_arrears(books, terms.as_of).withColumn(
        "open", expr(" + ".join(AGING_BUCKETS))
    )
    arrears = to_dollars("open", terms.run_rate).cast(TOTAL_TYPE).alias("arrears")
    normalized_leases = get_leases(books).withColumn("lease_name", upper("leasename"))
    leases = materialize(
        normalized_leases.select("lease_id", "funder", lessee().alias("lessee"))
        .filter("lessee IS NOT NULL")
        .join(
            build_outstanding_pool(books, terms).select("lease_id", "exposure"),
            "lease_id",
            "left",
        )
        .join(overdue.select("lease_id", "days_past_due", arrears), "lease_id", "left")
        .fillna({"days_past_due": 0}),
        "named-leases",
    )
    has_defaulted = col("days_past_due") > SERIOUSLY_LATE_DAYS
    defaults_by_lessee = (
        leases.filter(has_defaulted)
        .groupBy("lessee")
        .agg(
            count("*").alias("defaulted_leases"),
            total("exposure").alias("defaulted_exposure"),
            total("arrears").alias("defaulted_arrears"),
        )
    )
    pool = leases.filter("exposure IS NOT NULL").drop("arrears")
    visible_defaults = pool.filter(has_defaulted).selectExpr(
        "lessee", "funder", "true AS visible_to_funder"
    )
    cross_defaults = skewed_lookup_join(
        pool.filter(~has_defaulted), defaults_by_lessee, ["lessee"]
    )
    return skewed_lookup_join(
        cross_defaults, visible_defaults.distinct(), ["lessee", "funder"], "left"
    ).fillna(False)


def cross_default_exposure(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """List the pledged leases whose lessee is over 90 days past due on another lease."""
    return find_cross_defaults(read_books(spark, data_dir), terms)
