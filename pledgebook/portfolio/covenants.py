"""Monthly performance covenant tests for each funder's pool."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    row_number,
    size,
    struct,
    when,
)

from pledgebook.functions.dates import month_end
from pledgebook.functions.money import zero_if_null
from pledgebook.functions.rules import all_matching_labels
from pledgebook.operators.matching import get_leases
from pledgebook.portfolio.facilities import COVENANT_TRIGGERS, get_term_versions
from pledgebook.servicing.delinquency import (
    WORST_BUCKET,
    compute_bucket_transitions,
    compute_monthly_buckets,
)
from pledgebook.sources.books import Books, read_books, read_table
from pledgebook.sources.catalogue import FACILITIES
from pledgebook.terms import DEFAULT_AS_OF

# Both ratios use a rolling window of the current month and the previous two.
TESTED_MONTHS = 3


def check_covenants(books: Books, facilities: DataFrame, as_of: date) -> DataFrame:
    """Compute both covenant ratios, `breaches` and breach duration per funder and month end.

    A lease is `performing` if it began the month at most 90 days past due. It is `delinquent`
    if it ended the month 31 to 90 days past due, and `defaulted` beyond that. `default_rate` is
    annualized. `months_in_breach` counts consecutive failed tests since the last pass.
    A breach is a ratio above the funder's trigger in effect at that month end, if any.
    """
    monthly_counts = (
        compute_bucket_transitions(
            compute_monthly_buckets(books, as_of, until_settled=True)
        )
        .filter(col("from_bucket") < WORST_BUCKET)
        .join(get_leases(books), "lease_id")
        .groupBy("funder", "month")
        .agg(
            count("*").alias("performing"),
            count_if(col("to_bucket").between(2, WORST_BUCKET - 1)).alias("delinquent"),
            count_if(col("to_bucket") == WORST_BUCKET).alias("defaulted"),
        )
    )
    funder_window = Window.partitionBy("funder").orderBy("month")
    performing, delinquent, defaulted = (
        F.sum(name).over(
            funder_window.rangeBetween(1 - TESTED_MONTHS, Window.currentRow)
        )
        for name in ("performing", "delinquent", "defaulted")
    )
    ratios = {
        "delinquency_ratio": delinquent / performing,
        "default_rate": 12 * defaulted / performing,
    }
    versions_by_funder = get_term_versions(facilities).groupBy("funder")
    term_history = versions_by_funder.agg(
        collect_list(struct("effective_from", "terms")).alias("versions")
    )
    versions_to_date = F.filter(
        "versions", lambda version: version["effective_from"] <= month_end("month")
    )
    terms = array_max(versions_to_date)["terms"]
    breaches = all_matching_labels(
        {name: col(name) > terms[limit] for name, limit in COVENANT_TRIGGERS.items()}
    )
    last_passed_test = F.max(when(size("breaches") == 0, col("test_no"))).over(
        funder_window
    )
    return (
        monthly_counts.join(term_history, "funder", "left")
        .withColumns({**ratios, "test_no": row_number().over(funder_window)})
        .withColumn("breaches", breaches)
        .select(
            "funder",
            month_end("month").alias("month_end"),
            "performing",
            "delinquent",
            "defaulted",
            *ratios,
            "breaches",
            (col("test_no") - zero_if_null(last_passed_test)).alias("months_in_breach"),
        )
    )


def covenant_compliance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Test each funder's pool, month by month, against its delinquency and default triggers."""
    facilities = read_table(spark, data_dir, FACILITIES)
    return check_covenants(read_books(spark, data_dir), facilities, as_of)
