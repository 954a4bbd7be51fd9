"""Reconstruct each funder's collateral at past month ends from the current books."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lit,
)

from pledgebook.functions.dates import month_ends_through
from pledgebook.functions.money import TOTAL_TYPE, to_dollars, total
from pledgebook.operators.quotes import forward_fill_quotes, with_quote
from pledgebook.portfolio.pool import get_pledged_leases
from pledgebook.sources.books import Books, read_books, read_table
from pledgebook.sources.catalogue import FX_RATES
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.periods import dues_over_time, assign_period
from pledgebook.valuation.report import filter_eligible_books

HISTORY_MONTHS = 24


def build_collateral_history(
    books: Books,
    fx_rates: DataFrame,
    terms: ValuationTerms,
    num_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute `exposure` per funder and `valued_on` date, using that date's market FX rate.

    Unlike the archive, this includes payments booked after their month closed and uses each
    lease's current funder and status. `unvalued` counts the leases excluded from the total
    because of a missing balance or FX quote.
    """
    month_ends = month_ends_through(terms.as_of, num_months)
    dues = dues_over_time(
        filter_eligible_books(books, terms), assign_period(month_ends)
    )
    num_periods = coalesce("next_period", lit(len(month_ends))) - col("period")
    monthly_leases = (
        get_pledged_leases(books, dues, terms)
        .withColumn(
            "valued_on",
            explode(F.slice(lit(month_ends), col("period") + 1, num_periods)),
        )
        .filter("closingdate <= valued_on")
    )
    previous_exposure = lag("exposure").over(
        Window.partitionBy("funder").orderBy("valued_on")
    )
    return (
        with_quote(
            monthly_leases, "valued_on", forward_fill_quotes(fx_rates, terms.as_of)
        )
        .withColumn(
            "exposure", to_dollars("curr_dmd_prin", "market_rate").cast(TOTAL_TYPE)
        )
        .groupBy("funder", "valued_on", "market_rate")
        .agg(
            count("*").alias("leases"),
            count_if(isnull("exposure")).alias("unvalued"),
            total("exposure").alias("exposure"),
        )
        .withColumn("exposure_change", col("exposure") - previous_exposure)
    )


def collateral_history(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Value each funder's pool at the last 24 month ends, using each date's market FX rate."""
    fx_rates = read_table(spark, data_dir, FX_RATES)
    return build_collateral_history(read_books(spark, data_dir), fx_rates, terms)
