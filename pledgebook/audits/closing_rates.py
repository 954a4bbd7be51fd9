"""Validate the exchange rate recorded at each lease closing against market quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from pledgebook.functions.money import is_peso
from pledgebook.functions.rules import is_false_or_null, first_matching_label
from pledgebook.operators.matching import get_leases
from pledgebook.operators.quotes import get_recent_quotes, with_quote
from pledgebook.sources.books import Books, read_books, read_table
from pledgebook.sources.catalogue import FX_RATES

MAX_QUOTE_AGE_DAYS = 7
ON_MARKET_RATIOS = (0.98, 1.02)


def check_closing_rates(books: Books, fx_rates: DataFrame) -> DataFrame:
    """Check the ratio of each peso lease's rate to the latest quote in the week up to closing."""
    leases = get_leases(books).filter(is_peso())
    verdict = first_matching_label(
        {
            "no_fx": is_false_or_null(col("fx") > 0),
            "no_quote": isnull("market_rate"),
            "off_market": ~col("ratio").between(*ON_MARKET_RATIOS),
        },
        otherwise="ok",
    )
    return (
        with_quote(
            leases, "closingdate", get_recent_quotes(fx_rates, MAX_QUOTE_AGE_DAYS)
        )
        .select("lease_id", "closingdate", "fx", "quote_date", "market_rate")
        .withColumn("ratio", col("fx") / col("market_rate"))
        .withColumn("verdict", verdict)
    )


def closing_fx_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the closing rate of each peso lease against the market quote of its closing date."""
    return check_closing_rates(
        read_books(spark, data_dir), read_table(spark, data_dir, FX_RATES)
    )
