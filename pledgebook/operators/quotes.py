"""Look up market exchange rates by date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    year,
)


def get_recent_quotes(fx_rates_df: DataFrame, max_age_days: int) -> DataFrame:
    """For each `day`, return the latest `quote` that is at most `max_age_days` old."""
    covered_days = sequence("rate_date", date_add("rate_date", max_age_days))
    daily_rates_df = _filter_valid_rates(fx_rates_df).withColumn(
        "day", explode(covered_days)
    )
    return daily_rates_df.groupBy("day").agg(_latest_quote())


def forward_fill_quotes(fx_rates_df: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill the latest `quote` for each `day` from the first quote through `end_date`.

    Each year is seeded with the latest preceding quote, so the years are filled independently.
    """
    years = sequence(year("rate_date"), lit(end_date.year))
    first_day = greatest("rate_date", expr("make_date(year, 1, 1)"))
    next_first_day = lead("first_day").over(
        Window.partitionBy("year").orderBy("first_day")
    )
    last_day = least(next_first_day - 1, expr("make_date(year, 12, 31)"), lit(end_date))
    return (
        _filter_valid_rates(fx_rates_df)
        .filter(col("rate_date") <= end_date)
        .withColumn("year", explode(years))
        .groupBy("year", first_day.alias("first_day"))
        .agg(_latest_quote())
        .withColumn("last_day", last_day)
        .select(explode(sequence("first_day", "last_day")).alias("day"), "quote")
    )


def with_quote(df: DataFrame, date_col: str, quotes_df: DataFrame) -> DataFrame:
    """Add the `quote_date` and `market_rate` in effect on `date_col`, or null if there is no quote.

    `quotes_df` has one narrow row per calendar day, regardless of data volume. It is broadcast, so
    the lookup avoids both a shuffle and a range join.
    """
    lookup_df = broadcast(
        quotes_df.select(col("day").alias(date_col), "quote.*").drop("published_at")
    )
    return df.join(lookup_df, date_col, "left")


def _filter_valid_rates(fx_rates_df: DataFrame) -> DataFrame:
    return fx_rates_df.filter(col("mxn_per_usd") > 0)


def _latest_quote() -> Column:
    """Aggregate to the latest quote by date, breaking ties by last published, then highest rate."""
    quote = struct(
        col("rate_date").alias("quote_date"),
        "published_at",
        col("mxn_per_usd").alias("market_rate"),
    )
    return F.max(quote).alias("quote")
