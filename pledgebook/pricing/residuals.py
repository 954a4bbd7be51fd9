"""Realisation rates for residual values pledged as collateral."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import get_leases
from pledgebook.operators.narrowing import filter_books_by_cashflows
from pledgebook.servicing.settlement import settle_instalments
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF


def compute_residual_realisation(books: Books, as_of: date) -> DataFrame:
    """Sum end-of-term amounts due and `realised` by `as_of`, per product, currency and year.

    A settled residual realises exactly the amount owed; an open one, the amount paid to date.
    """
    due_residuals = books.cashflows.filter("is_residualvalue = 1").filter(
        col("ddate") <= as_of
    )
    residuals = settle_instalments(
        filter_books_by_cashflows(books, due_residuals), as_of
    )
    return (
        skewed_lookup_join(residuals, get_leases(books), ["lease_id"])
        .groupBy("product", "currency", year("ddate").alias("due_year"))
        .agg(
            count("*").alias("residuals"),
            count("settled_on").alias("settled"),
            F.sum("owed").alias("owed"),
            expr("sum(greatest(owed - open_amount, 0))").alias("realised"),
        )
        .withColumn("realised_share", expr("double(realised) / owed"))
    )


def residual_value_realisation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the residual values and buyouts that fell due with the amounts collected."""
    return compute_residual_realisation(read_books(spark, data_dir), as_of)
