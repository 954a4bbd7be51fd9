"""Compute the scheduled principal of each lease over its full term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from pledgebook.functions.money import principal_owed
from pledgebook.operators.joins import shuffle_join
from pledgebook.operators.matching import get_live_cashflows, get_vat_rows
from pledgebook.sources.books import Books, read_books


def compute_scheduled_principal(books: Books) -> DataFrame:
    """Sum principal, residual value and buyout per lease id, with VAT (`dmd_prin`) and without.

    A cash flow is counted once per VAT row that references it, regardless of that row's lease.
    A sum with no non-null inputs is null, as is any total that includes it, so `dmd_prin` is null
    for a lease without VAT.
    """
    vat = (
        get_vat_rows(books)
        .groupBy("cashflow_id")
        .agg(count("*").alias("vat_rows"), F.sum("vatkept").alias("vat"))
    )
    has_all_components = expr(
        "least(count(ppmt), count(residualval), count(buyout)) > 0"
    )
    without_vat = when(
        has_all_components, F.sum(principal_owed() * expr("nvl(vat_rows, 1)"))
    )
    return (
        shuffle_join(get_live_cashflows(books), vat, ["cashflow_id"], "left")
        .groupBy(col("lease_id").alias("idlease"))
        .agg(without_vat.alias("prin_no_vat"), F.sum("vat").alias("prin_vat"))
        .selectExpr(
            "idlease", "prin_no_vat + prin_vat AS dmd_prin", "prin_no_vat", "prin_vat"
        )
    )


def lease_scheduled_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the scheduled principal, residual value and buyout per lease, with and without VAT."""
    return compute_scheduled_principal(read_books(spark, data_dir))
