"""Monthly cash reports: USD collections per funder, and VAT collected versus VAT due."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc, year

from pledgebook.functions.money import is_peso, zero_if_null, total, vat_falling_due
from pledgebook.operators import matching
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.quotes import forward_fill_quotes, with_quote
from pledgebook.sources.books import Books, read_books, read_table
from pledgebook.sources.catalogue import FX_RATES
from pledgebook.terms import DEFAULT_AS_OF


def compute_usd_collections(
    books: Books, fx_rates: DataFrame, as_of: date
) -> DataFrame:
    """Sum collections net of VAT by funder and month, converting pesos at the payment date's rate.

    Peso payments before the first FX quote are counted as `unconverted` and excluded from the sum.
    """
    daily_totals = (
        matching.applied_payments(books, as_of)
        .groupBy("funder", is_peso().alias("in_pesos"), "payment_date")
        .agg(
            count("*").alias("payments"),
            F.sum("net_amount").cast("double").alias("net"),
        )
    )
    ytd_window = Window.partitionBy("funder", year("month_start")).orderBy(
        "month_start"
    )
    return (
        with_quote(daily_totals, "payment_date", forward_fill_quotes(fx_rates, as_of))
        .withColumn("dollars", expr("if(in_pesos, net / market_rate, net)"))
        .groupBy("funder", trunc("payment_date", "month").alias("month_start"))
        .agg(
            F.sum("payments").alias("payments"),
            expr("sum(if(dollars IS NULL, payments, 0))").alias("unconverted"),
            zero_if_null(F.sum("dollars")).alias("collected_usd"),
        )
        .withColumn("year_to_date_usd", F.sum("collected_usd").over(ytd_window))
    )


def compute_vat_position(books: Books, as_of: date) -> DataFrame:
    """Compute financed VAT due, VAT collected and the cumulative surplus by currency and month."""
    cashflows = matching.get_live_cashflows(books).filter(col("ddate") <= as_of)
    cashflows_with_vat = matching.with_max_vat(cashflows, books)
    due = skewed_lookup_join(
        cashflows_with_vat, matching.get_leases(books), ["lease_id"]
    ).select("currency", col("ddate").alias("day"), vat_falling_due().alias("vat_due"))
    collected = matching.applied_payments(books, as_of).selectExpr(
        "currency", "payment_date AS day", "amount_vat"
    )
    cumulative_window = Window.partitionBy("currency").orderBy("month_start")
    return (
        due.unionByName(collected, allowMissingColumns=True)
        .groupBy("currency", trunc("day", "month").alias("month_start"))
        .agg(
            total("vat_due").alias("vat_due"),
            total("amount_vat").alias("vat_collected"),
        )
        .withColumn(
            "surplus_to_date",
            expr("sum(vat_collected - vat_due)").over(cumulative_window),
        )
    )


def monthly_collections_usd(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each funder's monthly collections in dollars."""
    fx_rates = read_table(spark, data_dir, FX_RATES)
    return compute_usd_collections(read_books(spark, data_dir), fx_rates, as_of)


def vat_monthly_position(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare financed VAT due with VAT collected, by month and currency."""
    return compute_vat_position(read_books(spark, data_dir), as_of)
