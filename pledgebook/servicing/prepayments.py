"""Prepayment speeds of each funder's leases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    expr,
    lead,
    lit,
    trunc,
    when,
)

from pledgebook.functions.dates import month_number
from pledgebook.functions.money import net_amount_owed, principal_owed, total
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import CASHFLOW_KEY, get_leases, get_live_cashflows
from pledgebook.servicing.settlement import with_settlement
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

# An instalment that is settled more than this many days before it is due counts as prepaid.
PREPAID_DAYS = 30

FLOW_COLUMNS = ("added", "scheduled", "prepaid")
_BALANCE_EXPR = "sum(added - scheduled - prepaid)"


def compute_principal_flows(books: Books, as_of: date) -> DataFrame:
    """Sum principal into the `FLOW_COLUMNS` per funder, currency and month through `as_of`.

    An instalment's principal is added on the lease's closing date. It runs off on the prepayment
    date, or otherwise on the due date whether paid or not, but never before the closing date.
    """
    instalments = (
        get_live_cashflows(books)
        .select(
            *CASHFLOW_KEY,
            "ddate",
            net_amount_owed().alias("owed"),
            principal_owed().alias("principal"),
        )
        .filter("ddate IS NOT NULL AND owed > 0 AND principal > 0")
    )
    leases = get_leases(books).filter(col("closingdate") <= as_of)
    unpivot_flows_sql = """
        stack(2, 'added', closingdate,
                 if(is_prepaid, 'prepaid', 'scheduled'),
                 greatest(closingdate, if(is_prepaid, settled_on, ddate))) AS (flow, day)"""
    return (
        skewed_lookup_join(
            with_settlement(instalments, books, as_of), leases, ["lease_id"]
        )
        .withColumn("is_prepaid", datediff("ddate", "settled_on") > PREPAID_DAYS)
        .selectExpr("funder", "currency", "principal", unpivot_flows_sql)
        .filter(col("day") <= as_of)
        .groupBy("funder", "currency", trunc("day", "month").alias("month_start"))
        .agg(
            *(
                total(when(col("flow") == f, col("principal"))).alias(f)
                for f in FLOW_COLUMNS
            )
        )
    )


def fill_missing_months(flows: DataFrame, as_of: date) -> DataFrame:
    """Zero-fill months missing from `compute_principal_flows` while the balance is positive."""
    running_window = Window.partitionBy("funder", "currency").orderBy("month_start")
    month = month_number("month_start")
    next_month = coalesce(
        lead(month).over(running_window), month_number(lit(as_of)) + 1
    )
    gap_months = when(
        expr(_BALANCE_EXPR).over(running_window) > 0, next_month - month - 1
    ).otherwise(0)
    return (
        flows.withColumn("n_quiet", gap_months)
        .withColumn("later", expr("explode(sequence(0, n_quiet))"))
        .withColumns({flow: expr(f"if(later = 0, {flow}, 0)") for flow in FLOW_COLUMNS})
        .withColumn("month_start", add_months("month_start", "later"))
        .drop("n_quiet", "later")
    )


def compute_prepayment_rates(flows: DataFrame) -> DataFrame:
    """Add the `closing` balance and prepayment rates to the output of `compute_principal_flows`.

    `monthly_rate` is prepaid principal as a fraction of the closing balance before prepayments.
    `annual_rate` compounds it over 12 months, giving the conditional prepayment rate (CPR).
    """
    running_window = Window.partitionBy("funder", "currency").orderBy("month_start")
    return (
        flows.withColumn("closing", expr(_BALANCE_EXPR).over(running_window))
        .withColumn(
            "monthly_rate", expr("try_divide(double(prepaid), closing + prepaid)")
        )
        .withColumn("annual_rate", 1 - F.pow(1 - col("monthly_rate"), 12))
    )


def prepayment_speeds(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly principal flows and prepayment rates per funder and currency."""
    flows = compute_principal_flows(read_books(spark, data_dir), as_of)
    return compute_prepayment_rates(fill_missing_months(flows, as_of))
