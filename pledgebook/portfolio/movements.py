"""FX sensitivity and month-over-month movements of each funder's collateral."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lit, struct, when

from pledgebook.functions.money import (
    TOTAL_TYPE,
    exact_cents,
    to_dollars,
    zero_if_null,
    total,
)
from pledgebook.plans.backfill import build_requested_reports
from pledgebook.portfolio.pool import get_pledged_leases
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.periods import compute_first_and_final_dues, assign_period
from pledgebook.valuation.report import filter_eligible_books, compute_lease_balances

SHOCKS_PCT = (-20, -10, -5, 0, 5, 10, 20)

# As-of date and FX rate of the run preceding the `DEFAULT_TERMS` run.
PREVIOUS_AS_OF = date(2023, 10, 31)
PREVIOUS_RATE = 18.0421


def apply_fx_shocks(
    books: Books, terms: ValuationTerms, shocks: Sequence[int] = SHOCKS_PCT
) -> DataFrame:
    """Revalue each funder's pool under percentage shocks to the FX rate, plus a 0% baseline.

    Balances are computed once. Each lease is converted and rounded as in a valuation run.
    """

    def to_usd(balance_col: str, rate_col: str) -> Column:
        return to_dollars(balance_col, rate_col).cast(TOTAL_TYPE)

    exposure = to_usd("curr_dmd_prin", "run_rate")
    baseline = F.expr("max(if(shock_pct = 0, exposure, NULL))").over(
        Window.partitionBy("funder")
    )
    return (
        get_pledged_leases(books, compute_lease_balances(books, terms), terms)
        .withColumn("shock_pct", explode(lit(sorted({0, *shocks}))))
        .withColumn("run_rate", terms.run_rate * (1 + col("shock_pct") / 100))
        .groupBy("funder", "shock_pct", "run_rate")
        .agg(
            total(to_usd("dmd_prin", "run_rate")).alias("base"),
            total(exposure).alias("exposure"),
            total(exposure - to_usd("curr_dmd_prin", "fx")).alias("gain_since_closing"),
        )
        .withColumn("exposure_change", col("exposure") - baseline)
        .select(
            "funder",
            "shock_pct",
            "run_rate",
            *_cast_to_double(
                "base", "exposure", "exposure_change", "gain_since_closing"
            ),
        )
    )


def roll_forward(
    books: Books, terms: ValuationTerms, previous_as_of: date, previous_rate: float
) -> DataFrame:
    """Roll each funder's exposure forward: opening + added - paid_down + fx_effect = closing.

    New leases and payments are converted at the previous rate. The remainder is the FX effect.
    """
    if previous_as_of > terms.as_of:
        raise ValueError(
            f"the previous run of {previous_as_of} lies after {terms.as_of}"
        )

    def to_usd(due_col: str, rate: float) -> Column:
        return zero_if_null(to_dollars(due_col, rate).cast(TOTAL_TYPE))

    period = assign_period([previous_as_of, terms.as_of])
    dues = compute_first_and_final_dues(filter_eligible_books(books, terms), period)
    leases = get_pledged_leases(books, dues, terms).select(
        "funder",
        (col("closingdate") > previous_as_of).alias("is_new"),
        to_usd("first_due", previous_rate).alias("at_opening"),
        to_usd("final_due", previous_rate).alias("at_old_rate"),
        to_usd("final_due", terms.run_rate).alias("at_closing"),
    )
    amount_exprs = {
        "opening": "if(is_new, 0, at_opening)",
        "added": "if(is_new, at_old_rate, 0)",
        "paid_down": "if(is_new, 0, at_opening - at_old_rate)",
        "fx_effect": "at_closing - at_old_rate",
        "closing": "at_closing",
    }
    opening, *movements = (
        F.sum(F.expr(expr)).cast("double").alias(name)
        for name, expr in amount_exprs.items()
    )
    new_leases = count_if("is_new").alias("new_leases")
    return leases.groupBy("funder").agg(opening, new_leases, *movements)


def compare_consecutive_reports(reports: DataFrame) -> DataFrame:
    """Compare each funder's pool in every archived month with its previous report.

    A lease stayed in the pool if the last month the funder held it matches the funder's previous
    report month. Checking this on aggregated counts avoids a self-join of the reports.
    A single shuffle by funder and lease serves both the per-report deduplication and the lag.
    """
    lease_window = Window.partitionBy("funder", "lease_id").orderBy("report_month")
    funder_window = Window.partitionBy("funder").orderBy("report_month")
    monthly_totals = (
        reports.repartition("funder", "lease_id")
        .groupBy("funder", "lease_id", "report_month")
        .agg(F.max("base_curr_as_of_fx_date").alias("exposure"))
        .withColumn("last_held", lag("report_month").over(lease_window))
        .groupBy("funder", "report_month", "last_held")
        .agg(
            count("*").alias("leases"), total(exact_cents("exposure")).alias("exposure")
        )
        .groupBy("funder", "report_month")
        .agg(
            F.sum("leases").alias("leases"),
            F.sum("exposure").alias("exposure"),
            F.max(struct("last_held", "leases")).alias("most_recent"),
        )
    )
    previous = lag(struct("report_month", "leases", "exposure")).over(funder_window)
    retained = F.expr(
        "most_recent.leases * int(most_recent.last_held <=> previous.report_month)"
    )
    return (
        monthly_totals.withColumn("previous", previous)
        .withColumn("stayed", when(col("previous").isNotNull(), retained))
        .selectExpr(
            "report_month",
            "funder",
            "leases",
            "double(exposure) AS exposure",
            "previous.report_month AS previous_month",
            "leases - stayed AS entered",
            "previous.leases - stayed AS dropped",
            "double(exposure - previous.exposure) AS exposure_change",
        )
    )


def _cast_to_double(*col_names: str) -> list[Column]:
    return [col(name).cast("double") for name in col_names]


def fx_sensitivity(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Revalue each funder's collateral under FX shocks and against the rates at lease closing."""
    return apply_fx_shocks(read_books(spark, data_dir), terms)


def collateral_rollforward(
    spark: SparkSession,
    data_dir: str,
    terms: ValuationTerms = DEFAULT_TERMS,
    previous_as_of: date = PREVIOUS_AS_OF,
    previous_rate: float = PREVIOUS_RATE,
) -> DataFrame:
    """Attribute each funder's collateral change between runs to new leases, payments and FX."""
    return roll_forward(
        read_books(spark, data_dir), terms, previous_as_of, previous_rate
    )


def report_archive_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: date = DEFAULT_TERMS.clock,
) -> DataFrame:
    """Backfill the report archive, then compare each funder's consecutive reports."""
    return compare_consecutive_reports(
        build_requested_reports(spark, data_dir, output_dir, clock)
    )
