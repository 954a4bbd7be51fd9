"""Expected credit loss per pledged lease: probability of default * loss severity * exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, greatest, least, lit, when

from pledgebook.portfolio.pool import build_outstanding_pool, with_days_past_due
from pledgebook.servicing.delinquency import (
    HORIZON_MONTHS,
    assign_bucket,
    compute_roll_rates,
    compute_monthly_buckets,
    project_roll_rates,
)
from pledgebook.servicing.settlement import LATE_DAYS, SERIOUSLY_LATE_DAYS
from pledgebook.sources.books import read_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms

PERFORMING_HORIZON_MONTHS = 12

# Months for a missed final instalment to become a default.
MONTHS_TO_DEFAULT = 3

# Resale proceeds as a share of a repossessed asset's value, and the floor on loss severity.
RESALE_SHARE = 0.5
MIN_LOSS_SEVERITY = 0.1


def compute_expected_losses(pool: DataFrame, projection: DataFrame) -> DataFrame:
    """Compute each lease's `stage` and undiscounted `expected_loss` in dollars.

    Stage 1 (performing) uses a 12-month horizon and stage 2 (delinquent) the full projection
    horizon. Both are capped at the lease's life plus `MONTHS_TO_DEFAULT`. Stage 3 (seriously
    delinquent) is in default. `severity` is the share of exposure not recovered by selling the
    asset, or 1 if the lease has no positive loan-to-value.

    Args:
        pool: The leases with their `exposure`, `days_past_due`, `life` and `ltv`.
        projection: The result of `project_roll_rates`, which has one row per bucket and month.
    """
    dpd = col("days_past_due")
    stage = when(dpd <= LATE_DAYS, 1).when(dpd <= SERIOUSLY_LATE_DAYS, 2).otherwise(3)
    horizon = when(stage == 1, PERFORMING_HORIZON_MONTHS).when(
        stage == 2, HORIZON_MONTHS
    )
    raw_severity = when(col("ltv") > 0, 1 - RESALE_SHARE / col("ltv")).otherwise(1.0)
    staged = pool.withColumns(
        {
            "stage": stage,
            "start_bucket": assign_bucket(dpd),
            "horizon_months": least(
                horizon.otherwise(0), col("life") + MONTHS_TO_DEFAULT
            ),
            "severity": greatest(raw_severity, lit(MIN_LOSS_SEVERITY)),
        }
    )
    return (
        staged.join(broadcast(projection), ["start_bucket", "horizon_months"], "left")
        .withColumn("default_chance", expr("if(stage = 3, 1, p_over_90)"))
        .selectExpr(
            "lease_id",
            "funder",
            "days_past_due",
            "stage",
            "int(horizon_months) AS horizon_months",
            "exposure",
            "default_chance",
            "severity",
            "exposure * default_chance * severity AS expected_loss",
        )
    )


def expected_credit_loss(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Estimate the loss on each pledged lease from its arrears and historical roll rates."""
    books = read_books(spark, data_dir)
    projection = project_roll_rates(
        compute_roll_rates(compute_monthly_buckets(books, terms.as_of))
    )
    # Use the unfiltered books so that arrears and roll rates reuse the same settlement shuffles.
    pool = with_days_past_due(build_outstanding_pool(books, terms), books, terms.as_of)
    return compute_expected_losses(pool, projection)
