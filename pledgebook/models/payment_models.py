"""Predict payment outcomes of upcoming instalments from each lease's recent payment history.

The models train on historical snapshots: point-in-time features of a lease, labelled with the
outcomes of the next period's instalments. Lease and invoice statuses are excluded because they are
updated after the fact and would cause target leakage.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, explode, floor, lit, when

from pledgebook.functions.money import total
from pledgebook.models.fitting import (
    FeatureSpec,
    ModelResult,
    classification_quality,
    classify,
)
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import get_leases
from pledgebook.scratch import materialize
from pledgebook.servicing.settlement import (
    LATE_DAYS,
    get_due_instalments,
    settle_instalments,
)
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

PERIOD = timedelta(days=91)
LOOKBACK = timedelta(days=365)

# Aggregates of a lease's instalments as of the snapshot date `seen_on`: `age` is days since the due
# date, `is_open` is whether the instalment was still unsettled, and `delay` is days late so far.
_HISTORY_FEATURES = {
    "open_share": "avg(int(is_open))",
    "open_share_quarter": "avg(int(is_open)) FILTER (WHERE age BETWEEN 10 AND 100)",
    "open_share_month": "avg(int(is_open)) FILTER (WHERE age BETWEEN 10 AND 40)",
    "late_share": f"avg(int(delay > {LATE_DAYS})) FILTER (WHERE age > {LATE_DAYS})",
    "slow_share": "avg(int(delay > 5)) FILTER (WHERE age > 5)",
    "log_delay": "avg(ln(1 + least(delay, 90)))",
    "log_delay_quarter": "avg(ln(1 + delay)) FILTER (WHERE age <= 100)",
    "silence": "least(min(age) FILTER (WHERE NOT is_open), max(age), 150)",
    "history_days": "max(age)",
}
_INSTALMENT_FEATURES = {
    "has_history": "int(history_days IS NOT NULL)",
    "coupon": "coupon",
    "in_pesos": "int(upper(trim(currency)) = 'MXN')",
    "log_days_left": "ln(1 + days_left)",
    "log_days_short": "greatest(0, coalesce(log_delay, 1) - ln(1 + days_left))",
    "slow_and_last": "slow_share * exp(-days_left / 30)",
}
PAYMENT_FEATURES = FeatureSpec([*_HISTORY_FEATURES, *_INSTALMENT_FEATURES], ["product"])


def instalment_examples(
    books: Books, snapshot_dates: Sequence[date], as_of: date
) -> DataFrame:
    """Build examples from instalments due within a `PERIOD` after each snapshot date (`seen_on`).

    The `PAYMENT_FEATURES` use only payments dated on or before `seen_on`. The outcome columns,
    `settled_on` and `days_late`, are computed as of `as_of`.
    """
    settlement_df = settle_instalments(books, as_of).drop("paid", "open_amount")
    snapshots_df = (
        materialize(settlement_df, "settlement")
        .withColumn(
            "seen_on", explode(lit(list(map(str, snapshot_dates))).cast("array<date>"))
        )
        .withColumn("age", datediff("seen_on", "ddate"))
        .withColumn("is_open", F.expr("(settled_on <= seen_on) IS NOT TRUE"))
    )
    history_df = (
        snapshots_df.filter(col("age").between(0, LOOKBACK.days - 1))
        .withColumn("delay", F.expr("if(is_open, age, days_late)"))
        .groupBy("lease_id", "seen_on")
        .agg(*(F.expr(expr).alias(name) for name, expr in _HISTORY_FEATURES.items()))
    )
    upcoming_df = snapshots_df.filter(col("age").between(-PERIOD.days, -1))
    terms_df = get_leases(books).select("lease_id", "coupon", "currency", "product")
    examples_df = (
        skewed_lookup_join(
            skewed_lookup_join(upcoming_df, terms_df, ["lease_id"]),
            history_df,
            ["lease_id", "seen_on"],
            "left",
        )
        .withColumn("days_left", col("age") + PERIOD.days)
        .withColumns(
            {name: F.expr(expr) for name, expr in _INSTALMENT_FEATURES.items()}
        )
    )
    return materialize(examples_df, "examples")


def _fit_predict(
    examples_df: DataFrame, scoring_date: date, label_col: str, if_prepaid: float
) -> DataFrame:
    """Train on earlier snapshots and score `scoring_date`. Prepaid instalments get `if_prepaid`."""
    train_df = examples_df.filter((col("seen_on") < scoring_date) & col("is_open"))
    scored_df = classify(
        train_df,
        examples_df.filter(col("seen_on") == scoring_date),
        PAYMENT_FEATURES,
        label_col,
    )
    prepaid_probability = when(~col("is_open"), if_prepaid)
    return scored_df.withColumn(
        "probability", coalesce(prepaid_probability, "probability")
    )


def _training_days(books: Books, last_due_date: date) -> list[date]:
    """Return the training snapshot dates: the day before each past period with instalments due."""
    periods_ago = floor(datediff(lit(last_due_date), "ddate") / PERIOD.days) + 1
    due_df = get_due_instalments(books, last_due_date).filter(
        f"ddate > DATE '{date.min + PERIOD}'"
    )
    return sorted(
        last_due_date - PERIOD * n
        for (n,) in due_df.select(periods_ago).distinct().collect()
    )


def predict_late_instalments(books: Books, scoring_date: date) -> ModelResult:
    """Predict the `probability` that each instalment in the period after `scoring_date` is late.

    `was_late` and the evaluation metrics are only meaningful once the data covers the outcomes.
    """
    label_delay = timedelta(days=LATE_DAYS + 1)
    snapshot_dates = [scoring_date, *_training_days(books, scoring_date - label_delay)]
    examples_df = instalment_examples(
        books, snapshot_dates, scoring_date + PERIOD + label_delay
    ).withColumn("was_late", (col("days_late") > LATE_DAYS).cast("int"))
    scored_df = _fit_predict(
        examples_df, scoring_date, "was_late", if_prepaid=0.0
    ).select("cashflow_id", "lease_id", "ddate", "was_late", "probability")
    return ModelResult(scored_df, classification_quality(scored_df, "was_late"))


def forecast_collections(books: Books, scoring_date: date) -> ModelResult:
    """Forecast, per lease, how much of the amount due next period is settled within that period.

    `actual` and the evaluation metrics are only meaningful once the data covers the whole period.
    """
    settled_in_period = f"int((settled_on <= seen_on + {PERIOD.days}) IS TRUE)"
    examples_df = instalment_examples(
        books,
        [scoring_date, *_training_days(books, scoring_date)],
        scoring_date + PERIOD,
    )
    examples_df = examples_df.withColumn("was_settled", F.expr(settled_in_period))
    forecasts_df = (
        _fit_predict(examples_df, scoring_date, "was_settled", if_prepaid=1.0)
        .groupBy("lease_id")
        .agg(
            total("owed").alias("scheduled"),
            total(F.expr("owed * was_settled")).alias("actual"),
            F.expr("least(sum(owed * probability), double(sum(owed)))").alias(
                "forecast"
            ),
        )
    )
    metrics_df = forecasts_df.selectExpr(
        "count(*) AS rows",
        "avg(pow((forecast - actual) / scheduled, 2)) AS mean_squared_error",
        "var_pop(double(actual) / scheduled) AS variance",
    )
    return ModelResult(forecasts_df, metrics_df.first().asDict())


def late_instalment_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict lateness for the latest period of instalments whose outcome is known by `as_of`."""
    scoring_date = as_of - PERIOD - timedelta(days=LATE_DAYS + 1)
    return predict_late_instalments(read_books(spark, data_dir), scoring_date).logged(
        "lateness model"
    )


def collections_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each lease's collections for the period ending on `as_of` and compare to actuals."""
    return forecast_collections(read_books(spark, data_dir), as_of - PERIOD).logged(
        "forecast"
    )
