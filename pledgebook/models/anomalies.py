"""Rank payments by how anomalous they are for their lease, for review before a valuation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    try_divide,
)

from pledgebook.functions.money import net_amount_owed
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.matching import applied_payments
from pledgebook.operators.ordered import GroupOrder, running_sum
from pledgebook.scratch import materialize
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

# Each payment signal and its minimum standard deviation, applied even to a perfectly regular lease.
SIGNALS = {"share_of_owed": 0.1, "vat_share": 0.02, "days_after_due": 7.0}

# Prior weight, in payments, used to shrink each lease's statistics towards the portfolio mean.
PRIOR_PAYMENTS = 1

_PAYMENT_COLUMNS = (
    "lease_id",
    "cashflow_id",
    "invoice_id",
    "payment_date",
    "amount",
    "amount_vat",
)


def score_payments(books: Books, as_of: date) -> DataFrame:
    """Return each payment included in the valuation with its `SIGNALS`, `score` and `review_rank`.

    Each signal gets a leave-one-out z-score against the lease's other payments, so an outlier
    cannot mask itself by shifting the baseline. `score` is the Euclidean norm of the three
    z-scores, and `main_signal` names the largest in absolute value. Rank 1 is the most anomalous.
    """
    payment_signals = applied_payments(books, as_of).select(
        *_PAYMENT_COLUMNS,
        try_divide(col("net_amount").cast("double"), net_amount_owed()).alias(
            "share_of_owed"
        ),
        try_divide(col("amount_vat").cast("double"), "amount").alias("vat_share"),
        datediff("payment_date", "ddate").alias("days_after_due"),
        monotonically_increasing_id().alias("row_id"),
    )
    payments = materialize(payment_signals, "payment-signals")
    global_means = payments.agg(
        *(avg(signal).alias(signal) for signal in SIGNALS)
    ).first()
    lease_moments = payments.groupBy("lease_id").agg(*map(_moments, SIGNALS))

    z_scores = {
        f"{signal}_z": _z_score(signal, global_means[signal] or 0.0)
        for signal in SIGNALS
    }
    magnitudes = [
        struct(F.abs(f"{s}_z").alias("size"), lit(s).alias("signal")) for s in SIGNALS
    ]
    scored = (
        skewed_lookup_join(payments, lease_moments, ["lease_id"])
        .withColumns(z_scores)
        .select(
            *payments.columns,
            F.round(sqrt(sum(col(name) ** 2 for name in z_scores)), 4).alias("score"),
            greatest(*magnitudes)["signal"].alias("main_signal"),
        )
    )
    ranking = GroupOrder([], ["lowest_first", *_PAYMENT_COLUMNS, "row_id"])
    ranked = ranking.scan(
        ranking.slice(
            scored.withColumn("lowest_first", -col("score")),
            ranking.has_hot_group(payments),
        ),
        review_rank=running_sum(lit(1)),
    )
    return ranked.select(
        "review_rank", "score", "main_signal", *_PAYMENT_COLUMNS, *SIGNALS
    )


def _moments(signal: str) -> Column:
    moments = (
        f"count({signal}) AS n, sum({signal}) AS sum, sum(pow({signal}, 2)) AS squares"
    )
    return expr(f"struct({moments}) AS {signal}_habit")


def _z_score(signal: str, global_mean: float) -> Column:
    """Return the leave-one-out z-score within the lease, or 0 if the signal is null."""
    value = col(signal)
    moments = col(f"{signal}_habit")
    effective_count = moments["n"] - 1 + PRIOR_PAYMENTS
    mean = try_divide(
        moments["sum"] - value + PRIOR_PAYMENTS * global_mean, effective_count
    )
    mean_square = try_divide(
        moments["squares"] - value**2 + PRIOR_PAYMENTS * global_mean**2, effective_count
    )
    variance = greatest(mean_square - mean**2, lit(0.0)) + SIGNALS[signal] ** 2
    return coalesce((value - mean) / sqrt(variance), lit(0.0))


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the payments whose amount, VAT share or timing is unusual for their lease."""
    return score_payments(read_books(spark, data_dir), as_of)
