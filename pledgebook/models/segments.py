"""Cluster leases by payment behaviour so that each segment can have its own collection strategy."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, expr, lit

from pledgebook.operators.matching import filter_to_known_leases
from pledgebook.scratch import materialize
from pledgebook.servicing.settlement import SERIOUSLY_LATE_DAYS, settle_instalments
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

GRACE_DAYS = 5
BEHAVIOUR_FEATURES = ("late_share", "severity", "open_share")
SEGMENTS = 5

# k-means can converge to a poor local optimum. It is restarted until the fraction of unexplained
# variance is at most this threshold. If no run reaches it, the lowest-cost model is used.
GOOD_COST_THRESHOLD = 0.12
NUM_RESTARTS = 8


def compute_payment_features(books: Books, as_of: date) -> DataFrame:
    """Compute each lease's shares of late and open instalments, and its delay severity (0 to 1)."""
    capped_delay = f"least(days_late, {SERIOUSLY_LATE_DAYS})"
    features_df = (
        settle_instalments(books, as_of)
        .groupBy("lease_id")
        .agg(
            expr(f"avg(int(days_late > {GRACE_DAYS}))").alias("late_share"),
            expr(f"avg({capped_delay}) / {SERIOUSLY_LATE_DAYS}").alias("severity"),
            expr("avg(int(settled_on IS NULL))").alias("open_share"),
        )
    )
    return filter_to_known_leases(features_df, books)


def segment_leases(features_df: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Add a k-means `segment` on `BEHAVIOUR_FEATURES`, numbered from 1 by ascending mean severity."""
    feature_vector = array_to_vector(array(*BEHAVIOUR_FEATURES))
    vectors_df = materialize(features_df, "behaviour").withColumn(
        "features", feature_vector
    )
    variance_expr = " + ".join(f"var_pop({feature})" for feature in BEHAVIOUR_FEATURES)
    (total_sum_of_squares,) = vectors_df.selectExpr(
        f"count(*) * ({variance_expr})"
    ).first()
    if not total_sum_of_squares:
        return vectors_df.select(*features_df.columns, lit(1).alias("segment"))

    clustered_df = _fit_best_model(
        vectors_df, num_segments, GOOD_COST_THRESHOLD * total_sum_of_squares
    ).transform(vectors_df)
    clusters = (
        clustered_df.groupBy("prediction")
        .agg(avg("severity").alias("severity"))
        .collect()
    )
    ids_by_severity = [
        cluster.prediction for cluster in sorted(clusters, key=lambda c: c.severity)
    ]
    segment = array_position(lit(ids_by_severity), col("prediction")).cast("int")
    return clustered_df.select(*features_df.columns, segment.alias("segment"))


def _fit_best_model(
    vectors_df: DataFrame, num_segments: int, target_cost: float
) -> KMeansModel:
    models = []
    for seed in range(NUM_RESTARTS):
        models.append(
            KMeans(k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=1e-3).fit(
                vectors_df
            )
        )
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def lease_segments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Group the leases into five segments of similar payment behaviour."""
    return segment_leases(compute_payment_features(read_books(spark, data_dir), as_of))
