"""Training, scoring and evaluation helpers for Spark ML linear models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

log = logging.getLogger(__name__)

# Categorical features are hashed, so the model size is fixed regardless of their cardinality.
CATEGORY_SLOTS = 512

# Z-scores are clipped to this limit so that one mistyped value cannot distort training or scoring.
MAX_DEVIATIONS = 6

# L2 penalty, measured in training rows. It regularises rare categories and weakens with more data.
PRIOR_ROWS = 8.0

# Number of score buckets for the ROC curve, which bounds the rows collected to the driver.
SCORE_STEPS = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature columns. Missing numeric values are imputed with the training mean."""

    numbers: Sequence[str]
    categories: Sequence[str]


class ModelResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: dict[str, float | None]

    def logged(self, model_name: str) -> DataFrame:
        """Log the evaluation metrics and return the predictions."""
        log.info("%s on held-out rows: %s", model_name, self.quality)
        return self.rows


def classify(
    train_df: DataFrame, df: DataFrame, features: FeatureSpec, label_col: str
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add the positive-class `probability` to `df`.

    If `train_df` has a single class, its label is used as the probability. If it is empty, 0.5 is.
    """
    stats = _summarise(train_df, features, label_col)
    if not stats.label_varies:
        return df.withColumn(
            "probability", lit(stats.label_mean if stats.rows else 0.5)
        )
    model = LogisticRegression(
        labelCol=label_col,
        regParam=PRIOR_ROWS / stats.rows,
        standardization=False,
        tol=1e-5,
    ).fit(_vectorise(train_df, features, stats))
    scored_df = model.transform(_vectorise(df, features, stats))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def fit_predict_ridge(
    train_df: DataFrame, df: DataFrame, features: FeatureSpec, label_col: str
) -> DataFrame:
    """Fit a ridge regression and add its `prediction` to `df`, or null if `train_df` is empty."""
    stats = _summarise(train_df, features, label_col)
    if not stats.label_varies:
        return df.withColumn("prediction", lit(stats.label_mean).cast("double"))
    model = LinearRegression(
        labelCol=label_col, regParam=stats.label_spread / stats.rows, solver="normal"
    ).fit(_vectorise(train_df, features, stats))
    return model.transform(_vectorise(df, features, stats)).select(
        *df.columns, "prediction"
    )


def _summarise(train_df: DataFrame, features: FeatureSpec, label_col: str) -> Row:
    return train_df.selectExpr(
        "count(*) AS rows",
        f"avg({label_col}) AS label_mean",
        f"stddev_pop({label_col}) AS label_spread",
        f"min({label_col}) < max({label_col}) AS label_varies",
        *(
            f"array(avg({name}), stddev_pop({name})) AS {name}"
            for name in features.numbers
        ),
    ).first()


def _vectorise(df: DataFrame, features: FeatureSpec, stats: Row) -> DataFrame:
    scaled_exprs = {}
    for name in features.numbers:
        mean, stddev = stats[name]
        if stddev:
            z_score = f"coalesce(({name} - {mean!r}d) / {stddev!r}d, 0)"
            capped = f"least({z_score}, {MAX_DEVIATIONS})"
            scaled_exprs[f"_{name}"] = f"greatest({capped}, -{MAX_DEVIATIONS})"
    hasher = FeatureHasher(
        inputCols=list(features.categories),
        outputCol="_categories",
        numFeatures=CATEGORY_SLOTS,
    )
    assembler = VectorAssembler(
        inputCols=[*scaled_exprs, "_categories"], outputCol="features"
    )
    scaled_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in scaled_exprs.items())
    )
    return assembler.transform(hasher.transform(scaled_df))


def classification_quality(
    scored_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute the row count, ROC AUC and mean squared error of `probability`."""
    buckets = (
        scored_df.groupBy(F.round(col("probability") * SCORE_STEPS).alias("step"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(label_col).alias("positives"),
            F.sum((col("probability") - col(label_col)) ** 2).alias("squared_error"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for bucket in sorted(buckets):
        tied_negatives = bucket.rows - bucket.positives
        concordant_pairs += bucket.positives * (negatives + tied_negatives / 2)
        positives = positives + bucket.positives
        negatives = negatives + tied_negatives
    count = positives + negatives
    return {
        "rows": count,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_squared_error": (
            sum(bucket.squared_error for bucket in buckets) / count if count else None
        ),
    }
