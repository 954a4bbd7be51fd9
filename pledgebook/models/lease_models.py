"""Predict a lease's charge-off risk and yield from features known at signing.

Both models train on earlier closings and are evaluated on later ones, matching how they are used.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from pledgebook.functions.rules import first_matching_label
from pledgebook.models.fitting import (
    FeatureSpec,
    ModelResult,
    classification_quality,
    classify,
    fit_predict_ridge,
)
from pledgebook.operators.matching import get_leases, metrics_per_lease
from pledgebook.scratch import materialize
from pledgebook.sources.books import Books, read_books

CHARGE_OFF_TEST_FROM = date(2019, 1, 1)
IRR_TEST_FROM = date(2023, 1, 1)

# Peso coupons include the peso base rate, so the risk a coupon implies depends on the currency.
# Upfront fees raise the yield of a short lease more than that of a long one.
_NUMERIC_FEATURES = {
    "coupon": "coupon",
    "ltv": "ltv",
    "in_pesos": "int(upper(trim(currency)) = 'MXN')",
    "log_draw": "ln(if(draw > 0, draw, NULL))",
    "term": "duration",
    "inverse_term": "if(duration > 0, 1 / duration, NULL)",
}
_CATEGORICAL_FEATURES = {
    "product": "upper(trim(product))",
    "industry": "upper(trim(industry))",
}
SIGNING_FEATURES = FeatureSpec(list(_NUMERIC_FEATURES), list(_CATEGORICAL_FEATURES))


def _leases_with_metrics(books: Books) -> DataFrame:
    return get_leases(books).join(metrics_per_lease(books), "lease_id", "left")


def _build_examples(leases_df: DataFrame, label_col: str) -> DataFrame:
    feature_exprs = (
        f"{expr} AS {name}"
        for name, expr in (_NUMERIC_FEATURES | _CATEGORICAL_FEATURES).items()
    )
    return materialize(
        leases_df.selectExpr("lease_id", "split_name", label_col, *feature_exprs),
        "examples",
    )


def score_charge_offs(
    books: Books, test_from: date = CHARGE_OFF_TEST_FROM
) -> ModelResult:
    """Train on terminated leases and predict the charge-off `probability` of every lease."""
    is_terminated = (col("status") == "TERMINATED") & col("closingdate").isNotNull()
    charged_off = when(
        is_terminated, (col("status_detail") == "CHARGED OFF").cast("int")
    )
    split = first_matching_label(
        {"score": charged_off.isNull(), "train": col("closingdate") < test_from},
        otherwise="test",
    )
    leases_df = _leases_with_metrics(books).withColumns(
        {"charged_off": charged_off, "split_name": split}
    )
    examples_df = _build_examples(leases_df, "charged_off")
    train_df = examples_df.filter("split_name = 'train'")
    scored_df = classify(train_df, examples_df, SIGNING_FEATURES, "charged_off").select(
        "lease_id", "split_name", "charged_off", "probability"
    )
    test_df = scored_df.filter("split_name = 'test'")
    return ModelResult(scored_df, classification_quality(test_df, "charged_off"))


def impute_irr(books: Books, test_from: date = IRR_TEST_FROM) -> ModelResult:
    """Predict every lease's yield. `filled_irr` uses the prediction only if none was entered."""
    split = first_matching_label(
        {"fill": isnull("entered_irr"), "test": col("closingdate") >= test_from},
        otherwise="train",
    )
    examples_df = _build_examples(
        _leases_with_metrics(books).withColumn("split_name", split), "entered_irr"
    )
    train_df = examples_df.filter("split_name = 'train'")
    scored_df = fit_predict_ridge(
        train_df, examples_df, SIGNING_FEATURES, "entered_irr"
    ).selectExpr(
        "lease_id",
        "split_name",
        "entered_irr",
        "prediction AS predicted_irr",
        "coalesce(entered_irr, prediction) AS filled_irr",
    )
    metrics_df = scored_df.filter("split_name = 'test'").selectExpr(
        "count(*) AS rows",
        "avg(abs(predicted_irr - entered_irr)) AS mean_absolute_error",
    )
    return ModelResult(scored_df, metrics_df.first().asDict())


def charge_off_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a charge-off model on terminated leases and score all leases."""
    return score_charge_offs(read_books(spark, data_dir)).logged("charge-off model")


def irr_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing yields with a model trained on leases that have one."""
    return impute_irr(read_books(spark, data_dir)).logged("yield model")
