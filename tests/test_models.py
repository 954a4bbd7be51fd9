"""Test that the models beat simple baselines on held-out data and have no data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from pledgebook.models.anomalies import payment_anomaly_scores, score_payments
from pledgebook.models.lease_models import impute_irr, score_charge_offs
from pledgebook.models.payment_models import (
    forecast_collections,
    predict_late_instalments,
)
from pledgebook.models.segments import (
    BEHAVIOUR_FEATURES,
    lease_segments,
    segment_leases,
)
from pledgebook.sources.books import read_books
from pledgebook.sql import expand_subqueries
from pledgebook.terms import DEFAULT_AS_OF
from tests.building import cashflow, invoice, lease, metric, payment
from tests.comparing import assert_matches_sql, collect_by_key

LATENESS_DAY = date(2023, 7, 31)
FORECAST_DAY = date(2023, 8, 31)


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(na_option="top")
    positives = labels.sum()
    concordant_pairs = ranks[labels == 1].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * (len(labels) - positives))


def snapshot_books_as_of(books, as_of):
    """Drop payments made after `as_of` and mask the statuses that would leak them."""
    masked_status_id = when(col("status_id").isin(1, 3, 4), 1)
    return books.replace(
        payments=books.payments.where(col("payment_date") <= as_of),
        leases=books.leases.withColumns(
            {"status": lit("X"), "status_detail": lit("X")}
        ),
        invoices=books.invoices.withColumn("status_id", masked_status_id),
    )


def test_charge_off_model_beats_coupon_baseline(spark, large_sample_dir):
    books = read_books(spark, large_sample_dir)
    predictions_df, metrics = score_charge_offs(books)
    coupons_df = books.leases.selectExpr("idleaseparameters AS lease_id", "coupon")
    scored = predictions_df.join(coupons_df, "lease_id", "right").toPandas()
    train, test = (scored[scored.split_name == name] for name in ("train", "test"))

    assert scored.probability.between(0, 1).all()
    assert train.probability.mean() == pytest.approx(train.charged_off.mean(), abs=0.01)
    assert metrics["auc"] == pytest.approx(
        compute_auc(test.probability, test.charged_off), abs=1e-3
    )
    assert metrics["auc"] > compute_auc(test.coupon, test.charged_off) + 0.05


@pytest.mark.parametrize(
    ("details", "expected"),
    [([], 0.5), (["CHARGED OFF"] * 2, 1.0), (["PAID", None], 0.0)],
)
def test_charge_off_model_handles_fewer_than_two_classes(books_of, details, expected):
    terminated = {"status": "TERMINATED", "closingdate": "2018-12-31"}
    leases = [
        lease(n, status_detail=detail, **terminated) for n, detail in enumerate(details)
    ]
    predictions_df = score_charge_offs(books_of(leases=[*leases, lease(9)])).rows
    assert {row.probability for row in predictions_df.collect()} == {expected}


def test_lease_models_predict_mean_without_informative_features(books_of):
    terminated = {"status": "TERMINATED", "closingdate": "2018-01-01"}
    details = enumerate(["CHARGED OFF", "PAID", "PAID", "PAID"])
    books = books_of(
        leases=[
            {"idleaseparameters": n, "status_detail": detail, **terminated}
            for n, detail in details
        ],
        metrics=[
            metric(0, irr=0.1, ltvfacilityde=None),
            metric(1, irr=0.3, ltvfacilityde=None),
        ],
    )
    probabilities = collect_by_key(
        score_charge_offs(books).rows, "lease_id", "probability"
    )
    assert list(probabilities.values()) == pytest.approx([0.25] * 4)
    filled_irrs = collect_by_key(impute_irr(books).rows, "lease_id", "filled_irr")
    assert list(filled_irrs.values()) == pytest.approx([0.1, 0.3, 0.2, 0.2])


def test_lease_models_split_and_score_edge_case_data(spark, odd_dir):
    books = read_books(spark, odd_dir)
    charge_offs_df = score_charge_offs(books).rows.where("probability BETWEEN 0 AND 1")
    expected_sql = """
        SELECT idleaseparameters AS lease_id,
               if(status = 'TERMINATED' AND status_detail IS NOT NULL AND closingdate IS NOT NULL,
                  if(closingdate < '2019-01-01', 'train', 'test'), 'score') AS split_name,
               if(split_name = 'score', NULL, status_detail = 'CHARGED OFF')::INT AS charged_off
        FROM leaseparameters"""
    assert_matches_sql(charge_offs_df.drop("probability"), odd_dir, expected_sql)

    irr_df = impute_irr(books).rows.where("predicted_irr BETWEEN -1 AND 1")
    expected_sql = """
        SELECT idleaseparameters AS lease_id,
               if(irr IS NULL, 'fill', if(closingdate >= '2023-01-01', 'test', 'train')) split_name,
               irr AS entered_irr
        FROM leaseparameters
        LEFT JOIN (SELECT idlease, max(irr) AS irr FROM keymetrics
                   WHERE deleted_at IS NULL AND irr <> 0 GROUP BY ALL)
               ON idlease = idleaseparameters"""
    assert_matches_sql(
        irr_df.drop("predicted_irr", "filled_irr"), odd_dir, expected_sql
    )


def test_irr_imputation_beats_mean_baseline_without_leakage(spark, sample_dir):
    books = read_books(spark, sample_dir)
    predictions_df, metrics = impute_irr(books)
    scored = predictions_df.toPandas()
    train, test = (scored[scored.split_name == name] for name in ("train", "test"))
    mae = (test.predicted_irr - test.entered_irr).abs().mean()
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert mae < 0.5 * (train.entered_irr.mean() - test.entered_irr).abs().mean()
    assert scored.filled_irr.equals(scored.entered_irr.fillna(scored.predicted_irr))

    is_test = col("idlease").isin(test.lease_id.tolist())
    perturbed_df = books.metrics.withColumn(
        "irr", when(is_test, 9.0).otherwise(col("irr"))
    )
    refit_irrs = collect_by_key(
        impute_irr(books.replace(metrics=perturbed_df)).rows,
        "lease_id",
        "predicted_irr",
    )
    assert refit_irrs == pytest.approx(
        collect_by_key(predictions_df, "lease_id", "predicted_irr"), abs=1e-9
    )


def test_lateness_model_beats_baseline_without_leakage(spark, sample_dir):
    books = read_books(spark, sample_dir)
    predictions_df, metrics = predict_late_instalments(books, LATENESS_DAY)
    scored = predictions_df.toPandas()
    mse = ((scored.probability - scored.was_late) ** 2).mean()
    assert compute_auc(scored.probability, scored.was_late) >= 0.85
    assert metrics["mean_squared_error"] == pytest.approx(mse)
    assert mse <= 0.7 * scored.was_late.var(ddof=0)

    point_in_time_df = predict_late_instalments(
        snapshot_books_as_of(books, LATENESS_DAY), LATENESS_DAY
    ).rows
    probabilities = collect_by_key(predictions_df, "cashflow_id", "probability")
    assert collect_by_key(
        point_in_time_df, "cashflow_id", "probability"
    ) == pytest.approx(probabilities, abs=1e-9)


def test_collections_forecast_beats_baseline_without_leakage(spark, sample_dir):
    books = read_books(spark, sample_dir)
    forecasts_df, metrics = forecast_collections(books, FORECAST_DAY)
    leases = forecasts_df.toPandas().astype(float)
    mse = (((leases.forecast - leases.actual) / leases.scheduled) ** 2).mean()
    assert metrics["mean_squared_error"] == pytest.approx(mse)
    assert mse <= 0.7 * (leases.actual / leases.scheduled).var(ddof=0)

    point_in_time_df = forecast_collections(
        snapshot_books_as_of(books, FORECAST_DAY), FORECAST_DAY
    ).rows
    forecasts = collect_by_key(forecasts_df, "lease_id", "forecast")
    assert collect_by_key(point_in_time_df, "lease_id", "forecast") == pytest.approx(
        forecasts, rel=1e-9
    )


def test_payment_models_score_edge_case_data(spark, odd_dir):
    books = read_books(spark, odd_dir)
    lateness_df = predict_late_instalments(books, LATENESS_DAY).rows
    lateness_df = lateness_df.where("probability BETWEEN 0 AND 1")
    expected_sql = """
        SELECT cashflow_id, lease_id, ddate, (days_late > 30)::INT AS was_late
        FROM {{instalment_settlement}} WHERE ddate BETWEEN '2023-08-01' AND '2023-10-30'"""
    assert_matches_sql(
        lateness_df.drop("probability"), odd_dir, expand_subqueries(expected_sql)
    )

    forecasts_df = forecast_collections(books, FORECAST_DAY).rows
    forecasts_df = forecasts_df.where("forecast BETWEEN 0 AND scheduled")
    expected_sql = """
        SELECT lease_id, sum(owed) AS scheduled, sum(if(settled_on IS NULL, 0, owed)) AS actual
        FROM {{instalment_settlement}} WHERE ddate >= '2023-09-01' GROUP BY ALL"""
    assert_matches_sql(
        forecasts_df.drop("forecast"), odd_dir, expand_subqueries(expected_sql)
    )


@pytest.mark.parametrize(
    ("books", "unexplained"), [("sample_dir", 0.15), ("odd_dir", 0.25)]
)
def test_segments_are_compact_and_ordered_by_severity(
    spark, request, books, unexplained
):
    data_dir = request.getfixturevalue(books)
    segments_df = lease_segments(spark, data_dir)
    expected_sql = """
        SELECT lease_id, avg((days_late > 5)::INT) AS late_share,
               avg(least(days_late, 90) / 90) AS severity, avg((settled_on IS NULL)::INT) open_share
        FROM {{instalment_settlement}} GROUP BY ALL"""
    assert_matches_sql(
        segments_df.drop("segment"), data_dir, expand_subqueries(expected_sql)
    )

    leases = segments_df.toPandas()
    features = leases[list(BEHAVIOUR_FEATURES)]
    centroids = leases.groupby("segment")[list(BEHAVIOUR_FEATURES)].mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(leases)), leases.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.severity.is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.mean() <= unexplained * features.var(ddof=0).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, distinct):
    behaviour_df = spark.range(200).selectExpr(
        "id AS lease_id",
        "0d AS late_share",
        f"pow(10, least(id, {distinct - 1}) - 4) AS severity",
        "0d AS open_share",
    )
    segments = collect_by_key(segment_leases(behaviour_df), "lease_id", "segment")
    assert segments == {n: min(n + 1, distinct) for n in range(200)}


def test_injected_anomalies_rank_first(books_of):
    def make_rent_payment(n, **overrides):
        usual_delay = timedelta(days=60 if n >= 20 else 0)
        return (
            payment(
                n, payment_date=date(2023, 6, 1) + usual_delay + timedelta(days=n % 3)
            )
            | overrides
        )

    # The second lease always pays two months late, so that delay is not an anomaly for it.
    anomalies = {
        3: {"amount": 1260, "amount_vat": 160},
        5: {"payment_date": "2023-07-31"},
    }
    anomalies[25] = {"amount": 110, "amount_vat": 0}
    books = books_of(
        leases=[lease(0), lease(1)],
        cashflows=[cashflow(n, n // 20) for n in range(40)],
        invoices=[invoice(n, n, n // 20) for n in range(40)],
        payments=[make_rent_payment(n, **anomalies.get(n, {})) for n in range(40)],
    )
    top_ranked_df = score_payments(books, DEFAULT_AS_OF).where("review_rank <= 3")
    assert collect_by_key(top_ranked_df, "invoice_id", "main_signal") == {
        3: "share_of_owed",
        5: "days_after_due",
        25: "vat_share",
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_every_applied_payment_is_ranked(spark, odd_dir):
    scores_df = payment_anomaly_scores(spark, odd_dir)
    applied_sql = "SELECT invoice_id, amount FROM {{payment_application}} WHERE outcome = 'applied'"
    assert_matches_sql(
        scores_df.select("invoice_id", "amount"),
        odd_dir,
        expand_subqueries(applied_sql),
    )
    ranked = scores_df.toPandas().sort_values("review_rank")
    assert list(ranked.review_rank) == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing and np.isfinite(ranked.score).all()
