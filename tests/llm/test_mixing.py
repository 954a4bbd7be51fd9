"""Tests for domain classifier accuracy on held-out rows and sampling rates against target weights."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pledgebook.llm.domains import fit_classifier
from pledgebook.llm.mixing import (
    LANGUAGE_WEIGHTS,
    Mixture,
    resample_by_copies,
    fit_mix,
    fit_rates,
    soft_domain_mix,
)
from pledgebook.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, make_df, collect_records

CLASSIFIED_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"
DOMAINS = ("a", "b", "c")


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        ("red red rose", "warm"),
        ("blue ice", "cold"),
        (None, "cold"),
        ("grey", None),
    ]
    labelled_df = make_df(spark, examples * 2000, "text string, domain string")
    return fit_classifier(labelled_df, ["warm", "cold", "unseen"])


def fit_rates_and_copies(spark, token_counts, posteriors, mixture):
    rows = zip(
        range(len(token_counts)),
        token_counts.tolist(),
        posteriors.tolist(),
        strict=True,
    )
    rates_pdf = (
        fit_rates(make_df(spark, rows, CLASSIFIED_SCHEMA), DOMAINS, mixture)
        .orderBy("doc_id")
        .toPandas()
    )
    return rates_pdf["rate"].to_numpy(), rates_pdf["copies"].to_numpy()


@pytest.fixture(scope="module")
def soft_rows():
    rng = np.random.default_rng(3)
    return rng.integers(0, 500, 3000), rng.dirichlet([0.6, 0.3, 0.1], 3000)


def test_unconstrained_rates_match_least_squares_solution_closest_to_uniform(
    spark, soft_rows
):
    token_counts, posteriors = soft_rows
    rates, _ = fit_rates_and_copies(
        spark, *soft_rows, Mixture({"a": 5, "b": 3, "c": 2})
    )
    residual = (
        np.array([0.5, 0.3, 0.2]) * token_counts.sum() - token_counts @ posteriors
    )
    scaled_solution = np.linalg.lstsq(posteriors.T * np.sqrt(token_counts), residual)[0]
    assert (rates - 1) * np.sqrt(token_counts) == pytest.approx(
        scaled_solution, abs=1e-2
    )


def test_targets_are_met_when_rates_are_clipped_at_both_bounds(spark, soft_rows):
    token_counts, posteriors = soft_rows
    rates, copies = fit_rates_and_copies(
        spark, *soft_rows, Mixture({"a": 0.3, "b": 0.4, "c": 0.3}, max_rate=3.5)
    )
    assert (rates.min(), rates.max()) == (0, 3.5)
    assert rates * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [0.3, 0.4, 0.3], abs=1e-3
    )
    assert copies * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [0.3, 0.4, 0.3], abs=0.02
    )
    assert abs(copies - rates).max() < 1


def test_infeasible_target_is_sampled_at_max_rate(spark):
    posteriors = np.array([[1.0, 0, 0]] * 9 + [[0, 1.0, 0]])
    mixture = Mixture({"a": 0.45, "b": 0.45, "c": 0.1}, max_rate=2)
    rates, _ = fit_rates_and_copies(spark, np.full(10, 10), posteriors, mixture)
    assert rates == pytest.approx([0.5] * 9 + [2], abs=1e-4)


def test_mixed_text_gets_soft_posteriors_and_null_text_gets_priors(spark, classifier):
    docs_df = make_documents(
        spark, enumerate(["red rose red", "ice blue", "rose ice", None])
    )
    p_warm = {
        row["doc_id"]: row["posteriors"][1]
        for row in collect_records(classifier.classify(docs_df))
    }
    assert classifier.domains == ("cold", "warm")
    assert p_warm[0] > 0.99 and p_warm[1] < 0.01 and 0.3 < p_warm[2] < 0.7
    assert p_warm[3] == pytest.approx(0.6)


def test_resampling_edge_case_rows_matches_copy_counts(spark, classifier):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "red " * 50_000),
        (9, "ice"),
        (9, "ice"),
    ]
    mixture = Mixture({"warm": 1, "cold": 1, "unseen": 1})
    rates_df = fit_rates(
        classifier.classify(make_documents(spark, rows)), classifier.domains, mixture
    )
    assert [
        row["copies"] for row in collect_records(rates_df) if row["doc_id"] == 9
    ] == [4, 4]
    assert len(collect_records(resample_by_copies(rates_df))) == sum(
        row["copies"] for row in collect_records(rates_df)
    )


def test_fitted_mix_gives_same_rates_for_unmaterialized_rows(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        *("red " * (n % 7) + "ice " * (n % 3) for n in range(60)),
    ]
    classified_df = classifier.classify(make_documents(spark, enumerate(texts)))
    fit_args = classified_df, classifier.domains, Mixture({"warm": 1, "cold": 1})
    materialized, unmaterialized = (
        {
            row["doc_id"]: (round(row["rate"], 6), row["copies"])
            for row in collect_records(rates_df)
        }
        for rates_df in (fit_rates(*fit_args), fit_mix(*fit_args).rate(classified_df))
    )
    assert materialized == unmaterialized and len(materialized) == len(texts)


@pytest.mark.parametrize("rows", [[], [(1, "red")]])
def test_rates_equal_budget_without_labels(spark, rows):
    empty_classifier = fit_classifier(
        make_df(spark, [], "text string, domain string"), ["warm"]
    )
    rates_df = fit_rates(
        empty_classifier.classify(make_documents(spark, rows)),
        (),
        Mixture({"warm": 1}, budget=2),
    )
    assert [row["copies"] for row in collect_records(rates_df)] == [2] * len(rows)


def test_sample_data_meets_accuracy_threshold_and_target_weights(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "labels").select(
        "doc_id", lit(1).alias("labelled")
    )
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    mix_df = (
        soft_domain_mix(spark, sample_dir)
        .join(docs_df, "doc_id")
        .join(labelled_df, "doc_id", "left")
    )
    mix_pdf = mix_df.toPandas()
    posteriors = mix_pdf[[f"p_{lang}" for lang in LANGUAGE_WEIGHTS]]
    is_correct = posteriors.idxmax(axis=1) == "p_" + mix_pdf["lang"]
    assert is_correct[mix_pdf["labelled"].isna()].mean() > 0.95
    token_shares = (
        (mix_pdf["rate"] * mix_pdf["n_tokens"]) @ posteriors / mix_pdf["n_tokens"].sum()
    )
    assert list(token_shares) == pytest.approx(
        list(LANGUAGE_WEIGHTS.values()), abs=1e-4
    )
