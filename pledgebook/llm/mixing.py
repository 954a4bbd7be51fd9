"""Resample a corpus to target domain weights using soft domain assignments.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the domains' expected
token counts. The rates minimise the squared error against the targets, by projected gradient
descent from uniform rates. Each step is one aggregation over all documents, and only one update
vector per step is kept: a document's rate is computed by replaying them against its posteriors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    transform,
    xxhash64,
    zip_with,
)

from pledgebook.llm.cluster import store
from pledgebook.llm.columns import array_literal, unique_column_name
from pledgebook.llm.domains import DomainClassifier, fit_classifier
from pledgebook.llm.tables import read_table
from pledgebook.scratch import materialized

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
MAX_LABELLED = 500_000
L2_PENALTY = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Target domain `weights` for a mix with `budget` times the corpus's token count.

    Sampling rates are capped at `max_rate`. Gradient descent stops when a step changes no domain's
    total by more than `tolerance` (as a fraction of the corpus), or after `max_steps`.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    tolerance: float = 1e-5
    max_steps: int = 50

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or sum(self.weights.values()) <= 0:
            raise ValueError("weights must not be negative, and one must be positive")
        if not 0 < self.budget <= self.max_rate:
            raise ValueError("the budget must be positive and at most max_rate")


@dataclass(frozen=True)
class FittedMix:
    """A mixture and its gradient descent steps, which determine any document's sampling rate."""

    mixture: Mixture
    steps: list[np.ndarray]

    def rate(self, classified_df: DataFrame) -> DataFrame:
        """Add the sampling `rate` and number of `copies` to rows from `DomainClassifier.classify`.

        `copies` is the rate stochastically rounded using a hash of the row, so reruns and
        duplicate rows get the same value. Empty input gives empty output.
        """
        row_hash = xxhash64(lit(self.mixture.seed), "doc_id", "n_tokens", "posteriors")
        uniform = shiftrightunsigned(row_hash, 32) / float(1 << 32)
        rates_df = classified_df.withColumn(
            "rate", _sampling_rate(self.steps, self.mixture)
        )
        return rates_df.withColumn("copies", floor(col("rate") + uniform).cast("int"))


def fit_mix(
    classified_df: DataFrame, domains: tuple[str, ...], mixture: Mixture
) -> FittedMix:
    """Fit sampling rates to rows from `DomainClassifier.classify`.

    Only `n_tokens` and `posteriors` are materialized. Weights are normalized to sum to one over
    the classifier's `domains`. Infeasible targets are approximated as closely as the rate bounds
    allow. If there are no tokens or no weighted domains, every rate equals the budget. Duplicate
    rows are counted separately.
    """
    with materialized(
        classified_df.select("n_tokens", "posteriors"), "domain-posteriors"
    ) as materialized_df:
        return FittedMix(
            mixture, _run_gradient_descent(materialized_df, domains, mixture)
        )


def fit_rates(
    classified_df: DataFrame, domains: tuple[str, ...], mixture: Mixture
) -> DataFrame:
    """Combine `fit_mix` and `FittedMix.rate`, materializing all columns to classify only once."""
    materialized_df = store(classified_df, "classified-documents")
    return FittedMix(
        mixture, _run_gradient_descent(materialized_df, domains, mixture)
    ).rate(materialized_df)


def resample_by_copies(rates_df: DataFrame) -> DataFrame:
    """Build the resampled corpus by repeating each row `copies` times."""
    copy_col = unique_column_name(rates_df, "copy")
    return rates_df.withColumn(
        copy_col, explode(array_repeat(lit(0), col("copies")))
    ).drop(copy_col)


def language_classifier(
    spark: SparkSession, data_dir: str, max_labelled: int = MAX_LABELLED
) -> DomainClassifier:
    """Fit a language classifier on up to `max_labelled` of the documents in `labels`."""
    ids_df = read_table(spark, data_dir, "labels").select("doc_id")
    sampled_ids_df = broadcast(ids_df.orderBy(xxhash64("doc_id")).limit(max_labelled))
    labelled_df = read_table(spark, data_dir, "documents").join(
        sampled_ids_df, "doc_id", "left_semi"
    )
    training_df = labelled_df.select("text", col("lang").alias("domain"))
    return fit_classifier(training_df, list(LANGUAGE_WEIGHTS))


def soft_domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and its rate and copies in a corpus-sized mix."""
    classifier = language_classifier(spark, data_dir)
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    classified_df = classifier.classify(docs_df).drop("text")
    posterior_cols = [
        col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(classifier.domains)
    ]
    rates_df = fit_rates(classified_df, classifier.domains, Mixture(LANGUAGE_WEIGHTS))
    return rates_df.select(
        "doc_id", "source", "n_tokens", "rate", "copies", *posterior_cols
    )


def _run_gradient_descent(
    classified_df: DataFrame, domains: tuple[str, ...], mixture: Mixture
) -> list[np.ndarray]:
    """Run projected gradient descent and return the update vector of each step.

    The error is weighted by the inverse of the domain overlap matrix, the token-weighted mean of
    p * p^T. This makes a step size of one safe, and exact as long as no rate is clipped.
    """
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    n_tokens = classified_df.agg(F.sum("n_tokens")).first()[0]
    if not n_tokens or not weights.any():
        return []
    posteriors = col("posteriors")

    def token_weighted_mean(vector: Column, factor: Column) -> np.ndarray:
        weighted_df = classified_df.select(
            (col("n_tokens") * factor).alias("mass"), posteriors
        )
        by_position = weighted_df.select("mass", posexplode(vector)).groupBy("pos")
        sums = sorted(by_position.agg(F.sum(col("mass") * col("col"))).collect())
        return np.array([total for _, total in sums]) / n_tokens

    outer_product = transform(
        posteriors, lambda x: transform(posteriors, lambda y: x * y)
    )
    overlap = token_weighted_mean(flatten(outer_product), lit(1.0)).reshape(
        len(domains), -1
    )
    targets = mixture.budget * weights / weights.sum()
    totals = mixture.budget * overlap.sum(axis=1)
    steps = []
    for _ in range(mixture.max_steps):
        step = np.linalg.solve(
            overlap + L2_PENALTY * np.eye(len(domains)), targets - totals
        )
        steps.append(step.round(9))
        prev_totals = totals
        totals = token_weighted_mean(posteriors, _sampling_rate(steps, mixture))
        if (
            min(abs(totals - prev_totals).max(), abs(totals - targets).max())
            <= mixture.tolerance
        ):
            break
    return steps


def _sampling_rate(steps: list[np.ndarray], mixture: Mixture) -> Column:
    def apply_step(rate: Column, step: Column) -> Column:
        deltas = zip_with(
            "posteriors", step, lambda posterior, update: posterior * update
        )
        updated_rate = aggregate(deltas, rate, lambda acc, delta: acc + delta)
        return least(greatest(updated_rate, lit(0.0)), lit(float(mixture.max_rate)))

    step_history = array(*(array_literal(step, "double") for step in steps))
    return aggregate(
        step_history.cast("array<array<double>>"),
        lit(float(mixture.budget)),
        apply_step,
    )
