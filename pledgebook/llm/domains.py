"""A naive Bayes classifier of texts into domains, fitted and applied with built-in functions."""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    exp,
    explode,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
)

from pledgebook.llm.columns import (
    let,
    array_literal,
    text_or_empty,
    with_struct_fields,
    split_words,
)

NUM_BUCKETS = 4096
MAX_DOMAINS = 64
SMOOTHING = 0.5
# Words are far from independent, so a text's mean evidence counts as at most this many words.
# That leaves a text of one domain near certainty, and a blend of two between them.
EVIDENCE_WORDS = 3


@dataclass(frozen=True)
class DomainClassifier:
    """Per domain, the log prior and the log likelihood of each bucket of hashed words."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[tuple[float, ...], ...]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, the words of the text, and its `posteriors` in the order of `domains`.

        A null or blank text gets the priors.
        """

        def fields(buckets: Column) -> Column:
            n_tokens = size(buckets).cast("long").alias("n_tokens")
            return struct(
                n_tokens, let(self._scores(buckets), _softmax).alias("posteriors")
            )

        return with_struct_fields(docs, let(transform(_tokens(), _hash_bucket), fields))

    def _scores(self, buckets: Column) -> Column:
        weight = EVIDENCE_WORDS / greatest(size(buckets), lit(EVIDENCE_WORDS))

        def score(log_prior: float, log_likelihoods: tuple[float, ...]) -> Column:
            table = array_literal(log_likelihoods, "double")
            evidence = aggregate(
                buckets, lit(0.0), lambda total, at: total + get(table, at)
            )
            return log_prior + weight * evidence

        return array(*map(score, self.log_priors, self.log_likelihoods)).cast(
            "array<double>"
        )


def fit_classifier(labelled: DataFrame, domains: list[str]) -> DomainClassifier:
    """Count the words of all rows (`text`, `domain`) whose domain is one of `domains`.

    At most `BUCKETS` counts per domain are collected. A domain without any labelled word is
    left out of the classifier.
    """
    if len(domains) > MAX_DOMAINS:
        raise ValueError(
            f"at most {MAX_DOMAINS} domains can be told apart, not {len(domains)}"
        )
    words = labelled.filter(col("domain").isin(domains)).select(
        "domain", explode(_tokens()).alias("word")
    )
    counts = defaultdict(lambda: [0] * NUM_BUCKETS)
    for domain, bucket, count in (
        words.groupBy("domain", _hash_bucket(col("word"))).count().collect()
    ):
        counts[domain][bucket] = count
    known = tuple(sorted(counts))
    n_words = sum(map(sum, counts.values()))
    return DomainClassifier(
        known,
        tuple(math.log(sum(counts[domain]) / n_words) for domain in known),
        tuple(_smoothed_log_probs(counts[domain]) for domain in known),
    )


def _smoothed_log_probs(counts: list[int]) -> tuple[float, ...]:
    total = sum(counts) + SMOOTHING * len(counts)
    return tuple(round(math.log((count + SMOOTHING) / total), 3) for count in counts)


def _tokens() -> Column:
    return split_words(text_or_empty())


def _hash_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(NUM_BUCKETS - 1)


def _softmax(scores: Column) -> Column:
    def normalise(odds: Column) -> Column:
        total = aggregate(odds, lit(0.0), lambda so_far, one: so_far + one)
        return transform(odds, lambda one: one / total)

    return let(
        transform(scores, lambda score: exp(score - array_max(scores))), normalise
    )
