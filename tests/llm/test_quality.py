"""Tests for text metrics against a reference implementation, and host blocking on hand-built cases."""

import random
import re
from collections import Counter

import pytest

from pledgebook.llm.quality import fit_beta_prior, apply_quality_rules, add_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    make_random_text,
    collect_records,
    with_clashing_columns,
    words_in,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_text_metrics(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "\n", "#\r\n", "ab\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx\r",
        make_random_text(1, 40_000) * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    for row in collect_records(
        add_text_metrics(make_documents(spark, enumerate(texts)))
    ):
        assert reference_text_metrics(row["text"]).items() <= row.items()


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark):
    host_stats = {f"fine{n}": (40, 2 + n % 5) for n in range(30)} | {
        "bad": (60, 54),
        "tiny": (3, 2),
    }
    rows = [
        (n, host, "too short" if n < n_failed else make_random_text(n, 30))
        for host, (n_rows, n_failed) in host_stats.items()
        for n in range(n_rows)
    ]
    rows += [
        (None, None, make_random_text(1, 30)),
        (None, None, make_random_text(1, 30)),
        (7, None, None),
    ]
    results = collect_records(
        apply_quality_rules(
            add_text_metrics(
                with_clashing_columns(make_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
            )
        )
    )
    kept_by_host = Counter(row["source"] for row in results if row["kept"])
    assert len(results) == len(rows)
    assert (
        kept_by_host["bad"],
        kept_by_host["tiny"],
        kept_by_host["fine0"],
        kept_by_host[None],
    ) == (0, 1, 38, 2)
    assert {row["source"] for row in results if row["host_blocked"]} == {"bad"}


def test_base_rules_at_threshold_boundaries(spark):
    repetitive_text = (
        f"{make_random_text(1, 5)} {make_random_text(2, 20)} {make_random_text(1, 5)}"
    )
    texts = [
        make_random_text(3, 9),
        make_random_text(3, 10),
        f"{repetitive_text} {make_random_text(4, 19)}",
        f"{repetitive_text} {make_random_text(4, 20)}",
    ]
    docs_df = make_df(
        spark,
        [(n, None, text) for n, text in enumerate(texts)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    failed_by_id = dict(
        apply_quality_rules(add_text_metrics(docs_df))
        .select("doc_id", "base_failed")
        .collect()
    )
    assert failed_by_id == {0: True, 1: False, 2: True, 3: False}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(5)
    host_sizes = [rng.randint(1, 80) for _ in range(4000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in host_sizes
    ]
    prior = fit_beta_prior(make_df(spark, host_stats, "n_rows long, n_failed long"))
    assert prior == pytest.approx((3, 12), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            add_text_metrics(make_df(spark, [], SOURCE_DOCUMENTS_SCHEMA))
        ).collect()
        == []
    )
