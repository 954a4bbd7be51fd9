"""Tests for CRF marginals against brute-force enumeration, and the toxicity tagger on held-out rows."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import arrays_zip, col, crc32, inline, when

from pledgebook.llm.crf import pair_marginals
from pledgebook.llm.tables import read_table
from pledgebook.llm.token_labels import label_tokens, sample_labelled
from pledgebook.llm.toxicity import fit_tagger, score_toxicity, toxicity_scores
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_df,
    make_random_text,
    collect_records,
)

LABEL_SCHEMA = "doc_id long, toxic int"
SEQUENCE_SCHEMA = "tokens array<string>, tags array<boolean>"


@pytest.fixture(scope="module")
def tagger(spark):
    """Fit a tagger on synthetic toxic words. "zoot" is toxic only when it follows "vyx"."""
    tagged_phrases = [
        ("vyx zoot", [True, True]),
        ("Wüzz", [True]),
        ("zoot", [False]),
        ("zoot", [False]),
    ]
    rows = [
        (
            f"{make_random_text(n, 4)} {phrase} {make_random_text(-n, 3)}".split(),
            [False] * 4 + tags + [False] * 3,
        )
        for n, (phrase, tags) in enumerate(tagged_phrases * 100)
    ]
    invalid_rows = [
        (None, None),
        (["a"], []),
        (["a", None], [True, True]),
        (["a"], [None]),
        ([], []),
    ]
    return fit_tagger(make_df(spark, rows + invalid_rows, SEQUENCE_SCHEMA))


@pytest.mark.parametrize("n_tokens", range(1, 11))
def test_pair_marginals_match_brute_force_enumeration(n_tokens):
    rng = np.random.default_rng(n_tokens)
    scores = 3 * rng.normal(size=n_tokens)
    transitions = 2 * rng.normal(size=(2, 2))
    is_sequence_start = np.append(True, rng.random(n_tokens - 1) < 0.25)
    expected = np.zeros((2, 2, n_tokens))
    for tags in map(np.array, product((0, 1), repeat=n_tokens)):
        prev_tags = np.roll(tags, 1) * ~is_sequence_start
        expected[prev_tags, tags, range(n_tokens)] += np.exp(
            transitions[prev_tags, tags].sum() + scores @ tags
        )
    assert np.allclose(
        pair_marginals(scores, transitions, is_sequence_start),
        expected / expected.sum(axis=(0, 1)),
    )


def test_spans_depend_on_context_and_use_code_point_offsets(spark, tagger):
    expected = {
        "İ😀é abc VYX, zoot! abc abd abe abf “wÜzz”": ["VYX, zoot", "wÜzz"],
        "zoot abc zoot": [],
        f"{make_random_text(1, 300_000)} wüzz": ["wüzz"],
        make_random_text(2, 300_000): [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    rows = collect_records(
        score_toxicity(
            make_documents(spark, [(None, text) for text in expected] * 2), tagger
        )
    )
    assert len(rows) == 2 * len(expected)
    for row in rows:
        spans = [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        assert spans == expected[row["text"]]
        assert 0.5 < row["score"] <= 1 if spans else 0 <= row["score"] < 0.1


def test_token_labels_ignore_benign_words_in_toxic_near_duplicates(spark):
    toxic_texts = [f"{make_random_text(n, 30)} vyxo{'xyz'[n % 3]}" for n in range(12)]
    near_duplicates = [
        f"{replace_words(make_random_text(50, 60), 1, n)} vyxoz" for n in range(30)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(make_random_text(n, 30) for n in range(100, 200)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(n, int(n < 42)) for n in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (60, None),
    ]
    sample_df = sample_labelled(
        make_documents(spark, enumerate(texts)), make_df(spark, labels, LABEL_SCHEMA)
    )
    toxic_tokens_df = (
        label_tokens(sample_df)
        .select(inline(arrays_zip("tokens", "tags")))
        .where("tags")
    )
    assert {row.tokens for row in toxic_tokens_df.collect()} == {
        "vyxox",
        "vyxoy",
        "vyxoz",
    }


def test_tagger_without_labels_flags_nothing_and_handles_empty_input(spark):
    docs_df = make_documents(spark, [(1, "vyx")])
    untrained_tagger = fit_tagger(
        label_tokens(sample_labelled(docs_df, make_df(spark, [], LABEL_SCHEMA)))
    )
    assert collect_records(score_toxicity(docs_df, untrained_tagger))[0]["peak"] < 0.001
    assert (
        collect_records(score_toxicity(make_documents(spark, []), untrained_tagger))
        == []
    )


def test_held_out_recall_and_precision_exceed_threshold(spark, large_sample_dir):
    """Low-quality documents are excluded: they keep the label of the text they replaced, but none of its words."""
    labels_df = read_table(spark, large_sample_dir, "labels").where("quality = 1")
    held_out_df = (
        toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    predictions_pdf = held_out_df.select("toxic", "predicted").toPandas()
    assert predictions_pdf.query("toxic == 1")["predicted"].mean() > 0.97
    assert predictions_pdf.query("predicted == 1")["toxic"].mean() > 0.97


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, sample_dir)
    )
