"""Test that pruned search matches brute-force scoring and leak detection avoids false positives."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pledgebook.llm import bm25
from pledgebook.llm.decontamination import LeakRule, benchmark_leaks, find_leaks
from pledgebook.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_df,
    make_random_text,
    collect_records,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def collect_leaks(spark, texts, items, **options):
    docs = make_documents(spark, enumerate(texts))
    rows = collect_records(
        find_leaks(docs, make_df(spark, items, ITEMS_SCHEMA), **options)
    )
    return [row["leaks"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def get_item_ids(leaks_by_text):
    return [sorted(leak["item_id"] for leak in leaks) for leaks in leaks_by_text]


def reference_bm25_impacts(entries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        scores = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(entry) / avg_length)))
            for term, tf in Counter(entry).items()
        }
        yield from (
            (entry_id, term, score / sum(scores.values()))
            for term, score in scores.items()
        )


def make_zipf_lists(seed, n_lists, max_length):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 601)]
    return [
        rng.choices(range(600), weights, k=rng.randint(1, max_length))
        for _ in range(n_lists)
    ]


def test_impacts_match_normalized_bm25_scores(spark):
    entries = make_zipf_lists(1, 30, 20)
    rows = [
        (entry_id, term) for entry_id, entry in enumerate(entries) for term in entry
    ]
    postings = bm25.build_weighted_postings(
        make_df(spark, rows, "entry long, term long"), 30, len(rows) / 30
    )
    assert np.allclose(
        sorted(postings.collect()), sorted(reference_bm25_impacts(entries))
    )


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.75, 1.0])
def test_pruned_search_matches_brute_force_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "CELLS_PER_STEP", 5000)
    entries, terms, impacts = map(
        np.array, zip(*reference_bm25_impacts(make_zipf_lists(2, 203, 25)))
    )
    index = bm25.InvertedIndex(
        pa.table({"entry": entries, "term": terms, "impact": impacts})
    )
    queries = make_zipf_lists(3, 300, 128)
    scores = np.array(
        [np.bincount(entries, impacts * np.isin(terms, query)) for query in queries]
    )
    query_ids = np.repeat(np.arange(300), list(map(len, queries)))
    actual = sorted(
        index.search(query_ids, index.term_numbers(np.concatenate(queries)), threshold)
    )
    expected = [
        (*indices, scores[*indices])
        for indices in np.argwhere(scores >= threshold - 1e-9)
    ]
    assert len(actual) == len(expected) > 0 and np.allclose(actual, expected)


def test_detects_items_at_any_offset_and_across_index_shards(spark):
    items = [
        (n, make_random_text(n, size), make_random_text(100 + n, 4))
        for n, size in enumerate([6, 30, 60, 300])
    ]
    injected = [(offset, items[offset % 4]) for offset in [*range(260), 150_000]]
    texts = [
        f"{make_random_text(900, offset)} {q} {a} {make_random_text(901, offset % 70)}"
        for offset, (_, q, a) in injected
    ]
    unsharded_leaks = collect_leaks(spark, texts, items)
    assert get_item_ids(unsharded_leaks) == [[item[0]] for _, item in injected]
    assert {tuple(leak.values())[:3] for (leak,) in unsharded_leaks} == {
        (1.0, 1.0, 1.0)
    }
    assert collect_leaks(spark, texts, items, max_index_words=100) == unsharded_leaks


def test_detects_near_duplicates_without_false_positives(spark):
    question = make_random_text(1, 30)
    answer = "Ünter Öland"
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, make_random_text(2, 20), None),
    ]
    items += [(3, None, None), (4, "", ""), (5, "one", None)]
    texts = [
        f"“{question.upper().replace(' ', ', ')}?” Answer: ÜNTER—öland",
        f"{replace_words(question, 3, 1)} {answer} {make_random_text(2, 20)}",
        question,
        answer,
        " ".join(sorted(question.split())),
        f" {make_random_text(7, 40)} ".join(question.split()),
        *EDGE_CASE_TEXTS,
    ]
    no_leaks = [[]] * (3 + len(EDGE_CASE_TEXTS))
    assert get_item_ids(collect_leaks(spark, texts, items)) == [
        [1],
        [1, 2],
        [1],
        *no_leaks,
    ]
    strict_rule = LeakRule(needs_both=True)
    assert get_item_ids(collect_leaks(spark, texts, items, rule=strict_rule)) == [
        [1],
        [1, 2],
        [],
        *no_leaks,
    ]


def test_handles_null_ids_and_empty_tables(spark):
    docs = make_documents(spark, [(None, make_random_text(1, 20))] * 2)
    rows = collect_records(
        find_leaks(
            docs, make_df(spark, [(None, make_random_text(1, 20), None)], ITEMS_SCHEMA)
        )
    )
    assert get_item_ids(row["leaks"] for row in rows) == [[None], [None]]
    assert collect_leaks(spark, [], [(1, make_random_text(1, 20), None)]) == []
    assert collect_leaks(spark, [make_random_text(1, 20)], []) == [[]]


def test_flags_sample_documents_that_quote_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table):
        rows = read_table(spark, sample_dir, table).collect()
        return {row[0]: " ".join(row.text.lower().split()) for row in rows}

    items = read_normalized_texts("benchmark").values()
    exact_match_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    contaminated = benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in contaminated}
    assert all(
        row.doc_id in exact_match_ids or row.question_overlap > 0.5
        for row in contaminated
    )
