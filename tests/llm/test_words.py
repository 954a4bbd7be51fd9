"""Tests for the tokenization, hashing and lookup join helpers used by the corpus operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from pledgebook.llm import cluster
from pledgebook.llm.words import RollingHash, Words, map_chunks
from tests.llm.corpora import words_in

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x00.,“«aAbÉß😀", max_size=30), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_terms_match_reference_patterns(texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    expected_terms = [re.findall("[abéß😀]+", (text or "").lower()) for text in texts]
    for actual, expected in (
        (Words.split(batch), map(words_in, texts)),
        (Words.terms(batch), expected_terms),
    ):
        words_per_text = np.split(
            np.array(actual.strings().to_pylist(), object), actual.bounds[1:]
        )[:-1]
        assert list(map(list, words_per_text)) == list(expected)


def test_word_hashes_are_consistent_and_distinct_across_lengths():
    words = [f"{'a' * n}{suffix}" for n in range(70) for suffix in ("b", "c", "\x00")]
    hashes = (
        Words.split(pa.array([" ".join(words), " ".join(words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


def test_rolling_hash_depends_on_word_order_but_not_position():
    hashes = Words.split(pa.array(["a b c x a b c b a"])).hashes()
    starts = np.array([0, 4, 6])
    first_hash, repeated_hash, reversed_hash = RollingHash(hashes).of(
        starts, starts + 3
    )
    assert first_hash == repeated_hash != reversed_hash


def test_map_chunks_covers_batch_in_order():
    texts = pa.array(["a" * 700_000, None, "b" * 3_000_000, "c", "d" * 900_000])
    seen_chunks = []
    assert map_chunks(lambda chunk: seen_chunks.append(chunk) or chunk, texts) == texts
    assert len(seen_chunks) > 1


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 0)
    skewed_key = when(col("id") % 4 > 0, -1).otherwise(col("id"))
    skewed_df = spark.range(20_000).withColumn("host", skewed_key)
    grouped_by_host = skewed_df.filter("id > 0").groupBy(col("host").alias("key"))
    lookup_df = cluster.store(grouped_by_host.agg(count("*").alias("n_rows")), "hosts")
    joined_df = cluster.lookup_join(
        skewed_df, col("host"), lookup_df, "found", col("id")
    )
    assert dict(joined_df.groupBy("found.n_rows").count().collect()) == {
        None: 1,
        1: 4999,
        15000: 15000,
    }
    assert (
        joined_df.filter("host = -1").select(spark_partition_id()).distinct().count()
        == 4
    )
