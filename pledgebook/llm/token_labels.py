"""Derive token-level toxicity labels from document labels, for corpora without span annotations.

A cue is a word or word prefix that occurs mostly in toxic documents. Many rare words do so by
chance, so cues are selected greedily by their remaining evidence: a document is down-weighted
once other cues explain it, and near-duplicates count as one document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    xxhash64,
)

from pledgebook.llm.arrays import to_list_array, concat_ranges, to_struct_array
from pledgebook.llm.cluster import ship_package, store
from pledgebook.llm.minhash import SimilarityConfig
from pledgebook.llm.words import Words, map_chunks

MAX_LABELLED = 24_000
TOXIC_SHARE = 1 / 8
MAX_CUES = 20_000
MIN_PRECISION = 0.55
MIN_EVIDENCE = 2.0
# Fraction of its weight that a document retains once other cues fully explain it.
EXPLAINED_WEIGHT = 0.2
SEQUENCE_WORDS = 16

_FAMILY_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=100, coordinates=4)
_SEQUENCES_TYPE = "array<struct<tokens: array<string>, tags: array<boolean>>>"


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED
) -> DataFrame:
    """Sample `text` and `toxic` for up to `max_rows` labelled ids, reserving an eighth for toxic ids.

    Ids are sampled by hash. Null labels and ids are ignored, and conflicting labels resolve to
    toxic. If an id has several texts, the last in sort order is used.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    n_toxic = int(max_rows * TOXIC_SHARE)
    toxic, non_toxic = (
        doc_labels.where(col("toxic") == label).orderBy(xxhash64("doc_id")).limit(size)
        for label, size in ((True, n_toxic), (False, max_rows - n_toxic))
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(toxic.union(non_toxic)), "doc_id"
    )
    deduped_df = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return store(deduped_df, "labelled-sample")


def label_tokens(sample: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Split the texts from `sample_labelled` into short sequences of `tokens` with their `tags`.

    Cues are selected from the `max_cues` candidates that occur in the most toxic-labelled documents.
    """
    ship_package(sample.sparkSession)
    cues = _find_cues(sample, max_cues)

    @arrow_udf(_SEQUENCES_TYPE)
    def tag_sequences(texts: pa.Array, toxic: pa.Array) -> pa.Array:
        return map_chunks(partial(_tagged_sequences, cues), texts, toxic)

    return sample.select(inline(tag_sequences("text", "toxic")))


def _find_cues(sample: DataFrame, max_cues: int) -> np.ndarray:
    @arrow_udf("array<long>")
    def extract_candidates(texts: pa.Array) -> pa.Array:
        return map_chunks(_candidate_cues, texts)

    @arrow_udf("array<long>")
    def compute_signature(texts: pa.Array) -> pa.Array:
        return map_chunks(_FAMILY_SIMILARITY.sketch, texts).field("signature")

    cue = explode(array_distinct(extract_candidates("text"))).alias("cue")
    counts = sample.select("toxic", cue).groupBy("cue")
    counts = counts.agg(count_if("toxic").alias("n_toxic"), count("*").alias("n_all"))
    n_toxic = col("n_toxic")
    candidates = counts.where(
        (n_toxic >= MIN_EVIDENCE) & (n_toxic >= MIN_PRECISION * col("n_all"))
    )
    candidates = candidates.orderBy(n_toxic.desc(), "cue").limit(max_cues)

    toxic_docs = sample.where("toxic")
    minhashes = toxic_docs.select(
        "doc_id", explode(compute_signature("text")).alias("mark")
    ).toPandas()
    cluster_sizes = (
        minhashes.groupby("mark")["doc_id"]
        .transform("size")
        .groupby(minhashes["doc_id"])
        .max()
    )
    occurrences = (
        toxic_docs.select("doc_id", cue)
        .join(broadcast(candidates), "cue", "left_semi")
        .toPandas()
    )
    occurrences = occurrences.sort_values(["cue", "doc_id"])
    hashes, cue_indices = np.unique(
        occurrences["cue"].to_numpy(np.int64), return_inverse=True
    )
    doc_indices = cluster_sizes.index.get_indexer(occurrences["doc_id"])
    return hashes[
        _accept_greedily(cue_indices, doc_indices, 1 / cluster_sizes.to_numpy(float))
    ]


def _accept_greedily(
    cues: np.ndarray, doc_indices: np.ndarray, weights: np.ndarray
) -> list[int]:
    """Select cue indices greedily, given (cue, document) occurrences and per-document weights."""
    accepted, unexplained = [], np.ones(len(weights))
    while len(cues):
        effective_weights = weights * (
            EXPLAINED_WEIGHT + (1 - EXPLAINED_WEIGHT) * unexplained
        )
        evidence = np.bincount(cues, effective_weights[doc_indices])
        best_cue = int(evidence.argmax())
        if evidence[best_cue] >= MIN_EVIDENCE:
            accepted.append(best_cue)
            unexplained[doc_indices[cues == best_cue]] /= 4
        is_candidate = (cues != best_cue) & (evidence[cues] >= MIN_EVIDENCE)
        cues = cues[is_candidate]
        doc_indices = doc_indices[is_candidate]
    return accepted


def _candidate_cues(texts: pa.Array) -> pa.Array:
    words = Words.terms(texts)
    hashes = words.forms().T
    return to_list_array(hashes.ravel(), words.counts * hashes.shape[1])


def _tagged_sequences(cues: np.ndarray, texts: pa.Array, toxic: pa.Array) -> pa.Array:
    words = Words.terms(texts)
    tags = toxic.to_numpy(zero_copy_only=False)[words.text_of]
    tags[tags.copy()] = np.isin(words.forms().T[tags], cues).any(axis=1)
    starts = np.flatnonzero(
        concat_ranges(np.zeros_like(words.counts), words.counts) % SEQUENCE_WORDS == 0
    )
    sizes = np.diff(starts, append=len(words))
    sequences = to_struct_array(
        tokens=to_list_array(words.strings(), sizes), tags=to_list_array(tags, sizes)
    )
    return to_list_array(sequences, -(-words.counts // SEQUENCE_WORDS))
