"""Tag toxic spans with a conditional random field (CRF) and score documents for toxicity."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    arrow_udf,
    col,
    count,
    count_if,
    crc32,
    exp,
    least,
    lit,
    xxhash64,
)

from pledgebook.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    to_list_array,
    find_runs,
    to_struct_array,
)
from pledgebook.llm.cluster import ship_package, store
from pledgebook.llm.columns import with_struct_fields
from pledgebook.llm.crf import Crf, fit_crf
from pledgebook.llm.tables import read_table
from pledgebook.llm.token_labels import label_tokens, sample_labelled
from pledgebook.llm.words import Words, map_chunks

MAX_SEQUENCES = 20_000
PASSAGE_WORDS = 256
# Toxic tokens beyond this count in a single passage add no further signal.
PEAK_CAP = 5.0
SPAN_THRESHOLD = 0.5
DOCUMENT_THRESHOLD = 0.3
CALIBRATION_L2_PENALTY = 0.2
NEWTON_STEPS = 200

_TAG_RESULT_SCHEMA = (
    "peak double, spans array<struct<start: long, end: long, chance: double>>"
)


class Calibration(NamedTuple):
    """Logistic calibration: the log odds of toxicity are `intercept + slope * min(peak, PEAK_CAP)`.

    With the defaults, a single token with toxicity probability 1 makes a text likely to be toxic.
    """

    intercept: float = -4.0
    slope: float = 5.0


def fit_tagger(sequences: DataFrame, max_sequences: int = MAX_SEQUENCES) -> Crf:
    """Fit the CRF on sentence-length rows of `tokens`, with one boolean per token in `tags`.

    Collects a hash-based sample of at most `max_sequences` rows, with a third of that limit
    reserved for rows containing a toxic token. Rows whose arrays differ in length or contain nulls
    are ignored. If the training data has no toxic tokens, the CRF predicts none.
    """
    tokens, tags = col("tokens"), col("tags")
    is_valid = (F.size(array_compact(tokens)) == F.size(tags)) & (
        F.size(array_compact(tags)) == F.size(tokens)
    )
    valid_sequences = store(sequences.select(tokens, tags), "tagged-sequences").filter(
        is_valid
    )
    toxic, non_toxic = (
        valid_sequences.filter(array_contains(tags, True) == label)
        .orderBy(xxhash64(tokens))
        .limit(size)
        for label, size in ((True, max_sequences // 3), (False, max_sequences * 2 // 3))
    )
    sample = toxic.union(non_toxic).toArrow()
    words = Words.whole(
        pc.utf8_lower(pc.list_flatten(sample["tokens"]).combine_chunks())
    )
    sequence_ids = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["tags"]).to_numpy()
    )
    return fit_crf(
        words, change_mask(sequence_ids), pc.list_flatten(sample["tags"]).to_numpy()
    )


def fit_calibration(labelled: DataFrame, tagger: Crf) -> Calibration:
    """Fit the mapping from peak to toxicity probability on rows of `text` and `toxic`.

    Uses logistic regression, L2-regularized towards the default calibration. Only document counts
    per peak, rounded to two decimals, are collected to the driver.
    """
    scored = score_toxicity(labelled.filter(col("toxic").isNotNull()), tagger)
    counts = scored.groupBy(F.round(_capped_peak(), 2)).agg(
        count("*"), count_if("toxic")
    )
    peaks, n_texts, n_toxic = np.array(sorted(counts.collect())).reshape(-1, 3).T
    features = np.stack([np.ones_like(peaks), peaks])
    prior = np.array(Calibration())
    weights = prior
    for _ in range(NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-weights @ features))
        gradient = features @ (n_toxic - n_texts * probs) - CALIBRATION_L2_PENALTY * (
            weights - prior
        )
        hessian = (features * n_texts * probs * (1 - probs)) @ features.T
        step = np.linalg.solve(hessian + CALIBRATION_L2_PENALTY * np.eye(2), gradient)
        # Damp the Newton step so log odds change by at most 1, which prevents overshooting.
        weights = weights + step / (1 + abs(step @ features).max(initial=0))
    return Calibration(*weights.round(4).tolist())


def score_toxicity(
    docs: DataFrame, tagger: Crf, calibration: Calibration = Calibration()
) -> DataFrame:
    """Add the toxic `spans`, the `peak` and a `score` from 0 to 1, computed over the full text.

    A span is a run of tokens that each reach `SPAN_THRESHOLD`, given as half-open code point
    offsets with the maximum token probability in `chance`. The peak is the highest expected number
    of toxic tokens in any sliding window of `PASSAGE_WORDS`, so a long text neither dilutes a toxic
    passage nor accumulates a high score from harmless words. A null or empty text has no spans and
    a peak of 0. Results depend only on the text, so duplicate rows get the same result. Empty input
    returns an empty DataFrame.
    """
    ship_package(docs.sparkSession)
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    @arrow_udf(_TAG_RESULT_SCHEMA)
    def tag_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(partial(_tag_texts, broadcast_tagger.value), texts)

    # Mark the UDF nondeterministic so a filter on the score does not make Spark evaluate it twice.
    tagged = with_struct_fields(docs, tag_udf.asNondeterministic()("text"))
    log_odds = calibration.intercept + calibration.slope * _capped_peak()
    return tagged.withColumn("score", 1 / (1 + exp(-log_odds)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a CRF with a quarter of the document ids held out, then score all documents."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = sample_labelled(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    tagger = fit_tagger(label_tokens(sample))
    return score_toxicity(docs, tagger, fit_calibration(sample, tagger)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DOCUMENT_THRESHOLD).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"),
    )


def _capped_peak() -> Column:
    return least("peak", lit(PEAK_CAP))


def _tag_texts(tagger: Crf, texts: pa.Array) -> pa.Array:
    words = Words.terms(texts)
    probs = tagger.marginals(words, change_mask(words.text_of)).round(6)
    is_toxic = probs >= SPAN_THRESHOLD
    starts, ends = find_runs(is_toxic, words.text_of)
    text_indices = words.text_of[starts]
    char_starts, char_ends = words.characters_before(
        np.stack([words.starts[starts], words.ends[ends - 1]]), text_indices
    )
    max_probs = np.maximum.reduceat(
        probs[is_toxic], sizes_to_offsets(ends - starts)[:-1]
    )
    spans = to_struct_array(start=char_starts, end=char_ends, chance=max_probs)

    prefix_sums = np.append(0, np.cumsum(probs))
    text_ends = words.bounds[words.text_of + 1]
    passage_ends = np.minimum(np.arange(len(words)) + PASSAGE_WORDS, text_ends)
    peaks = np.zeros(len(texts))
    np.maximum.at(peaks, words.text_of, prefix_sums[passage_ends] - prefix_sums[:-1])
    return to_struct_array(
        peak=peaks.round(6),
        spans=to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
    )
