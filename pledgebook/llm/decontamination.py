"""Find the training documents that contain items of a test set.

Every passage of every document is a query against a BM25 index of the items. This retrieves items
whose rare words occur close together, even if they were edited. Each candidate is then verified:
the passages must contain enough of the question or the answer in its original word order. The
index is broadcast, so the corpus is not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    concat,
    concat_ws,
    floor,
    get,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pledgebook.llm.arrays import sizes_to_offsets, to_list_array, concat_ranges
from pledgebook.llm.bm25 import InvertedIndex, build_weighted_postings
from pledgebook.llm.cluster import ship_package, store
from pledgebook.llm.columns import let, text_or_empty, with_struct_fields, split_words
from pledgebook.llm.tables import read_table
from pledgebook.llm.words import RollingHash, Words, map_chunks

# Longer items are split into several index entries. Passages are twice this long and overlap by
# half, so every entry that a text quotes is fully contained in one passage.
ENTRY_WORDS = 64
PHRASE_WORDS = 3
MAX_INDEX_WORDS = 1_000_000

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "item_id": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks an item.

    A passage must reach `min_score` of the item's BM25 score against itself. Then shared n-grams
    must cover `min_overlap` of the question or the answer, or of both with `needs_both`, and at
    least `min_words` words. Shorter items are too common to be evidence of contamination.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    min_words: int = 8
    needs_both: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.min_score <= 1:
            raise ValueError(
                f"min_score must be above 0 and at most 1, not {self.min_score}"
            )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Add `leaks`: the items (`item_id`, `question`, `answer`) a text leaks, highest score first.

    Each leak has a `score`, `question_overlap`, `answer_overlap` and `item_id`. Case and
    punctuation are ignored. A null or empty text has no leaks, and a null or empty question or
    answer has a null overlap. Duplicate items count once, and duplicate documents get the same
    result. An empty `docs_df` gives no rows, and an empty `items_df` gives no leaks. Each broadcast
    index holds at most about `max_index_words` words; a larger test set is sharded, and the corpus
    is searched once per shard.
    """
    ship_package(docs_df.sparkSession)
    docs_df = docs_df.withColumn("leaks", array().cast(from_arrow_type(_LEAKS_TYPE)))
    for shard_id, shard in enumerate(_iter_benchmark_parts(items_df, max_index_words)):
        docs_df = store(docs_df, "searched-documents") if shard_id else docs_df
        leaks = sort_array(
            concat("leaks", _search_leaks(docs_df.sparkSession, shard, rule)), asc=False
        )
        docs_df = docs_df.withColumn("leaks", leaks)
    return docs_df


def to_completion_tasks(items_df: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` and an `answer` (the last quarter of its words)."""

    def split_question_answer(words: Column) -> Column:
        n_question_words = size(words) - floor(size(words) / 4).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, 1, n_question_words)).alias("question"),
            concat_ws(" ", F.slice(words, n_question_words + 1, size(words))).alias(
                "answer"
            ),
        )

    return with_struct_fields(
        items_df, let(split_words(text_or_empty()), split_question_answer)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-scoring leak."""
    items_df = to_completion_tasks(read_table(spark, data_dir, "benchmark"))
    leaks_df = find_leaks(read_table(spark, data_dir, "documents"), items_df)
    return leaks_df.withColumn("best", get("leaks", 0)).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        *("best.item_id", "best.score", "best.question_overlap", "best.answer_overlap"),
    )


class _IndexedBenchmark:
    """Benchmark items and their inverted index, held in memory on the executors."""

    def __init__(self, items: pa.Table, postings: pa.Table) -> None:
        self._items = items.sort_by("item").combine_chunks()
        self._entry_bounds = sizes_to_offsets(self._items["n_entries"].to_numpy())
        item_indices = (
            self._items["item"].to_numpy().searchsorted(postings["item"].to_numpy())
        )
        entry_ids = self._entry_bounds[item_indices] + postings["piece"].to_numpy()
        self._index = InvertedIndex(postings.append_column("entry", [entry_ids]))

    def leaks(self, texts: pa.Array, rule: LeakRule) -> pa.Array:
        words = Words.terms(texts)
        hashes = words.hashes()
        n_passages = np.maximum(-(-words.counts // ENTRY_WORDS) - 1, words.counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), n_passages)
        starts = words.bounds[text_indices] + ENTRY_WORDS * concat_ranges(
            np.zeros_like(n_passages), n_passages
        )
        sizes = np.minimum(2 * ENTRY_WORDS, words.bounds[text_indices + 1] - starts)
        passage_ids = np.repeat(np.arange(len(starts)), sizes)
        term_ids = self._index.term_numbers(hashes)[concat_ranges(starts, sizes)]

        candidates = defaultdict(list)
        for passage_id, entry_id, score in self._index.search(
            passage_ids, term_ids, rule.min_score
        ):
            item_index = self._entry_bounds.searchsorted(entry_id, "right") - 1
            candidates[text_indices[passage_id], item_index].append((passage_id, score))
        leaks = [[] for _ in range(len(texts))]
        for (text_index, item_index), hits in candidates.items():
            hit_passages, scores = map(list, zip(*hits, strict=True))
            passage_hashes = hashes[
                np.unique(concat_ranges(starts[hit_passages], sizes[hit_passages]))
            ]
            if overlaps := self._verified(item_index, passage_hashes, rule):
                item_id = self._items["item_id"][item_index].as_py()
                leaks[text_index].append((round(max(scores), 6), *overlaps, item_id))
        return pa.array(leaks, _LEAKS_TYPE)

    def _verified(
        self, item_index: int, passage_hashes: np.ndarray, rule: LeakRule
    ) -> list[float | None] | None:
        """Return the question and answer overlaps with the passages, or None if they fail `rule`."""
        fields = [
            self._items[name][item_index].values.to_numpy()
            for name in ("question", "answer")
        ]
        covered_counts = [
            _count_covered_words(field.view(np.uint64), passage_hashes)
            for field in fields
        ]
        overlaps = [
            n / len(field) if len(field) else None
            for n, field in zip(covered_counts, fields)
        ]
        meets_threshold = [
            overlap >= rule.min_overlap for overlap in overlaps if overlap is not None
        ]
        has_enough_overlap = (
            all(meets_threshold) if rule.needs_both else any(meets_threshold)
        )
        return (
            overlaps
            if has_enough_overlap and sum(covered_counts) >= rule.min_words
            else None
        )


def _count_covered_words(field_hashes: np.ndarray, passage_hashes: np.ndarray) -> int:
    """Count the words of a question or answer covered by n-grams shared with the passages."""
    ngram_size = min(PHRASE_WORDS, len(field_hashes))

    def hash_ngrams(hashes: np.ndarray) -> np.ndarray:
        starts = np.arange(len(hashes) - ngram_size + 1)
        return RollingHash(hashes).of(starts, starts + ngram_size)

    match_starts = np.flatnonzero(
        np.isin(hash_ngrams(field_hashes), hash_ngrams(passage_hashes))
    )
    return len(np.unique(match_starts[:, None] + np.arange(ngram_size)))


def _iter_benchmark_parts(
    items_df: DataFrame, max_index_words: int
) -> Iterator[_IndexedBenchmark]:
    """Compute term weights over all items, then collect one size-bounded shard at a time."""

    @arrow_udf("array<long>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return map_chunks(_term_hashes, texts)

    words = concat("question", "answer")
    items_df = items_df.select(
        col("item_id").cast("long"),
        *(hash_terms(name).alias(name) for name in ("question", "answer")),
    )
    index_cols = {
        "item": monotonically_increasing_id(),
        "n_entries": ceil(size(words) / ENTRY_WORDS),
    }
    items_df = store(items_df.distinct().withColumns(index_cols), "test-items")
    n_entries, n_words = items_df.agg(F.sum("n_entries"), F.sum(size(words))).first()
    if not n_words:
        return
    exploded_df = items_df.select(
        "item", "n_entries", size(words).alias("n"), posexplode(words)
    )
    entry_offset = floor(col("pos") * col("n_entries") / col("n")).alias("piece")
    occurrences_df = exploded_df.select(
        struct("item", entry_offset).alias("entry"), col("col").alias("term")
    )
    postings_df = build_weighted_postings(
        occurrences_df, n_entries, n_words / n_entries
    )
    postings_df = store(
        postings_df.select("entry.*", "term", "impact"), "test-postings"
    )
    n_shards = -(-n_words // max_index_words)
    for shard_id in range(n_shards):
        in_shard = pmod(xxhash64("item"), n_shards) == shard_id
        if shard_postings := postings_df.where(in_shard).toArrow():
            yield _IndexedBenchmark(items_df.where(in_shard).toArrow(), shard_postings)


def _term_hashes(texts: pa.Array) -> pa.Array:
    words = Words.terms(texts)
    return to_list_array(words.hashes().view(np.int64), words.counts)


def _search_leaks(
    spark: SparkSession, shard: _IndexedBenchmark, rule: LeakRule
) -> Column:
    broadcast_shard = spark.sparkContext.broadcast(shard)

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return map_chunks(lambda chunk: broadcast_shard.value.leaks(chunk, rule), texts)

    # Mark the UDF nondeterministic so that filtering on its result does not run the search twice.
    return detect_leaks.asNondeterministic()("text")
