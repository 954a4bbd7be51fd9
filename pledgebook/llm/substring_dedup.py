"""Remove duplicate substrings from a corpus, keeping the first occurrence of each.

Comparing all windows would shuffle one row per word. Recompression resolves most of them in bulk:
windows with a unique anchor symbol are new, and windows in a previously seen block are duplicates.
Only the rest are compared individually. Symbols and windows are matched only by aggregation, so
even a passage shared by a third of the corpus is combined map-side before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    sha2,
    struct,
    when,
)

from pledgebook.llm.arrays import (
    to_list_array,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from pledgebook.llm.cluster import ship_package, store
from pledgebook.llm.columns import (
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    split_words,
)
from pledgebook.llm.recompression import Spans, Windows, window_starts
from pledgebook.llm.tables import read_table
from pledgebook.llm.words import Words, iter_chunks, map_chunks, to_string_array

WINDOW_WORDS = 20

# A span packs a run of windows in one text: word offset in the high 32 bits, size in the low 32.
_OCCURRENCE_SCHEMA = "name long, check long, id long, span long, variant int"
_DEDUP_RESULT_SCHEMA = (
    "n_words long, n_removed long, kept_text string,"
    " removed_words array<struct<start: long, end: long>>"
)

SpanFinder = Callable[[Words, pa.RecordBatch], Iterable[Spans]]


def remove_duplicate_substrings(
    docs: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of `width` words that occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by word offset. Windows are evaluated on the original
    input and compared by 128-bit fingerprints. Adds `n_words`, `n_removed`, `kept_text` (with its
    original whitespace) and `removed_words` (the half-open ranges of removed words).

    A null text stays null and has no words. Rows with the same id and text count as one document
    and get the same result. Different texts with the same id are ordered by word offset, then by
    hash. A row with a null id cannot be ordered: it is left unchanged and affects no other row.
    Empty input returns an empty result. Task memory grows only with the longest text.
    """
    if width < 1:
        raise ValueError(f"a window needs at least one word, not {width}")
    ship_package(docs.sparkSession)
    key_col, symbols_col, verified_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "symbols", "verified")
    )
    doc_key = struct(
        col("doc_id").cast("long").alias("id"), F.hash("text").alias("variant")
    )
    keyed_docs = docs.withColumn(key_col, doc_key)

    def join_spans(
        rows: DataFrame, spans_by_text: DataFrame, output_col: str
    ) -> DataFrame:
        lookup_df = spans_by_text.select(struct("*").alias(output_col))
        return rows.join(lookup_df, col(key_col) == col(output_col)["text"], "left")

    parsed = _first_occurrences(
        keyed_docs.select(f"{key_col}.*", "text"), partial(_symbols, width)
    )
    is_block = col("check") != 0
    symbol_spans = (
        parsed.filter(is_block | (col("count") == 1))
        .groupBy("text")
        .agg(
            collect_list(when(is_block, col("span"))).alias("first_blocks"),
            collect_list(when(~is_block, col("span"))).alias("lone_anchors"),
        )
    )
    keyed_docs = join_spans(
        keyed_docs, store(symbol_spans, "revealed-symbols"), symbols_col
    )

    candidates = keyed_docs.select(
        f"{key_col}.*",
        "text",
        f"{symbols_col}.first_blocks",
        f"{symbols_col}.lone_anchors",
    )
    first_windows = _first_occurrences(candidates, partial(_undecided_windows, width))
    first_windows = first_windows.groupBy("text").agg(
        collect_list("span").alias("first_windows")
    )
    keyed_docs = join_spans(
        keyed_docs, store(first_windows, "first-windows"), verified_col
    )

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def deduplicate(texts: pa.Array, new_spans: pa.Array) -> pa.Array:
        return map_chunks(partial(_remove_duplicate_windows, width), texts, new_spans)

    span_lists = array(
        col(symbols_col)["lone_anchors"], col(verified_col)["first_windows"]
    )
    new_spans = when(col(key_col)["id"].isNotNull(), flatten(array_compact(span_lists)))
    return with_struct_fields(keyed_docs, deduplicate("text", new_spans)).drop(
        key_col, symbols_col, verified_col
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and remaining-text digest."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(concat_ws(" ", split_words(text_or_empty("kept_text"))), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _first_occurrences(texts: DataFrame, find_spans: SpanFinder) -> DataFrame:
    """Return the `count` and the first `text` and `span` of each distinct span from `find_spans`."""

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                rows = batch[chunk].filter(batch["id"][chunk].is_valid())
                words = Words.split(rows["text"])
                for spans in find_spans(words, rows) if len(words) else ():
                    yield _spans_to_batch(spans, words, rows)

    first = col("first")
    return (
        texts.mapInArrow(iter_occurrences, _OCCURRENCE_SCHEMA)
        .groupBy("name", "check")
        .agg(
            count("*").alias("count"),
            F.min(struct("id", "span", "variant")).alias("first"),
        )
        .withColumn(
            "text", struct(first["id"].alias("id"), first["variant"].alias("variant"))
        )
        .select("check", "count", "text", first["span"].alias("span"))
    )


def _spans_to_batch(spans: Spans, words: Words, rows: pa.RecordBatch) -> pa.RecordBatch:
    text_indices = words.text_of[spans.starts]
    return pa.record_batch(
        {
            "name": spans.names.view(np.int64),
            "check": spans.checks.view(np.int64),
            "id": rows["id"].take(text_indices),
            "span": (spans.starts - words.bounds[text_indices]) << 32 | spans.sizes,
            "variant": rows["variant"].take(text_indices),
        }
    )


def _symbols(width: int, words: Words, _: pa.RecordBatch) -> Iterable[Spans]:
    return Windows(words, width).blocks_and_anchors()


def _undecided_windows(
    width: int, words: Words, rows: pa.RecordBatch
) -> Iterable[Spans]:
    in_first_block = _window_start_mask(words, rows["first_blocks"])
    starts = np.flatnonzero(
        in_first_block & ~_window_start_mask(words, rows["lone_anchors"])
    )
    return [Windows(words, width).identify(starts, np.ones_like(starts))]


def _window_start_mask(words: Words, spans_by_text: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words that start a window in any of the spans."""
    spans = spans_by_text.flatten().to_numpy()
    text_offsets = np.repeat(
        words.bounds[:-1], spans_by_text.value_lengths().fill_null(0).to_numpy()
    )
    mask = np.zeros(len(words), bool)
    mask[concat_ranges(text_offsets + (spans >> 32), spans & 0xFFFFFFFF)] = True
    return mask


def _remove_duplicate_windows(
    width: int, texts: pa.Array, new_spans: pa.ListArray
) -> pa.Array:
    """Remove all windows not in `new_spans`. A text with a null span list is left unchanged."""
    words = Words.split(texts)
    windows = window_starts(words, width)
    is_eligible = new_spans.is_valid().to_numpy(zero_copy_only=False)[words.text_of]
    duplicate_starts = windows[
        (is_eligible & ~_window_start_mask(words, new_spans))[windows]
    ]
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + width] -= 1
    starts, ends = find_runs(np.cumsum(coverage_deltas[:-1]) > 0, words.text_of)

    text_indices = words.text_of[starts]
    next_word = np.append(words.starts, len(words.content))[ends]
    n_bytes = (
        np.minimum(next_word, words.text_bounds[text_indices + 1])
        - words.starts[starts]
    )
    content = np.delete(words.content, concat_ranges(words.starts[starts], n_bytes))

    def sum_by_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    deduped_texts = to_string_array(
        content, np.diff(words.text_bounds) - sum_by_text(n_bytes)
    )
    removed_ranges = to_struct_array(
        start=starts - words.bounds[text_indices], end=ends - words.bounds[text_indices]
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=sum_by_text(ends - starts),
        kept_text=pc.if_else(texts.is_valid(), deduped_texts, None),
        removed_words=to_list_array(removed_ranges, sum_by_text(None)),
    )
