"""A BM25 inverted index that finds all entries above a score threshold for a batch of queries.

Scores are normalized by each entry's self-score, so one threshold suits entries of any length.
The search is a vectorized block-max WAND: upper bounds per posting list, then per block of
adjacent entries, prune most postings, and only the remaining candidates (pivots) are fully scored.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p

from pledgebook.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    slice_by_budget,
    concat_ranges,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8
# Skip the lowest-impact (typically longest) posting lists while their cumulative maximum impact
# stays below this fraction of the threshold.
SKIPPED_SHARE = 0.25
CELLS_PER_STEP = 500_000

_ROUNDING_TOLERANCE = 1e-9


def build_weighted_postings(
    occurrences_df: DataFrame, n_entries: int, mean_length: float
) -> DataFrame:
    """Aggregate (`entry`, `term`) occurrences into postings with a normalized BM25 `impact`."""
    term_freq_df = occurrences_df.groupBy("entry", "term").agg(count("*").alias("tf"))
    doc_freq_df = term_freq_df.groupBy("term").agg(count("*").alias("df"))
    entry_window = Window.partitionBy("entry")
    tf, df = col("tf"), col("df")
    idf = log1p((n_entries - df + 0.5) / (df + 0.5))
    length_norm = K1 * (1 - B + B * F.sum(tf).over(entry_window) / mean_length)
    weighted_df = term_freq_df.join(doc_freq_df, "term").withColumn(
        "bm25", idf * tf * (K1 + 1) / (tf + length_norm)
    )
    impact = col("bm25") / F.sum("bm25").over(entry_window)
    return weighted_df.select("entry", "term", impact.alias("impact"))


class InvertedIndex:
    """In-memory block-max index over postings (zero-based `entry`, `term`, `impact`)."""

    def __init__(self, postings: pa.Table) -> None:
        entries = postings["entry"].to_numpy()
        impacts = postings["impact"].to_numpy()
        hashes, terms = np.unique(postings["term"].to_numpy(), return_inverse=True)
        list_max = np.zeros(len(hashes))
        np.maximum.at(list_max, terms, impacts)
        by_max_impact = np.argsort(list_max, kind="stable")
        self._vocabulary = pd.Index(hashes[by_max_impact])
        self._list_max = list_max[by_max_impact]
        terms = np.argsort(by_max_impact)[terms]

        by_entry = np.lexsort((terms, entries))
        self._entry_terms = terms[by_entry]
        self._entry_impacts = impacts[by_entry]
        self._entry_bounds = sizes_to_offsets(np.bincount(entries))

        by_term = np.lexsort((entries, terms))
        terms = terms[by_term]
        self._impacts = impacts[by_term]
        # A zone is a range of BLOCK_ENTRIES entries; `_seats` holds the offsets within each zone.
        zones, self._seats = np.divmod(entries[by_term], BLOCK_ENTRIES)
        block_starts = np.flatnonzero(change_mask(terms) | change_mask(zones))
        self._n_zones = zones.max() + 1
        self._block_zone = zones[block_starts]
        self._block_bounds = np.append(block_starts, len(terms))
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._list_bounds = sizes_to_offsets(np.bincount(terms[block_starts]))

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the internal term ID for each hash, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(hashes.view(np.int64))

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) with a score at or above the threshold.

        `queries` and `terms` are parallel arrays of query IDs and term IDs.
        """
        n_terms = len(self._list_max)
        query_term_keys = np.sort((queries * n_terms + terms)[terms >= 0])
        queries, terms = np.divmod(
            query_term_keys[change_mask(query_term_keys)], n_terms
        )
        n_blocks = self._list_bounds[terms + 1] - self._list_bounds[terms]
        costs = np.bincount(queries, n_blocks).astype(np.int64) + self._n_zones
        for batch in slice_by_budget(costs, CELLS_PER_STEP):
            batch_rows = slice(*queries.searchsorted([batch.start, batch.stop]))
            batch_queries = queries[batch_rows] - batch.start
            batch_terms = terms[batch_rows]
            candidate_queries, entries = self._pivots(
                batch_queries, batch_terms, batch.stop - batch.start, threshold
            )
            scores = self._scores(
                batch_queries * n_terms + batch_terms, candidate_queries, entries
            )
            for hit in np.flatnonzero(scores >= threshold - _ROUNDING_TOLERANCE):
                yield int(candidate_queries[hit]) + batch.start, int(
                    entries[hit]
                ), float(scores[hit])

    def _pivots(
        self, queries: np.ndarray, terms: np.ndarray, n_queries: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, entry) pairs whose upper bound reaches the threshold."""
        max_impacts = self._list_max[terms]
        upper_bounds = np.bincount(queries, max_impacts, n_queries)
        cumulative_bounds = (
            np.cumsum(max_impacts) - (np.cumsum(upper_bounds) - upper_bounds)[queries]
        )
        skip_mask = cumulative_bounds < SKIPPED_SHARE * threshold
        min_scores = (
            threshold
            - 2 * _ROUNDING_TOLERANCE
            - np.bincount(queries, max_impacts * skip_mask, n_queries)
        )
        scan_mask = (
            ~skip_mask & (upper_bounds >= threshold - 2 * _ROUNDING_TOLERANCE)[queries]
        )

        blocks, row_offsets = _expand_groups(
            self._list_bounds, terms[scan_mask], queries[scan_mask] * self._n_zones
        )
        cells = row_offsets + self._block_zone[blocks]
        upper_bounds = np.bincount(
            cells, self._block_max[blocks], n_queries * self._n_zones
        )
        is_candidate = upper_bounds >= np.repeat(min_scores, self._n_zones)
        candidate_queries, zones = np.divmod(
            np.flatnonzero(is_candidate), self._n_zones
        )

        scan_indices = np.flatnonzero(is_candidate[cells])
        row_offsets = (np.cumsum(is_candidate) - 1)[cells[scan_indices]] * BLOCK_ENTRIES
        postings, row_offsets = _expand_groups(
            self._block_bounds, blocks[scan_indices], row_offsets
        )
        entry_offsets = row_offsets + self._seats[postings]
        partial_scores = np.bincount(
            entry_offsets,
            self._impacts[postings],
            len(candidate_queries) * BLOCK_ENTRIES,
        )
        cell_indices, entry_offsets = np.nonzero(
            partial_scores.reshape(-1, BLOCK_ENTRIES)
            >= min_scores[candidate_queries, None]
        )
        return (
            candidate_queries[cell_indices],
            zones[cell_indices] * BLOCK_ENTRIES + entry_offsets,
        )

    def _scores(
        self,
        query_term_keys: np.ndarray,
        candidate_queries: np.ndarray,
        entries: np.ndarray,
    ) -> np.ndarray:
        postings, candidate_indices = _expand_groups(
            self._entry_bounds, entries, np.arange(len(entries))
        )
        lookup_keys = (
            candidate_queries[candidate_indices] * len(self._list_max)
            + self._entry_terms[postings]
        )
        in_query = query_term_keys.searchsorted(
            lookup_keys, "right"
        ) > query_term_keys.searchsorted(lookup_keys)
        return np.bincount(
            candidate_indices, self._entry_impacts[postings] * in_query, len(entries)
        )


def _expand_groups(
    offsets: np.ndarray, groups: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices of the given groups, with each group's tag repeated per member."""
    starts = offsets[groups]
    sizes = offsets[groups + 1] - starts
    return concat_ranges(starts, sizes), np.repeat(tags, sizes)
