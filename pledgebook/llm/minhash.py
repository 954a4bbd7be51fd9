"""Text shingling, MinHash signatures and near-duplicate search within a tile."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import accumulate, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pledgebook.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    to_list_array,
    mix64,
    concat_ranges,
    to_struct_array,
)
from pledgebook.llm.words import RollingHash, Words

Sizes = TypeVar("Sizes", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection by the Jaccard similarity of shingle sets.

    Texts are near duplicates if their similarity is at least `min_percent`. A pair exactly at that
    threshold is missed with a probability of at most `miss_rate`, and more similar pairs far less
    often. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(f"no pairs can be found reliably with {self}")

    @cached_property
    def min_matches(self) -> int:
        """The number of signature positions that must match before two sets are compared."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )

    @property
    def prefix_size(self) -> int:
        """The prefix length within which two signatures with enough matches must share one."""
        return self.coordinates - self.min_matches + 1

    def holds(
        self, intersection_size: Sizes, left_size: Sizes, right_size: Sizes
    ) -> Sizes:
        """Return whether sets with these sizes and this intersection meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted, distinct shingle hashes.

        A non-empty text with fewer than `shingle_words` words is a single shingle.
        """
        words = Words.split(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        text_indices = words.text_of[starts]
        ends = np.minimum(starts + self.shingle_words, words.bounds[text_indices + 1])
        hashes = RollingHash(words.hashes()).of(starts, ends).view(np.int64)
        for start, end in pairwise(sizes_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        distinct_mask = change_mask(hashes) | change_mask(text_indices)
        return to_list_array(
            hashes[distinct_mask],
            np.bincount(text_indices[distinct_mask], minlength=len(texts)),
        )

    def sketch(
        self, texts: pa.Array, fields: Sequence[str] = ("signature",)
    ) -> pa.StructArray:
        """Return the requested `fields` per text: `shingles`, `n_shingles`, `digest`, `signature`.

        Each signature element is a hash of its position and the MinHash value at that position.
        """
        shingles = self.shingles(texts)
        hashes, offsets = _flatten_lists(shingles)
        hashes, sizes = hashes.view(np.uint64), np.diff(offsets)
        seeds = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        min_hashes = [
            np.minimum.reduceat(hashes * seed, offsets[:-1][sizes > 0])
            for seed in seeds
        ]
        signatures = mix64(np.stack(min_hashes, axis=1) + seeds).view(np.int64)
        digests = [
            blake2b(hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        field_arrays = {
            "shingles": shingles,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "signature": to_list_array(
                signatures.ravel(), (sizes > 0) * self.coordinates
            ),
        }
        return to_struct_array(**{field: field_arrays[field] for field in fields})

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges that connect the labels of all near duplicates between a tile's two sides.

        For each probe, the posting lists of its prefix are merged to find candidates. The longer
        lists are not scanned, only checked for those candidates. Sets already connected to the
        probe are skipped, so there are fewer edges than sets.
        """
        labels = tile["label"].to_numpy().copy()
        is_probe = tile["probes"].to_numpy()
        is_indexed = tile["indexed"].to_numpy()
        signatures = _flatten_lists(tile["signature"])[0].reshape(-1, self.coordinates)
        prefixes, prefix_offsets = _flatten_lists(tile["prefix"])
        order = np.argsort(prefixes)
        index_keys, postings = (
            prefixes[order],
            np.arange(len(tile)).repeat(np.diff(prefix_offsets))[order],
        )
        index_keys, postings = (
            index_keys[is_indexed[postings]],
            postings[is_indexed[postings]],
        )
        list_starts, list_ends = (
            index_keys.searchsorted(prefixes, side) for side in ("left", "right")
        )
        sets = _ShingleSets(*_flatten_lists(tile["shingles"]))
        edges = []
        is_unprobed = np.ones(len(tile), bool)
        for probe in np.flatnonzero(is_probe):
            is_unprobed[probe] = False
            prefix_slice = slice(*prefix_offsets[probe : probe + 2])
            hits = postings[
                concat_ranges(
                    list_starts[prefix_slice],
                    list_ends[prefix_slice] - list_starts[prefix_slice],
                )
            ]
            hits = np.bincount(hits, minlength=len(tile)) > 0
            candidates = np.flatnonzero(hits & is_unprobed & (labels != labels[probe]))
            match_counts = (signatures[candidates] == signatures[probe]).sum(axis=1)
            candidates = candidates[match_counts >= self.min_matches]
            intersection_sizes = sets.shared(probe, candidates)
            duplicates = candidates[
                self.holds(
                    intersection_sizes, sets.sizes[probe], sets.sizes[candidates]
                )
            ]
            labels_to_merge = np.unique(labels[duplicates])
            edges += [(labels[probe], label) for label in labels_to_merge]
            labels[np.isin(labels, labels_to_merge)] = labels[probe]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": src, "other": dst})


class _ShingleSets:
    """Shingle sets encoded as dense ids, so that one can be intersected with many at once."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        unique_shingles, self._numbers = np.unique(shingles, return_inverse=True)
        self._holder = np.full(len(unique_shingles), -1, np.int32)
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)

    def shared(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        self._holder[self._numbers[self._starts[probe] :][: self.sizes[probe]]] = probe
        shingle_ids = self._numbers[
            concat_ranges(self._starts[candidates], self.sizes[candidates])
        ]
        return np.add.reduceat(
            self._holder[shingle_ids] == probe,
            sizes_to_offsets(self.sizes[candidates])[:-1],
        )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
