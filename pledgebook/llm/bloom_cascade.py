"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level encodes the members. The second encodes the non-members that pass the first, the
third the members that pass the second, and so on until a level has no false positives. A key is a
member if it passes an odd number of levels. Keys are 16-byte digests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or

from pledgebook.llm.arrays import binary_to_matrix, mix64
from pledgebook.llm.cluster import ship_package, store

BITS_PER_KEY = 12
NUM_PROBES = 8
MAX_CASCADE_BYTES = 256 << 20


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade, with each level's bit array stored as 64-bit words."""

    levels: tuple[np.ndarray, ...]

    def contains(self, digests: pa.Array) -> np.ndarray:
        """Test each key for membership. Keys outside the universe may be false positives."""
        keys = binary_to_matrix(digests, np.uint64, 2)
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            candidates = candidates[_might_contain(keys[candidates], bits, level)]
            is_member[candidates] = level % 2 == 0
        return is_member


def estimate_cascade_bytes(members_df: DataFrame, universe_df: DataFrame) -> int:
    """Estimate the cascade size: about 1.5 bytes per member plus 1 byte per 200 non-members."""
    n_members, n_keys = (
        df.agg(approx_count_distinct("key")).first()[0]
        for df in (members_df, universe_df)
    )
    false_positive_rate = (1 - math.exp(-NUM_PROBES / BITS_PER_KEY)) ** NUM_PROBES
    return math.ceil((n_members + false_positive_rate * n_keys) * BITS_PER_KEY / 8)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade separating the `key` values in `members_df` from the rest of `universe_df`.

    The universe is scanned once, and only the keys that pass the first level are shuffled. Raises
    `ValueError` before collecting a level that would make the cascade exceed `max_bytes`.
    """
    ship_package(members_df.sparkSession)
    members_df = store(members_df.select("key").distinct(), "cascade-members")
    include_df = members_df
    exclude_df = universe_df.select("key")
    levels = []
    while n_keys := include_df.count():
        n_words = -(-n_keys * BITS_PER_KEY // 64)
        if 8 * (n_words + sum(map(len, levels))) > max_bytes:
            raise ValueError(
                f"the cascade needs over {max_bytes} bytes; judge the corpus in parts"
            )
        bits = _build_bloom_filter(include_df, n_words, len(levels))
        false_positives_df = _filter_by_bloom(exclude_df, bits, len(levels))
        if not levels:
            false_positives_df = false_positives_df.distinct().join(
                members_df, "key", "left_anti"
            )
        levels.append(bits)
        include_df, exclude_df = store(false_positives_df, "cascade-level"), include_df
    return BloomCascade(tuple(levels))


def _build_bloom_filter(keys_df: DataFrame, n_words: int, level: int) -> np.ndarray:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, mask in _probe_positions(
                binary_to_matrix(batch["key"], np.uint64, 2), n_words, level
            ):
                yield pa.record_batch({"word": word, "bits": mask.view(np.int64)})

    masks_by_word = keys_df.mapInArrow(emit_bit_masks, "word long, bits long").groupBy(
        "word"
    )
    nonzero_words = masks_by_word.agg(bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(n_words, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bits.view(np.uint64)


def _filter_by_bloom(keys_df: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    broadcast_bits = keys_df.sparkSession.sparkContext.broadcast(bits)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_matrix = binary_to_matrix(batch["key"], np.uint64, 2)
            yield batch.filter(_might_contain(key_matrix, broadcast_bits.value, level))

    return keys_df.mapInArrow(filter_batches, "key binary")


def _might_contain(keys: np.ndarray, bits: np.ndarray, level: int) -> np.ndarray:
    return np.all(
        [bits[word] & mask for word, mask in _probe_positions(keys, len(bits), level)],
        axis=0,
    )


def _probe_positions(
    keys: np.ndarray, n_words: int, level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for seed in range(level * NUM_PROBES, (level + 1) * NUM_PROBES):
        hashes = mix64(mix64(keys[:, 0] + seed) ^ keys[:, 1])
        yield ((hashes >> 6) % n_words).astype(np.int64), np.uint64(1) << (hashes & 63)
