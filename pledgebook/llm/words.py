"""Vectorized word tokenization over flat arrays, avoiding per-word Python loops in tasks."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pledgebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_byte_buffer,
    mix64,
    slice_by_budget,
    concat_ranges,
)

# Approximate bytes of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 1 << 20
STEM_BYTES = (4, 5, 6, 7)

_IS_WORD_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_BYTES = 48


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word i is `content[starts[i]:ends[i]]`, and text t spans the offsets `text_bounds[t:t + 2]`.
    """

    content: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalization."""
        content, text_bounds = to_byte_buffer(texts)
        return cls._runs(content, text_bounds, _byte_mask(content, _IS_WORD_BYTE))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Lowercase, then split on whitespace and ASCII, Latin-1 and general Unicode punctuation."""
        content, text_bounds = to_byte_buffer(pc.utf8_lower(texts))
        in_word = _byte_mask(content, _IS_TERM_BYTE)
        latin1_starts = np.flatnonzero(content == 0xC2)
        three_byte_starts = np.flatnonzero(content[:-2] == 0xE2)
        for punct_starts, width in (
            (latin1_starts, 2),
            (three_byte_starts[content[three_byte_starts + 1] == 0x80], 3),
        ):
            in_word.put(punct_starts[:, None] + np.arange(width), False, mode="clip")
        return cls._runs(content, text_bounds, in_word)

    @classmethod
    def whole(cls, words: pa.Array) -> "Words":
        """Treat each string as a single word."""
        content, bounds = to_byte_buffer(words)
        return cls(content, bounds, bounds[:-1], bounds[1:])

    @classmethod
    def _runs(
        cls, content: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:])
        return cls(content, text_bounds, starts, ends + 1)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts = self.starts
        sizes = self.ends - self.starts
        prefixes = self._eights[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        hashes = mix64(prefixes + sizes.astype(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            blocks = (
                self._eights[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            word_bytes = self.content[starts[i] : starts[i] + sizes[i]]
            hashes[i] = int.from_bytes(blake2b(word_bytes, digest_size=8).digest())
        return hashes

    def forms(self) -> np.ndarray:
        """Return a row of word hashes, plus a row of stem hashes per prefix length in `STEM_BYTES`.

        Words no longer than the stem length fall back to their full-word hash in that row.
        """
        word_hashes = self.hashes()
        prefixes = self._eights[self.starts]
        sizes = self.ends - self.starts
        stem_hashes = (
            np.where(sizes > n, mix64(prefixes & _LOW_BYTES[n]), word_hashes) + n
            for n in STEM_BYTES
        )
        return np.stack([word_hashes, *stem_hashes]).view(np.int64)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        sizes = self.ends - self.starts
        return to_string_array(self.content[concat_ranges(self.starts, sizes)], sizes)

    def characters_before(
        self, offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `content` to code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.content & 0xC0 == 0x80)
        text_starts = self.text_bounds[text_indices]
        n_continuations = np.searchsorted(
            continuation_offsets, offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return offsets - text_starts - n_continuations

    @cached_property
    def _eights(self) -> np.ndarray:
        """A sliding view of the eight bytes at each offset as a little-endian uint64."""
        padded = np.append(self.content, np.zeros(8, np.uint8))
        return np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))


class RollingHash:
    """A position-independent polynomial hash of any slice of a sequence, in O(1) per slice."""

    def __init__(self, hashes: np.ndarray, base: np.uint64 = GOLDEN_GAMMA) -> None:
        def compute_powers(factor: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))

        self._sums = np.append(
            np.uint64(0), np.cumsum(hashes * compute_powers(base)[:-1])
        )
        self._undo = compute_powers(pow(int(base), -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split a batch of texts into chunks of about `CHUNK_BYTES`."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def map_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_arrays: pa.Array
) -> pa.Array:
    """Apply `func` to each chunk of the batch and concatenate the per-text results."""
    chunks = list(iter_chunks(texts)) or [slice(0)]
    return pa.concat_arrays(
        [func(*(array[chunk] for array in (texts, *extra_arrays))) for chunk in chunks]
    )


def to_string_array(content: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a UTF-8 buffer into strings of the given byte lengths."""
    offsets = pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32))
    return pa.StringArray.from_buffers(len(sizes), offsets, pa.py_buffer(content))


def _byte_mask(content: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(content.data).translate(lookup_table), bool)
