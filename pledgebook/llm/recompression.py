"""Parse texts by recompression, so that identical passages get the same interior symbols.

Each phase compresses every run of a repeated symbol, then partitions the symbols into left and
right sets and compresses every left-right pair. A symbol's name is a hash of its content, so all
tasks agree on it without a shared dictionary. Each symbol tracks its context: the range of words
that determines it, so any text containing those words has the same symbol at the same position.
"""

from dataclasses import dataclass

import numpy as np

from pledgebook.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    change_mask,
    mix64,
    concat_ranges,
)
from pledgebook.llm.words import RollingHash, Words

# Each phase leaves three quarters of the symbols, so final symbols cover about forty words each.
PHASES = 13

_NO_ANCHOR = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Spans:
    """Runs of `sizes` windows beginning at word offsets `starts`, each with a 128-bit fingerprint."""

    names: np.ndarray
    checks: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Symbols:
    """A parsed sequence: each symbol's hash, starting word offset and context bounds."""

    names: np.ndarray
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in vars(self).values()))


class Windows:
    """All sliding windows of `width` words in a batch of texts, indexed by starting word offset."""

    def __init__(self, words: Words, width: int) -> None:
        self._words, self._width = words, width
        self._hashes = words.hashes()
        self._prints = RollingHash(self._hashes), RollingHash(
            mix64(self._hashes), MIX_MULTIPLIERS[0]
        )
        self._opens_text = change_mask(words.text_of)

    def identify(self, starts: np.ndarray, sizes: np.ndarray) -> Spans:
        """Fingerprint each run of windows over all its words. The check hash is never 0."""
        hashes, checks = (
            hasher.of(starts, starts + sizes + self._width - 1)
            for hasher in self._prints
        )
        return Spans(hashes, checks | 1, starts, sizes)

    def blocks_and_anchors(self) -> tuple[Spans, Spans]:
        """Group the windows by block and by anchor, so identical passages mostly group the same way.

        A block holds the windows that start in one final-phase symbol. Equal blocks hold equal
        windows. A window's anchor is the highest-level symbol with a short context inside it. Equal
        windows have equal anchors, so the windows of a unique anchor are also unique.
        """
        positions = np.arange(len(self._words), dtype=np.int32)
        symbols = Symbols(self._hashes, positions, positions, positions + 1)
        levels = []
        for level in range(PHASES):
            symbols, is_new = self._name_pairs(self._name_runs(symbols), level)
            is_short = symbols.highs - symbols.lows <= self._width // 2
            levels.append(symbols[np.flatnonzero(is_new & is_short)])
        return self._blocks(symbols.starts), self._anchors(levels)

    def _name_runs(self, symbols: Symbols) -> Symbols:
        run_starts = np.flatnonzero(
            change_mask(symbols.names) | self._opens_text[symbols.starts]
        )
        run_ends = np.append(run_starts[1:], len(symbols.names))
        hashes = symbols.names[run_starts]
        starts = symbols.starts[run_starts]
        repeated = np.flatnonzero(run_ends - run_starts > 1)
        lengths = (run_ends[repeated] - run_starts[repeated]).astype(np.uint64)
        hashes[repeated] = mix64(hashes[repeated] + lengths * GOLDEN_GAMMA)

        # One extra word of context usually fixes a run's boundary. Otherwise use the adjacent symbol.
        ends = _next(starts, len(self._hashes))
        lows = np.minimum(symbols.lows[run_starts], starts - 1)
        highs = np.maximum(symbols.highs[run_ends - 1], ends + 1)
        first_word = self._hashes[starts]
        last_word = self._hashes[ends - 1]
        ambiguous = np.flatnonzero(last_word[1:] == last_word[:-1]) + 1
        lows[ambiguous] = symbols.lows[run_starts[ambiguous] - 1]
        ambiguous = np.flatnonzero(first_word[1:] == first_word[:-1])
        highs[ambiguous] = symbols.highs[run_ends[ambiguous]]
        return Symbols(hashes, starts, lows, highs)

    def _name_pairs(self, symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
        is_left = symbols.names & (1 << level) != 0
        is_second = (
            _previous(is_left, False) & ~is_left & ~self._opens_text[symbols.starts]
        )
        lows = np.where(is_left, symbols.lows, _previous(symbols.lows, -1))
        highs = np.where(
            is_left, _next(symbols.highs, len(self._hashes) + 1), symbols.highs
        )
        first_idx = np.flatnonzero(~is_second)
        second_idx = np.flatnonzero(is_second)
        merged = Symbols(symbols.names, symbols.starts, lows, highs)[first_idx]
        is_pair = _next(is_second, False)[first_idx]
        merged.names[is_pair] = mix64(
            symbols.names[second_idx - 1] * GOLDEN_GAMMA + symbols.names[second_idx]
        )
        return merged, is_pair

    def _blocks(self, starts: np.ndarray) -> Spans:
        text_ends = self._words.bounds[self._words.text_of[starts] + 1]
        sizes = (
            np.minimum(_next(starts, len(self._words)), text_ends - self._width + 1)
            - starts
        )
        return self.identify(starts[sizes > 0], sizes[sizes > 0])

    def _anchors(self, levels: list[Symbols]) -> Spans:
        columns = zip(*(vars(level).values() for level in levels), strict=True)
        symbols = Symbols(*map(np.concatenate, columns))
        depths = np.arange(PHASES, 0, -1, np.int64).repeat(
            [len(level.names) for level in levels]
        )
        indices = np.arange(len(depths), dtype=np.uint64)
        ranks = depths.astype(np.uint64) << 56 | symbols.names >> 40 << 32 | indices

        windows = window_starts(self._words, self._width)
        min_ranks = self._best_inside(ranks, symbols)[windows]
        run_starts = np.flatnonzero(change_mask(min_ranks))
        sizes = np.diff(run_starts, append=len(min_ranks))
        # Two runs of windows can share an anchor. Deduplicate it so that it is counted once.
        ranks, first_runs = np.unique(min_ranks[run_starts], return_index=True)
        first_runs = first_runs[ranks != _NO_ANCHOR]
        anchors = symbols[min_ranks[run_starts[first_runs]] & 0xFFFFFFFF]
        hashes = self._prints[0].of(anchors.lows, anchors.highs) ^ anchors.names

        # A window with no eligible symbol, e.g. inside a long run of one word, is its own anchor.
        unanchored = windows[min_ranks == _NO_ANCHOR]
        hashes = np.append(
            hashes, self._prints[0].of(unanchored, unanchored + self._width)
        )
        starts = np.append(windows[run_starts[first_runs]], unanchored)
        sizes = np.append(sizes[first_runs], np.ones_like(unanchored))
        return Spans(hashes, np.zeros_like(hashes), starts, sizes)

    def _best_inside(self, ranks: np.ndarray, symbols: Symbols) -> np.ndarray:
        """Return, for each window, the minimum rank of the symbols whose context lies within it.

        The windows containing a context form two overlapping ranges of the same fixed length, so
        marking where both end reduces the problem to a sliding minimum.
        """
        max_context = self._width // 2
        min_ranks = np.full(len(self._words) + 2 * self._width + 2, _NO_ANCHOR)
        np.minimum.at(min_ranks, symbols.lows + self._width, ranks)
        np.minimum.at(min_ranks, symbols.highs - max_context + self._width, ranks)
        covered = 1
        range_length = self._width - max_context + 1
        while covered < range_length:
            step = min(covered, range_length - covered)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            covered = covered + step
        return min_ranks[self._width :]


def window_starts(words: Words, width: int) -> np.ndarray:
    """Return the starting word offset of every window that fits within a single text."""
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))


def _previous(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([np.array([fill_value], values.dtype), values])[:-1]


def _next(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([values, np.array([fill_value], values.dtype)])[1:]
