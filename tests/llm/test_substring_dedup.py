"""Tests for substring deduplication against a brute-force comparison of all word windows."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from pledgebook.llm.recompression import Windows, window_starts
from pledgebook.llm.substring_dedup import remove_duplicate_substrings
from pledgebook.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_random_text,
    collect_records,
    words_in,
)


def generate_adversarial_texts(seed, n_texts):
    """Build texts from slices of runs, periodic patterns and shared passages, mostly over a 2-5 word vocabulary."""
    rng = random.Random(seed)
    alphabet = "abcde"[: 2 + seed % 4]
    passages = [rng.choices(alphabet, k=90) for _ in range(3)] + [
        make_random_text(seed, 90).split()
    ]
    passages += [["a"] * 90, ["a", "b"] * 45, ["a", "a", "b"] * 30]

    def sample_slice():
        start = rng.randrange(60)
        return rng.choice(passages)[start : start + rng.randint(1, 45)]

    return [
        " ".join(sum((sample_slice() for _ in range(rng.randint(0, 5))), []))
        for _ in range(n_texts)
    ]


def reference_removals(texts, width):
    seen = set()
    for words in map(words_in, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        yield words, removed_positions


def build_blocks_and_anchors(texts, width):
    words = Words.split(pa.array(texts, pa.string()))
    return words, *Windows(words, width).blocks_and_anchors()


@pytest.mark.parametrize("width", [1, 8, 9, 20, 50])
def test_windows_with_unique_anchor_are_unique(width):
    for seed in range(150):
        words, blocks, anchors = build_blocks_and_anchors(
            ["a", *generate_adversarial_texts(seed, 2 + seed % 9)], width
        )
        flat_words = words.strings().to_pylist()
        window_counts = Counter(
            tuple(flat_words[pos : pos + width]) for pos in window_starts(words, width)
        )
        anchor_counts = Counter(anchors.names)
        assert blocks.sizes.sum() == window_counts.total()
        for name, start, size in zip(
            anchors.names, anchors.starts, anchors.sizes, strict=True
        ):
            counts = [
                window_counts[tuple(flat_words[pos : pos + width])]
                for pos in range(start, start + size)
            ]
            assert anchor_counts[name] > 1 or set(counts) == {1}


def test_few_anchors_and_blocks_cover_nearly_all_windows():
    passage = make_random_text(1, 20_000)
    _, blocks, anchors = build_blocks_and_anchors([passage], 20)
    assert len(anchors.names) < 20_000 / 7 and anchors.sizes.sum() > 0.99 * 20_000
    _, embedded_blocks, _ = build_blocks_and_anchors(
        [
            make_random_text(2, 50),
            f"{make_random_text(3, 77)} {passage} {make_random_text(4, 5)}",
        ],
        20,
    )
    assert len(blocks.names) < 20_000 / 30
    assert len(set(blocks.names) - set(embedded_blocks.names)) < 10


@pytest.mark.parametrize("width", [6, 20])
def test_removed_spans_match_reference(spark, width):
    long_text = make_random_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 40, 1),
        make_random_text(1, 19),
        make_random_text(1, 20),
        "a " * 5000,
    ]
    texts += [
        text for seed in range(8) for text in generate_adversarial_texts(seed, 40)
    ]
    rows = collect_records(
        remove_duplicate_substrings(
            make_documents(spark, enumerate(texts, start=-5)), width
        )
    )
    rows.sort(key=lambda row: row["doc_id"])
    for row, (words, removed_positions) in zip(
        rows, reference_removals(texts, width), strict=True
    ):
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert {
            pos for span in row["removed_words"] for pos in range(*span.values())
        } == removed_positions
        assert words_in(row["kept_text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def test_handles_null_and_duplicate_ids_and_preserves_whitespace(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "z a b c"),
        (2, "é\n a\tb c\n\nd "),
    ]
    deduplicated = collect_records(
        remove_duplicate_substrings(make_documents(spark, [*rows, (3, None)]), width=3)
    )
    assert Counter(
        (row["doc_id"], row["kept_text"]) for row in deduplicated
    ) == Counter(
        [
            (None, "a b c"),
            (1, "a b c"),
            (1, "a b c"),
            (1, "z "),
            (2, "é\n d "),
            (3, None),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_duplicate_substrings(make_documents(spark, []))) == []
