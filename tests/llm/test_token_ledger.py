"""Tests that incremental token totals match a full recount and batch commits are idempotent."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pledgebook import files
from pledgebook.llm.token_ledger import TokenLedger, roll_up
from pledgebook.llm.tokenizer_files import TokenizerFile
from tests.conftest import get_folder_from_env
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def folder():
    return get_folder_from_env("TOKENIZER_DIR", "the tokenizer files")


@pytest.fixture(scope="module")
def ranks(folder):
    return TokenizerFile.read(folder / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_count(folder):
    """Return a reference token counter that uses a different library with the same vocabulary as `ranks`."""
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def make_change_feed(spark, **rows_by_change_type):
    rows = [
        (change_type, *row)
        for change_type, change_rows in rows_by_change_type.items()
        for row in change_rows
    ]
    changes_df = make_df(
        spark, rows, "change string, source string, lang string, text string"
    )
    return with_clashing_columns(changes_df).withColumns(
        {"n_tokens": lit(99), "tokenizer": lit("x")}
    )


def n_docs(ledger):
    return sum(row.n_docs for row in ledger.totals().collect())


def test_token_counts_match_reference_for_each_tokenizer_format(
    spark, folder, plain_count
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "it's <|endoftext|>  12 345\n\n",
        make_random_text(1, 30_000),
    ]
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(folder / "piece_bpe_32k.model")
    )
    filenames = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
    count_cols = [
        TokenizerFile.read(folder / name).count_tokens(spark, col("text"))
        for name in filenames
    ]
    for text, *actual in (
        make_df(spark, zip(texts), "text string").select("text", *count_cols).collect()
    ):
        assert actual == [
            plain_count(text),
            plain_count(text),
            len(sp_tokenizer.encode(text or "")),
        ]


def test_very_long_runs_are_tokenized_in_chunks(spark, ranks, plain_count):
    texts_df = make_df(spark, [(" " * 2_000_000,), ("ab" * 500_000,)], "text string")
    actual = {
        row[0]
        for row in texts_df.select(ranks.count_tokens(spark, col("text"))).collect()
    }
    assert actual == {200 * plain_count(" " * 10_000), 100 * plain_count("ab" * 5000)}


def test_incremental_totals_match_full_recount(spark, ledger, ranks, plain_count):
    rows = [
        (("a", "b", None)[n % 3], ("en", None)[n % 2], make_random_text(n % 20, n))
        for n in range(40)
    ]
    rows += [("a", "en", None), ("a", "en", ""), rows[30], ("gone", "en", "soon")]
    updated_rows = [("b", "de", f"{text} und mehr") for _, _, text in rows[10:20]]
    ledger.commit(3, make_change_feed(spark, delete=[*rows[:10], rows[-1]]), ranks)
    ledger.commit(1, make_change_feed(spark, insert=rows), ranks)
    ledger.commit(
        2, make_change_feed(spark, before=rows[10:20], after=updated_rows), ranks
    )
    doc_counts, token_counts = Counter(), Counter()
    for source, lang, text in [*updated_rows, *rows[20:-1]]:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += plain_count(text)
    totals = ledger.totals().collect()
    assert Counter({(row.source, row.lang): row.n_docs for row in totals}) == doc_counts
    assert (
        Counter({(row.source, row.lang): row.n_tokens for row in totals})
        == token_counts
    )
    (grand_total,) = (
        roll_up(ledger.totals()).filter("all_sources and all_langs").collect()
    )
    assert (
        grand_total.tokens_inserted
        + grand_total.tokens_deleted
        + grand_total.tokens_revised
        == token_counts.total()
    )


def test_commit_is_idempotent_per_batch_and_tokenizer(spark, ledger, ranks, folder):
    changes_df = make_change_feed(spark, insert=[("a", "en", "some words")])
    other_tokenizer = TokenizerFile.read(folder / "piece_bpe_32k.model")
    applied = [
        ledger.commit("2024-01/a:b", changes_df, tokenizer)
        for tokenizer in (ranks, other_tokenizer, ranks)
    ]
    assert applied == [True, True, False]
    assert dict(ledger.totals().select("tokenizer", "n_docs").collect()) == {
        ranks.version: 1,
        other_tokenizer.version: 1,
    }


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, ledger, ranks, monkeypatch
):
    rows = [("a", "en", "some words")]
    assert n_docs(ledger) == 0
    assert ledger.commit(0, make_change_feed(spark), ranks)
    with pytest.raises(PySparkException, match="a change must be one of"):
        ledger.commit(1, make_change_feed(spark, insert=rows, upsert=rows), ranks)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        ledger.commit(1, make_change_feed(spark, insert=rows), ranks)
    assert n_docs(ledger) == 0
    assert ledger.commit(1, make_change_feed(spark, insert=rows), ranks)
    assert n_docs(ledger) == 1
