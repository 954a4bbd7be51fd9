"""Tests that each pipeline stage removes the expected rows and preserves all input columns."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from pledgebook.llm.cluster import store
from pledgebook.llm.tables import read_table
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_random_text,
    collect_records,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
OUTPUT_COLUMNS = ("kept", "n_words", "leaks", "rate", "copies", "posteriors")


def write_tables(spark, data_dir, docs, benchmark_items):
    docs_df = with_clashing_columns(make_df(spark, docs, DOCUMENTS_SCHEMA))
    tables = {
        "documents": docs_df.withColumns({name: lit(name) for name in OUTPUT_COLUMNS}),
        "labels": make_df(spark, [(row[0], 1, 0) for row in docs], LABELS_SCHEMA),
        "benchmark": make_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    alphabets = {"en": "ab", "de": "cd", "fr": "ef", "es": "gh"}
    langs = ["en"] * 140 + ["de", "fr", "es"] * 20
    clean = [
        (n, make_random_text(n, 60, alphabets[lang]), lang, "good")
        for n, lang in enumerate(langs)
    ]
    clean += [
        (None, make_random_text(500, 60), None, None),
        (200, make_random_text(501, 200), "en", "good"),
    ]
    low_quality = [(300, None, None, "good"), (301, "spam " * 90_000, "en", "good")]
    low_quality += [
        (n, "short" if n > 310 else make_random_text(n, 60), "en", "bad")
        for n in range(310, 350)
    ]
    duplicates = [clean[0], (400, clean[1][1].upper(), "en", "good")]
    duplicates += [(401, replace_words(make_random_text(501, 200), 2, 1), "en", "good")]
    contaminated = [
        (450, f"{make_random_text(502, 80)} {make_random_text(503, 25)}", "en", "good")
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        [(1, make_random_text(503, 25))],
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir), name)
        rows = collect_records(docs_df)
        assert all(row[column] == column for row in rows for column in OUTPUT_COLUMNS)
        stage_outputs.append(sorted((tuple(row.values())[:4] for row in rows), key=str))

    expected_outputs = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert stage_outputs[:3] == [
        sorted(expected, key=str) for expected in expected_outputs
    ]
    assert set(stage_outputs[3]) < set(clean) and len(set(stage_outputs[3])) == len(
        stage_outputs[3]
    )
    assert sum(row[2] == "en" for row in stage_outputs[3]) == pytest.approx(
        0.35 * len(clean), abs=15
    )
    assert stage_outputs[4] == stage_outputs[3] and {
        row["shard"] for row in rows
    } == set(range(8))


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [], [])).collect() == []
