"""Tests for reading the books from CSV extracts and a database, and for strict text parsing."""

import csv
import gzip
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id
from pledgebook.session import default_settings
from pledgebook.sources import csv_extracts
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import MONEY_TYPE, VAT, Table
from pledgebook.sources.csv_extracts import read_extract, write_extract
from tests.comparing import collect_sorted_rows
from tests.odd_books import EDGE_CASE_TEXTS

NOTES_TABLE = Table("notes", {"id": "bigint", "note": "string", "pages": "int"})
NOTE_ROWS = [(n, text, n if n % 2 else None) for n, text in enumerate(EDGE_CASE_TEXTS)]

# All malformed values and lines in this file are synthetic test data.
TYPE_PARSING_CASES = {
    "int": {
        "-07": -7,
        "2147483648": None,
        "1.0": None,
        " 1": None,
        "+1": None,
        "1\n": None,
    },
    MONEY_TYPE: {
        "-1.5": Decimal("-1.5"),
        "1.234": None,
        "1,5": None,
        "1.": None,
        "1" + "0" * 16: None,
    },
    "double": {
        "1": 1.0,
        "-2.5E-1": -0.25,
        "1e999": None,
        "NaN": None,
        ".5": None,
        "1d": None,
    },
    "date": {
        "29/02/24": date(2024, 2, 29),
        "01/12/99": date(2099, 12, 1),
        "29/02/23": None,
        "00/01/23": None,
        "1/2/23": None,
        "01/02/2023": None,
    },
}
CSV_SPLIT_CASES = {
    "a,b": ["a", "b"],
    ' a ,"b,""c"""': [" a ", 'b,"c"'],
    ',""': [None, None],
    'a\\,"\\"': ["a\\", "\\"],
    '"' + 'x""' * 20_000 + '",': ['x"' * 20_000, None],
    "": None,
    "a,b,": None,
    'a,"b': None,
    'a"b,c': None,
    '"a"b,c': None,
}


def evaluate_expression(spark, texts, build_expression):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(df.select("text", build_expression(col("text"))).collect())


@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL, csv.QUOTE_NONNUMERIC]
)
@pytest.mark.parametrize(("end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_read_extract_preserves_text_from_python_csv_writer(
    spark, tmp_path, end, encoding, quoting
):
    with (tmp_path / "notes.csv").open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=end, quoting=quoting).writerows(
            [NOTES_TABLE.header, *NOTE_ROWS]
        )
    expected = [(n, text or None, pages) for n, text, pages in NOTE_ROWS]
    assert (
        collect_sorted_rows(read_extract(spark, str(tmp_path), NOTES_TABLE)) == expected
    )


def test_write_extract_preserves_text_for_python_csv_reader(spark, tmp_path):
    write_extract(
        spark.createDataFrame(NOTE_ROWS, NOTES_TABLE.schema), str(tmp_path), NOTES_TABLE
    )
    notes_by_id = {}
    for part_file in tmp_path.glob("notes.csv/part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            notes_by_id |= {
                int(record["n.id"]): record["n.note"] for record in csv.DictReader(file)
            }
    assert notes_by_id == dict(enumerate(EDGE_CASE_TEXTS))


def test_compressed_extract_is_split_into_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_extracts, "RECORDS_PER_PART", 2)
    notes_df = spark.createDataFrame(NOTE_ROWS, NOTES_TABLE.schema).coalesce(1)
    write_extract(notes_df, str(tmp_path), NOTES_TABLE, compression="gzip")
    part_contents = [
        gzip.decompress(part_file.read_bytes())
        for part_file in tmp_path.glob("notes.csv/part-*")
    ]
    assert len(part_contents) > len(NOTE_ROWS) / 2
    assert all(
        content.startswith(b"n.id,n.note,n.pages\r\n") for content in part_contents
    )
    expected = [(n, text or None, pages) for n, text, pages in NOTE_ROWS]
    assert (
        collect_sorted_rows(read_extract(spark, str(tmp_path), NOTES_TABLE)) == expected
    )


def test_csv_without_string_columns_is_splittable(spark, tmp_path):
    (tmp_path / "vat.csv").write_text(
        "v.idcf,v.idlease,v.vatkept\r\n" + "1,2,3.5\r\n" * 1000
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        by_partition = read_extract(spark, str(tmp_path), VAT).groupBy(
            spark_partition_id()
        )
        totals = [total for _, total in by_partition.agg(F.sum("vatkept")).collect()]
    assert len(totals) == 5 and sum(totals) == 3500


@pytest.mark.parametrize("start", ["", "\ufeff"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_read_extract_handles_bom_line_endings_and_mixed_case_headers(
    spark, tmp_path, start, end
):
    text = f"{start}v.idCF,v.idLease,v.VATKept{end}1,2,3.5{end},,{end}"
    (tmp_path / "vat.csv").write_bytes(text.encode())
    assert collect_sorted_rows(read_extract(spark, str(tmp_path), VAT)) == [
        (None, None, None),
        (1, 2, 3.5),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("idcf,idlease,vatkept\n1,2,3\n", "CSV header"),
        ("v.idlease,v.idcf,v.vatkept\n1,2,3\n", "CSV header"),
        ("v.idcf,v.idlease\n", "CSV header"),
        ("v.idcf,v.idlease,v.vatkept\n1,2\n", "MALFORMED"),
        ("v.idcf,v.idlease,v.vatkept\n1,2,3.456\n", "vat.vatkept is not a decimal"),
    ],
)
def test_read_extract_fails_on_any_malformed_part_file(
    spark, tmp_path, text, complaint
):
    (tmp_path / "vat.csv").mkdir()
    (tmp_path / "vat.csv" / "a.csv").write_text("v.idcf,v.idlease,v.vatkept\n1,2,3\n")
    (tmp_path / "vat.csv" / "b.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_extract(spark, str(tmp_path), VAT).collect()
