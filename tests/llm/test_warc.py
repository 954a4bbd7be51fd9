"""Tests for WARC write/read round trips, including payloads that contain WARC record syntax."""

import gzip
from collections import Counter
from hashlib import sha1

import pytest

from pledgebook.llm import cluster
from pledgebook.llm.warc_reader import index_pages, read_warc
from pledgebook.llm.warc_writer import write_warc
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nContent-Length: {len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


# Synthetic payloads with embedded WARC records. One ends at the same offset as its enclosing record.
FAKE_RECORD_PAYLOADS = [
    b"WARC/1.1\r\n",
    b"\r\n\r\n" + record(b"fake") * 30,
    b"x" * 300 + record(b"joins the real chain")[:-4],
    record(record(record(b"nested"))),
    b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n",
]


def written(spark, tmp_path, rows):
    warc_dir = str(tmp_path / "crawl 100% é")
    write_warc(with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA)), warc_dir)
    return warc_dir


@pytest.mark.parametrize("range_bytes", [257, 1 << 20])
def test_round_trip_preserves_payloads(spark, tmp_path, range_bytes):
    texts = [*EDGE_CASE_TEXTS, *(payload.decode() for payload in FAKE_RECORD_PAYLOADS)]
    urls = [None, "http://a/\r\nContent-Length: 1", "http://é/" + "y" * 5000]
    warc_dir = written(
        spark, tmp_path, [(n, urls[n % 3], text) for n, text in enumerate(texts)]
    )
    records = read_warc(spark, warc_dir, range_bytes).collect()
    actual = sorted(
        (int(row.fields["warc-page-id"]), row.payload.decode()) for row in records
    )
    assert actual == [(n, text or "") for n, text in enumerate(texts)]


@pytest.mark.parametrize("broadcast_bytes", [0, cluster.MAX_BROADCAST_BYTES])
def test_large_duplicates_become_revisit_records_of_max_page_id(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", broadcast_bytes)
    large_html, small_html = "é" * 500, "a" * 999
    expected = [
        (3, large_html, 9),
        (None, large_html, 9),
        (9, large_html, None),
        (9, large_html, None),
    ]
    expected += [
        (3, large_html, 9),
        (1, small_html, None),
        (2, small_html, None),
        (None, "b" * 1000, None),
    ]
    warc_dir = written(
        spark, tmp_path, [(page_id, "http://a/", html) for page_id, html, _ in expected]
    )
    records_df = read_warc(spark, warc_dir)
    assert Counter(map(tuple, index_pages(records_df).collect())) == Counter(
        (
            page_id,
            len(body),
            sha1(body).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in expected
        for body in [html.encode()]
    )
    assert records_df.filter("length(payload) = 0").count() == 3


def test_reads_third_party_files_and_flags_corrupt_records(spark, tmp_path):
    blocks = [
        b"\xff\x00 no text",
        gzip.compress(record(b"inner")),
        *FAKE_RECORD_PAYLOADS,
    ]
    gzip_members = [gzip.compress(record(block), compresslevel=0) for block in blocks]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "empty.warc").write_bytes(b"")
    # Deliberately truncate this file inside a payload that contains embedded records.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(FAKE_RECORD_PAYLOADS[1])[:-9]
    )
    records = read_warc(spark, str(tmp_path), 600).collect()
    assert Counter(row.payload for row in records) == Counter(
        [*blocks, *blocks, b"whole", None]
    )
    assert [row.offset for row in records if row.damaged] == [len(record(b"whole"))]
    assert {row.fields["note"] for row in records if not row.damaged} == {"a b"}


def test_empty_input_returns_no_records(spark, tmp_path):
    assert index_pages(read_warc(spark, written(spark, tmp_path, []))).collect() == []
