"""Tests for shard assignment against a sequential reference implementation over sorted rows."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pledgebook.llm import sharding
from pledgebook.llm.sharding import assign_shards, add_text_sizes, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    collect_records,
)

CORPORA = {
    "uneven": [(n * n * (-1) ** n, make_random_text(n, n % 50)) for n in range(400)],
    "odd": [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (2**63 - 1, "z"),
        (-(2**63), "y"),
    ],
    "ties": [(n % 3, make_random_text(n % 40, 5)) for n in range(300)],
    "one row": [(5, "alone")],
    "no ids": [(None, make_random_text(n, 3)) for n in range(40)],
    "empty": [],
}


def reference_shards(rows, n_shards):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    sorted_rows = sorted(
        (doc_id is not None, doc_id or 0, zlib.crc32(data), len(data) + 1, doc_id)
        for doc_id, data in encoded_rows
    )
    total_size = sum(row[3] for row in sorted_rows)
    offset = 0
    next_slot = Counter()
    for _, _, checksum, size, doc_id in sorted_rows:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, checksum, shard, next_slot[shard]
        next_slot[shard] += 1
        offset += size


@pytest.mark.parametrize("corpus", CORPORA)
def test_shard_assignments_match_reference(spark, corpus):
    assignments = collect_records(
        assign_shards(add_text_sizes(make_documents(spark, CORPORA[corpus])), 7)
    )
    columns = "doc_id", "size", "text_crc32", "shard", "slot"
    actual = Counter(tuple(row[name] for name in columns) for row in assignments)
    assert actual == Counter(reference_shards(CORPORA[corpus], 7))


def test_written_shards_are_balanced_and_sorted(spark, tmp_path):
    sharded_df = assign_shards(add_text_sizes(make_documents(spark, CORPORA["uneven"])))
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={n}").to_pydict() for n in range(8)
    ]
    shard_sizes = [sum(shard["size"]) for shard in shards]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(
        max(shard["size"]) for shard in shards
    )
    assert [doc_id for shard in shards for doc_id in shard["doc_id"]] == sorted(
        dict(CORPORA["uneven"])
    )


def test_skewed_id_is_split_across_partitions(spark):
    sized_df = add_text_sizes(
        make_documents(
            spark, [(n if n % 2 else 500, make_random_text(n, 2)) for n in range(2000)]
        )
    )
    partition_counts = (
        sized_df.groupBy(sharding._range_partition_id(sized_df)).count().collect()
    )
    assert max(count for _, count in partition_counts) <= 600


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(add_text_sizes(make_documents(spark, [])), 0)
