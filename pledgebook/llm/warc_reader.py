"""Read WARC files in parallel byte ranges, without mistaking payload content for a record.

A task cannot tell where the first record in its range starts, because a payload may embed a
complete, valid record. It therefore emits every well-formed candidate with a successor offset. A
candidate is a real record only if it is reachable from offset 0. Pointer jumping resolves this in
O(log n) joins for a file with n ranges. Only offsets are shuffled, never payloads.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pledgebook.llm.cluster import lookup_join, ship_package, store
from pledgebook.llm.tables import read_table
from pledgebook.llm.warc_format import open_archive
from pledgebook.llm.warc_writer import PAGE_ID_FIELD, write_warc
from pledgebook.scratch import temporary_folder

RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 16

_CANDIDATE_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "target": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "damaged": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all WARC records in a folder as `file`, `offset`, `damaged`, `fields` and `payload`.

    `fields` maps lowercase header names to values. Files may be uncompressed or gzipped per record.
    A corrupt record produces one `damaged` row with null fields, and the rest of that file is
    skipped. Empty files and folders produce no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).where(col("length") > 0)
    files = files.select(col("_metadata.file_path").alias("file"), "length")
    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.withColumn("start", explode(starts)).select(
        "file", "start", least(col("start") + range_bytes, "length").alias("end")
    )
    ranges = store(ranges, "warc-ranges")
    n_ranges, last_start = ranges.agg(count("*"), F.max("start")).first()
    n_tasks = max(
        n_ranges // RANGES_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )

    candidates = ranges.repartition(n_tasks).mapInArrow(
        _scan_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    file_starts = ranges.where(col("start") == 0).select(
        "file", col("start").alias("offset")
    )
    first_offsets = _find_reachable_offsets(
        file_starts, candidates, (last_start or 0) // range_bytes
    )
    first_offsets = first_offsets.withColumn(
        "start", col("offset") - col("offset") % range_bytes
    )
    aligned_ranges = first_offsets.join(ranges, ["file", "start"]).where(
        col("offset") < col("end")
    )
    aligned_ranges = aligned_ranges.select("file", col("offset").alias("start"), "end")
    return aligned_ranges.repartition(n_tasks).mapInArrow(
        _read_chains, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return the page id, payload size and SHA-1 of each response and revisit from `read_warc`.

    Size and digest are computed from the payload as read. A revisit inherits both from the response
    it references, with that response's page id in `refers_to`. All three are null if the response
    is missing.
    """
    fields = col("fields")
    index = records.where(fields["warc-type"].isin("response", "revisit")).select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("original_id"),
    )
    index = store(index, "warc-index")
    is_revisit = col("record_type") == "revisit"
    revisits = index.where(is_revisit).groupBy(col("original_id").alias("key"))
    responses = index.where(~is_revisit).groupBy(col("record_id").alias("key"))
    originals = revisits.agg(count("*").alias("n_rows")).join(
        responses.agg(
            F.max(struct("page_id", "payload_bytes", "payload_digest")).alias("page")
        ),
        "key",
    )
    originals = store(originals, "warc-originals")
    resolved = lookup_join(
        index, col("original_id"), originals, "original", col("record_id")
    )
    original = col("original.page")
    payload_columns = [
        when(is_revisit, original[name]).otherwise(col(name)).alias(name)
        for name in ("payload_bytes", "payload_digest")
    ]
    refers_to = when(is_revisit, original["page_id"]).alias("refers_to")
    return resolved.select("page_id", *payload_columns, "record_type", refers_to)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and index the records."""
    with temporary_folder(spark, "warc") as folder:
        write_warc(read_table(spark, data_dir, "pages"), f"{folder}/archives")
        return index_pages(read_warc(spark, f"{folder}/archives"))


def _find_reachable_offsets(
    file_starts: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Find the first offset in each range that is reachable from `file_starts`.

    After k iterations, `reached` holds all offsets within 2^k - 1 hops and each pointer spans 2^k
    hops.
    """
    if not max_hops:
        return file_starts
    join_keys = ["file", "offset"]
    target_columns = ["file", col("target").alias("offset")]
    candidates = store(candidates, "warc-candidates")
    entry_points = candidates.select(*target_columns).union(file_starts).distinct()
    pointers = candidates.join(entry_points, join_keys, "left_semi")
    reached = file_starts
    for _ in range(max_hops.bit_length()):
        pointers = store(pointers, "warc-pointers")
        newly_reached = reached.join(pointers, join_keys).select(*target_columns)
        reached = store(reached.union(newly_reached), "warc-reached")
        midpoints = pointers.select(col("offset").alias("source"), *target_columns)
        pointers = midpoints.join(pointers, join_keys).select(
            "file", col("source").alias("offset"), "target"
        )
    return reached


def _iter_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate offset with the first offset its record chain reaches past the range."""
    for file, start, end in _iter_ranges(batches):
        targets = {}
        with open_archive(file, start, end) as archive:
            for offset in reversed(archive.magic_offsets(start, end)):
                record = archive.record_at(offset)
                if record and (record.successor >= end or record.successor in targets):
                    targets[offset] = targets.get(record.successor, record.successor)
        columns = [[file] * len(targets), list(targets), list(targets.values())]
        yield pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)


def _read_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, offset, end in _iter_ranges(batches):
        rows = []
        with open_archive(file, offset, end) as archive:
            while offset < end and (record := archive.record_at(offset)):
                rows.append((file, offset, False, record.fields, record.payload()))
                offset = record.successor
        if offset < end:
            rows.append((file, offset, True, None, None))
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=_RECORD_SCHEMA
        )
