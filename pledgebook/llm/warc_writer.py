"""Write pages as WARC 1.1 files, deduplicating large payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from pledgebook.llm.cluster import lookup_join, store
from pledgebook.llm.columns import text_or_empty

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new folder, one file per task.

    Among identical payloads of at least `min_revisit_bytes`, the row with the highest id becomes a
    response and the rest become revisits that reference it. Rows tied for that id are all
    responses, and duplicate rows produce duplicate records. A null id sorts lowest and is omitted
    from the header. Null html becomes an empty payload and a null URL becomes `about:blank`. Line
    breaks in URLs are percent-encoded. Spark commits the files, so a failed task leaves no partial
    output.
    """
    payload = text_or_empty("html")
    url = coalesce("url", lit("about:blank"))
    for character, escape in (("\r", "%0D"), ("\n", "%0A")):
        url = replace(url, lit(character), lit(escape))
    records = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    ).withColumn("record_id", _record_id())

    large_records = records.filter(octet_length("payload") >= min_revisit_bytes)
    payload_groups = large_records.groupBy(col("content").alias("key")).agg(
        count("*").alias("n_rows"),
        F.max(struct("page_id", "record_id")).alias("response"),
    )
    duplicate_payloads = store(
        payload_groups.filter(col("n_rows") > 1), "shared-payloads"
    )
    records = lookup_join(
        records, col("content"), duplicate_payloads, "shared", col("record_id")
    )

    response = col("shared.response")
    is_revisit = response.isNotNull() & ~response["page_id"].eqNullSafe(col("page_id"))
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialized = records.select(
        _serialize_record(when(is_revisit, response["record_id"]), warc_date)
    )
    serialized.write.text(folder, compression="none", lineSep=2 * _CRLF)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    digest = md5(concat_ws(" ", "page_id", "url", F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(refers_to: Column, warc_date: str) -> Column:
    is_revisit = refers_to.isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("url"),
            PAGE_ID_FIELD: col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": refers_to,
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format the header lines followed by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))
