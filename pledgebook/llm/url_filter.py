"""Allow or block URLs using host and path rules, without joining the pages to the rules.

Each URL expands to a few candidate lookup keys, each a host suffix plus a path prefix. One Bloom
filter cascade, built against all keys in the corpus, tests exactly which keys have a rule. A
second, built against the rule keys, tests which of those are blocked.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    nvl,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from pledgebook.llm.arrays import to_list_array
from pledgebook.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    build_cascade,
    estimate_cascade_bytes,
)
from pledgebook.llm.cluster import store
from pledgebook.llm.columns import let, array_literal, text_or_empty, unique_column_name
from pledgebook.llm.tables import read_table

RULE_SCHEMA = "verdict string, host string, path string"
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# A shape is a (host label count, path length) pair. Even large rule lists have few distinct shapes.
MAX_RULE_SHAPES = 50_000
PART_BYTES = MAX_CASCADE_BYTES // 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each `url`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest match takes precedence, with ties broken by the longer host. If
    rules for the same key conflict, block overrides allow. A rule without a path matches all paths;
    one without a host or a known verdict is ignored. If nothing matches, the rule is null and the
    verdict is `default_verdict`. A null URL, or one without `://`, has an empty host and path.
    Duplicate rows get the same verdict, and empty input returns an empty DataFrame.

    `pages` is scanned more than once and must return the same URLs each time. If a single cascade
    would exceed `part_bytes`, the keys are hash-partitioned and the pages are scanned once per
    partition.
    """
    url = text_or_empty("url")
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    rules = _clean_rules(rules)
    keys_col = unique_column_name(pages, "keys")
    verdicts_col = unique_column_name(pages, "found")
    keyed_pages = parsed.withColumn(
        keys_col, _url_lookup_keys(_collect_rule_shapes(rules))
    )
    digests = transform(keys_col, _digest)

    rule_keys = rules.select(_digest(concat("host", "path")).alias("key"), "verdict")
    corpus_keys = keyed_pages.select(explode(digests).alias("key"))
    n_partitions = estimate_cascade_bytes(rule_keys, corpus_keys) // part_bytes + 1

    keyed_pages = keyed_pages.withColumn(verdicts_col, array().cast("array<string>"))
    for partition in range(n_partitions):
        keyed_pages = store(keyed_pages, "judged-urls") if partition else keyed_pages
        verdicts = _lookup_verdicts(
            digests, rule_keys, corpus_keys, partition, n_partitions
        )
        keyed_pages = keyed_pages.withColumn(
            verdicts_col, zip_with(verdicts_col, verdicts, nvl)
        )
    best_match = get(
        F.filter(
            arrays_zip(keys_col, verdicts_col),
            lambda pair: pair[verdicts_col].isNotNull(),
        ),
        0,
    )
    result_columns = {
        "rule": best_match[keys_col],
        "verdict": coalesce(best_match[verdicts_col], lit(default_verdict)),
    }
    return keyed_pages.withColumns(result_columns).drop(keys_col, verdicts_col)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under `SITE_RULES`."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(SITE_RULES), RULE_SCHEMA)
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def _lookup_verdicts(
    digests: Column,
    rule_keys: DataFrame,
    corpus_keys: DataFrame,
    partition: int,
    n_partitions: int,
) -> Column:
    """Return the verdict for each digest, or null if it has no rule in this hash partition."""

    def in_partition(key: Column) -> Column:
        return pmod(F.hash(key), n_partitions) == partition

    rule_keys, corpus_keys = (
        keys.filter(in_partition(col("key"))) for keys in (rule_keys, corpus_keys)
    )
    blocked_keys = rule_keys.filter(col("verdict") == "block")
    cascades = rule_keys.sparkSession.sparkContext.broadcast(
        (build_cascade(rule_keys, corpus_keys), build_cascade(blocked_keys, rule_keys))
    )

    @arrow_udf("array<string>")
    def probe_udf(digests: pa.Array) -> pa.Array:
        has_rule, is_blocked = (
            cascade.contains(digests.flatten()) for cascade in cascades.value
        )
        verdicts = pc.if_else(pa.array(is_blocked, mask=~has_rule), "block", "allow")
        return to_list_array(verdicts, digests.value_lengths().to_numpy())

    return zip_with(
        digests,
        probe_udf(digests),
        lambda key, verdict: when(in_partition(key), verdict),
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = text_or_empty("path")
    is_valid = (
        col("verdict").isin("allow", "block") & (host != "") & ~path.rlike("^[^/]")
    )
    cleaned = rules.filter(is_valid).select(
        "verdict", host.alias("host"), path.alias("path")
    )
    return store(cleaned, "url-rules")


def _collect_rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    shapes = rules.select(_count_host_labels(col("host")), length("path")).distinct()
    rows = shapes.take(MAX_RULE_SHAPES + 1)
    if len(rows) > MAX_RULE_SHAPES:
        raise ValueError(
            f"the rules have over {MAX_RULE_SHAPES} shapes of host and path"
        )
    return sorted(map(tuple, rows))


def _url_lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a lookup key for each shape the URL is long enough for, highest precedence first."""
    host, path = col("host"), col("path")

    def build_keys(n_host_labels: Column) -> Column:
        def build_key(n_labels: Column, path_length: Column) -> Column:
            key = concat(
                call_function("substring_index", host, lit("."), -n_labels),
                left(path, path_length),
            )
            sortable_key = struct(length(key), n_labels, key.alias("text"))
            return when(
                (n_labels <= n_host_labels) & (path_length <= length(path)),
                sortable_key,
            )

        label_counts, path_lengths = (
            array_literal((shape[i] for shape in shapes), "int") for i in (0, 1)
        )
        return sort_array(
            array_compact(zip_with(label_counts, path_lengths, build_key)), asc=False
        )["text"]

    return let(_count_host_labels(host), build_keys)


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _digest(key: Column) -> Column:
    return unhex(substring(sha2(key, 256), 1, 32))
