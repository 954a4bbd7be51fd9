"""Apply quality rules to each text, and block hosts based on how often their texts fail.

Three failures out of three pages is weaker evidence than 3,000 out of 3,000, so failure rates are
shrunk towards a beta prior estimated from all hosts. Only built-in functions are used, and no
text is shuffled as long as the host table is small enough to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pledgebook.llm.cluster import lookup_join, store
from pledgebook.llm.columns import (
    WHITESPACE_CHARS,
    let,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    split_words,
)
from pledgebook.llm.tables import read_table

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Minimum and maximum strength of the prior, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a text outright; any failure counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbol_percent * n_words)
            | (100 * col("n_dup_lines") > self.max_dup_line_percent * col("n_lines"))
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for a null or blank text.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_lines` (non-blank lines), `n_dup_lines`
    (duplicates of an earlier line) and `n_repeat_words` (words in a five-word window that occurs
    more than once in the text). The worst-case cost is O(n log n) for a text of n words.
    """
    text = text_or_empty()
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def compute_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return with_struct_fields(
        docs,
        let(
            split_words(text),
            lambda words: let(
                lines, lambda text_lines: compute_metrics(words, text_lines)
            ),
        ),
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add `base_failed`, `rule_failed`, `host_failure_rate`, `host_blocked` and `kept`.

    A row from `add_text_metrics` is kept unless it fails a base rule or its host's smoothed failure
    rate exceeds the threshold. A row with a null host has no rate and is evaluated on its own.
    Duplicate rows are each counted and get the same result. Empty input returns an empty result.
    """
    failure_cols = {
        "base_failed": rules.base_failed(),
        "rule_failed": rules.any_failed(),
    }
    flagged_df = store(metrics_df.withColumns(failure_cols), "measured-texts")
    join_key = col(host_col).cast("string")
    hosts = flagged_df.filter(join_key.isNotNull()).groupBy(join_key.alias("key"))
    hosts = store(
        hosts.agg(
            F.count("*").alias("n_rows"), count_if("rule_failed").alias("n_failed")
        ),
        "host-failures",
    )
    alpha, beta = fit_beta_prior(hosts)
    rates = hosts.withColumn(
        "rate", (col("n_failed") + alpha) / (col("n_rows") + alpha + beta)
    )

    stats_col = unique_column_name(flagged_df, "host")
    rate = col(stats_col)["rate"]
    is_blocked = coalesce(rate > rules.max_host_failure_rate, lit(False))
    result_cols = {
        "host_failure_rate": rate,
        "host_blocked": is_blocked,
        "kept": ~col("base_failed") & ~is_blocked,
    }
    return (
        lookup_join(flagged_df, join_key, rates, stats_col, col("doc_id"))
        .withColumns(result_cols)
        .drop(stats_col)
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' `n_failed` out of `n_rows` by the method of moments.

    The prior's strength comes from the overdispersion: the variance in rates beyond sampling noise.
    """
    size = col("n_rows").cast("double")
    failed = col("n_failed").cast("double")
    n_hosts, n_rows, n_failed, squared_sizes, squared_rates = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    mean = n_failed / n_rows if n_hosts else 0.0
    strength = max_strength
    if 0 < mean < 1 and 1 < n_hosts < n_rows:
        overdispersion = (squared_rates - n_rows * mean**2) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        if overdispersion > 0:
            correlation = overdispersion / (
                n_rows - squared_sizes / n_rows - (n_hosts - 1)
            )
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality flags, using `source` as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return apply_quality_rules(add_text_metrics(docs).drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule_failed", "host_failure_rate", "host_blocked"),
    )


def _count_repeated_words(words: Column) -> Column:
    def hash_window(start: Column) -> Column:
        return xxhash64(F.slice(words, start, REPEAT_WINDOW))

    def count_repeats(hashes: Column) -> Column:
        indexed = transform(
            hashes,
            lambda window_hash, pos: struct(window_hash.alias("name"), pos.alias("at")),
        )
        has_duplicates = F.size(array_distinct(hashes)) < F.size(hashes)
        return when(
            has_duplicates, let(sort_array(indexed), _count_duplicate_window_words)
        ).otherwise(0)

    starts = sequence(lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    n_repeated = let(transform(starts, hash_window), count_repeats)
    return when(F.size(words) > REPEAT_WINDOW, n_repeated).otherwise(0)


def _count_duplicate_window_words(ordered: Column) -> Column:
    """Count the words covered by duplicate windows. `ordered` must be sorted by hash (`name`)."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(ordered, index - 1)
        next_window = get(ordered, index + 1)
        return (window["name"] == prev_window["name"]) | (
            window["name"] == next_window["name"]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return let(sort_array(F.filter(ordered, is_duplicate)["at"]), count_covered_words)
