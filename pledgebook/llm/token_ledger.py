"""Token totals by source, language and tokenizer, updated incrementally from a change feed.

Only a batch's changed rows are tokenized. Their signed deltas are added to the previous totals.
Each batch writes a new snapshot and then commits it with an empty marker file. A failed batch
therefore leaves the previous snapshot current, and a replayed batch is detected and skipped.
"""

from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, octet_length, raise_error, when

from pledgebook import files
from pledgebook.llm.columns import text_or_empty
from pledgebook.llm.tokenizer_files import TokenizerFile

# Maps each change type to its sign and the delta column it contributes to.
CHANGE_TYPES = {
    "insert": (1, "tokens_inserted"),
    "delete": (-1, "tokens_deleted"),
    "before": (-1, "tokens_revised"),
    "after": (1, "tokens_revised"),
}
KEY_COLUMNS = ("source", "lang", "tokenizer")
DELTA_COLUMNS = ("tokens_inserted", "tokens_deleted", "tokens_revised")
TOTAL_COLUMNS = ("n_docs", "n_bytes", "n_tokens", *DELTA_COLUMNS)

_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in KEY_COLUMNS),
        *(f"{total} long" for total in TOTAL_COLUMNS),
    ]
)


class _Commit(NamedTuple):
    number: str
    attempt: str
    batch: str


class TokenLedger:
    """Token totals stored in a folder. Supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def totals(self) -> DataFrame:
        """Return the latest committed totals. `n_tokens` is the sum of the three signed deltas."""
        commits = self._commits()
        if not commits:
            return self._spark.read.schema(_SCHEMA).parquet()
        return self._spark.read.schema(_SCHEMA).parquet(self._totals_of(commits[-1]))

    def commit(
        self, batch_id: str | int, changes: DataFrame, tokenizer: TokenizerFile
    ) -> bool:
        """Apply a batch at most once per batch id and tokenizer, and return whether it was applied.

        Rows have `change`, `source`, `lang` and `text`. A change is an `insert`, a `delete` with
        the old row values, or an update given as a `before` row and an `after` row. Batches can be
        applied in any order, and rows are not deduplicated. A null source or language forms its own
        group, and a null text counts as a document with zero tokens. An empty batch commits without
        changing the totals. An unknown or null change type fails the batch with nothing committed.
        """
        commits = self._commits()
        batch_key = quote(f"{tokenizer.version}/{batch_id}", safe="")
        if any(commit.batch == batch_key for commit in commits):
            return False
        commit = _Commit(f"{len(commits):012d}", uuid4().hex, batch_key)
        entries = _to_signed_deltas(changes, tokenizer).unionByName(self.totals())
        new_totals = entries.groupBy(*KEY_COLUMNS).agg(
            *(F.sum(total).alias(total) for total in TOTAL_COLUMNS)
        )
        new_totals.write.parquet(self._totals_of(commit))
        if self._commits() != commits:
            raise RuntimeError(
                f"another writer committed to {self._folder}; send the batch again"
            )
        files.touch(
            self._spark, files.join_path(self._folder, "commits", "-".join(commit))
        )
        return True

    def _commits(self) -> list[_Commit]:
        names = files.list_names(self._spark, files.join_path(self._folder, "commits"))
        return [_Commit(*name.split("-", 2)) for name in names if name[0].isdigit()]

    def _totals_of(self, commit: _Commit) -> str:
        return files.join_path(
            self._folder, "totals", f"{commit.number}-{commit.attempt}"
        )


def roll_up(totals: DataFrame) -> DataFrame:
    """Add subtotals by source and by language, plus a grand total, for each tokenizer."""
    grouping_sets = [["source", "lang"], ["source"], ["lang"], []]
    grouped = totals.groupingSets(
        [[*keys, "tokenizer"] for keys in grouping_sets], *KEY_COLUMNS
    )
    return grouped.agg(
        (grouping("source") == 1).alias("all_sources"),
        (grouping("lang") == 1).alias("all_langs"),
        *(F.sum(total).alias(total) for total in TOTAL_COLUMNS),
    )


def _to_signed_deltas(changes: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    change = col("change")

    def change_matches(index: int, value: int | str) -> Column:
        return change.isin(
            [name for name, spec in CHANGE_TYPES.items() if spec[index] == value]
        )

    unknown_change_error = raise_error(
        lit(f"a change must be one of {', '.join(CHANGE_TYPES)}")
    )
    sign = (
        when(change_matches(0, 1), 1)
        .when(change_matches(0, -1), -1)
        .otherwise(unknown_change_error)
        .cast("long")
    )
    signed_counts = changes.select(
        *(col(name).cast("string") for name in ("change", "source", "lang")),
        lit(tokenizer.version).alias("tokenizer"),
        sign.alias("n_docs"),
        (sign * octet_length(text_or_empty())).alias("n_bytes"),
        (sign * tokenizer.count_tokens(changes.sparkSession, col("text"))).alias(
            "n_tokens"
        ),
    )
    deltas = {
        name: when(change_matches(1, name), col("n_tokens")).otherwise(0)
        for name in DELTA_COLUMNS
    }
    return signed_counts.withColumns(deltas).drop("change")
