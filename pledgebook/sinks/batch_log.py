"""An append-only Parquet table with one `batch=<id>` partition per streaming micro-batch."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pledgebook import files
from pledgebook.sinks.clustered import write_clustered, write_sorted
from pledgebook.sources.catalogue import Table

_BATCH_NAME = re.compile("batch=([0-9]+)")
_MERGED_NAME = re.compile("_merged-([0-9]+)-([0-9]+)")


@dataclass(frozen=True)
class BatchLog:
    """A batch log with idempotent writes: a replayed batch overwrites its own partition.

    Attributes:
        sorted_by: The sort columns used for lookups. Defaults to the table's first column.
        merge_every: The number of directories merged at each level of tiered compaction. The
            number of directories a reader opens is therefore logarithmic in the batch count.
    """

    spark: SparkSession
    folder: str
    table: Table
    sorted_by: tuple[str, ...] = ()
    merge_every: int = 10

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch and compact if due. Earlier batches must not be rewritten afterwards."""
        keys = self.sorted_by or [self.table.id_column]
        write_sorted(self.table.cast(df), self._path(batch_id), keys)
        merge_size = 1
        while batch_id and batch_id % (merge_size * self.merge_every) == 0:
            merge_size *= self.merge_every
        merged_path = self._merged_path(range(batch_id - merge_size, batch_id))
        if merge_size > 1 and not files.is_complete(self.spark, merged_path):
            prior_batches = self.read_numbered().filter(
                col("batch").between(batch_id - merge_size, batch_id - 1)
            )
            write_clustered(prior_batches, merged_path, keys)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.read_numbered().drop("batch")

    def written_in(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return self.spark.read.schema(self.table.schema).parquet(self._path(batch_id))

    def read_numbered(self) -> DataFrame:
        """Read all rows, with their batch id in the `batch` column."""
        names = files.list_names(self.spark, self.folder)
        merged_ranges = self._widest_merges(names)
        batch_ids = (
            int(match[1]) for match in map(_BATCH_NAME.fullmatch, names) if match
        )
        unmerged_paths = [
            self._path(n) for n in batch_ids if not any(n in r for r in merged_ranges)
        ]
        schema = f"{self.table.schema}, batch bigint"
        merged_df = self.spark.read.schema(schema).parquet(
            *map(self._merged_path, merged_ranges)
        )
        if not unmerged_paths:
            return merged_df
        unmerged_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*unmerged_paths)
        )
        return merged_df.unionByName(unmerged_df) if merged_ranges else unmerged_df

    def _widest_merges(self, names: list[str]) -> list[range]:
        matches = filter(None, map(_MERGED_NAME.fullmatch, names))
        merged_ranges = []
        for batch_range in sorted(
            (range(*map(int, m.groups())) for m in matches), key=len, reverse=True
        ):
            is_covered = any(
                batch_range.start in wider_range for wider_range in merged_ranges
            )
            if not is_covered and files.is_complete(
                self.spark, self._merged_path(batch_range)
            ):
                merged_ranges.append(batch_range)
        return merged_ranges

    def _merged_path(self, batch_range: range) -> str:
        return files.join_path(
            self.folder, f"_merged-{batch_range.start}-{batch_range.stop}", "rows"
        )

    def _path(self, batch_id: int) -> str:
        return files.join_path(self.folder, f"batch={batch_id}")
