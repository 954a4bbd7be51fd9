"""Parquet writers that cluster by key, so point lookups read few pages at any table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook import files

# Readers skip pages using min/max key statistics. A dictionary would have to be read in full.
SEEKABLE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def write_sorted(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite `path` with `df`, sorting each file by `keys` without a shuffle."""
    files.overwrite_writer(df.sortWithinPartitions(*keys)).options(
        **SEEKABLE_PARQUET_OPTIONS
    ).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Range-partition by `keys` and write with `write_sorted`. A hot key spans several files."""
    write_sorted(df.repartitionByRange(*keys, F.hash(*df.columns)), path, keys)


def get_or_create_clustered_copy(df: DataFrame, path: str, key: str) -> DataFrame:
    """Return a clustered copy of a static DataFrame, written by `write_clustered` on first use."""
    if not files.is_complete(df.sparkSession, path):
        write_clustered(df, path, [key])
    return df.sparkSession.read.schema(df.schema).parquet(path)
