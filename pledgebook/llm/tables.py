"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgebook import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `labels` or `benchmark` from a Parquet file or directory."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))
