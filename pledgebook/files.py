"""Path and directory utilities for the cluster's configured Hadoop file system."""

from fnmatch import fnmatch
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Options for full copies of the source tables. Parquet v2 uses delta encoding for IDs.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a directory path."""
    return "/".join([folder.rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check for the `_SUCCESS` marker left by a completed `overwrite_writer` write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that forces a full overwrite and `_SUCCESS`, overriding session config."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def require_only_matching_files(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise `ValueError` if any non-hidden entry does not match the job's output pattern."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")) and not fnmatch(name, pattern):
            raise ValueError(
                f"will not replace {folder}: {name} in it is not this job's output"
            )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory if it exists. The target must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if not fs.exists(source_path):
        return
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def pin_setting(spark: SparkSession, folder: str, setting: str, value: str) -> str:
    """Return the directory's pinned setting, saving `value` in a marker file name on first use."""
    prefix = f"_{setting}_"
    for name in list_names(spark, folder):
        if name.startswith(prefix):
            return unquote(name.removeprefix(prefix))
    touch(spark, join_path(folder, prefix + quote(value, safe="")))
    return value
