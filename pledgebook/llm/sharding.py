"""Split a corpus, ordered by id, into contiguous shards of nearly equal size in bytes.

A document's offset is the global prefix sum of the preceding sizes. No task sees all rows: each
sums within its own id range partition, then the totals of the preceding partitions are added.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    count,
    crc32,
    get,
    lit,
    octet_length,
    percentile_approx,
    shiftright,
    struct,
    when,
)

from pledgebook.llm.cluster import get_shuffle_partitions, store
from pledgebook.llm.columns import let, array_literal, text_or_empty, unique_column_name
from pledgebook.llm.tables import read_table

DEFAULT_NUM_SHARDS = 8
# Size limits for the two broadcast tables, which hold one row per shard and one per partition.
MAX_SHARDS = 1_000_000
MAX_ID_RANGES = 100_000
SPLITS_PER_ID = 16

_SORT_COLUMNS = ("doc_id", "text_crc32", "size")


def add_text_sizes(docs: DataFrame) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one separator) and `text_crc32`, treating null text as empty."""
    content = text_or_empty().cast("binary")
    return docs.withColumns(
        {"size": octet_length(content).cast("long") + 1, "text_crc32": crc32(content)}
    )


def assign_shards(docs: DataFrame, n_shards: int = DEFAULT_NUM_SHARDS) -> DataFrame:
    """Add a `shard` and a `slot` within it, both zero-based, to the output of `add_text_sizes`.

    A row is assigned to the shard containing its middle byte, so a shard deviates from the target
    size by at most the size of the largest text. A text larger than the target can leave shards
    empty. Null ids sort first, and equal ids are ordered by checksum. Duplicate rows each get their
    own slot. Empty input returns an empty result.

    Boundaries are computed from the sizes alone, so no text is materialized. Input with additional
    columns is read a second time and must be deterministic.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be from 1 to {MAX_SHARDS}, not {n_shards}")
    partition_col, local_col, offset_col, rank_col, start_col = (
        unique_column_name(docs, prefix)
        for prefix in ("part", "local", "before", "rank", "first")
    )
    size = col("size")
    sizes = store(docs.select(*_SORT_COLUMNS), "document-sizes")
    partition_id = _range_partition_id(sizes).alias(partition_col)

    totals = sizes.groupBy(partition_id).agg(
        F.sum(size).alias("bytes"), count("*").alias("rows")
    )
    # This global window sees only one row per partition, which `MAX_ID_RANGES` bounds.
    ordered_window = Window.orderBy(partition_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offset = _exclusive_prefix_sums(col("bytes"), col("rows"), ordered_window)
    partition_offset = partition_offset.withField(
        "all_bytes", F.sum("bytes").over(full_window)
    )
    offsets = store(
        totals.select(partition_col, partition_offset.alias(offset_col)),
        "partition-offsets",
    )

    twice_midpoint = 2 * (col(offset_col)["bytes"] + col(local_col)["bytes"]) + size
    shard = call_function(
        "div",
        twice_midpoint.cast("decimal(20,0)") * n_shards,
        2 * col(offset_col)["all_bytes"],
    )

    def add_shard_and_rank(df: DataFrame) -> DataFrame:
        local_sums = _exclusive_prefix_sums(
            size, lit(1), Window.partitionBy(partition_col).orderBy(*_SORT_COLUMNS)
        )
        summed = df.select("*", partition_id).withColumn(local_col, local_sums)
        return summed.join(broadcast(offsets), partition_col).withColumns(
            {
                "shard": shard.cast("int"),
                rank_col: col(offset_col)["rows"] + col(local_col)["rows"],
            }
        )

    shard_starts = (
        add_shard_and_rank(sizes).groupBy("shard").agg(F.min(rank_col).alias("rank"))
    )
    shard_starts = store(shard_starts, "shard-starts").select(
        struct("*").alias(start_col)
    )
    return (
        add_shard_and_rank(
            docs
            if len(docs.columns) > len(_SORT_COLUMNS)
            else sizes.select(docs.columns)
        )
        .join(broadcast(shard_starts), col("shard") == col(start_col)["shard"])
        .withColumn("slot", col(rank_col) - col(start_col)["rank"])
        .drop(partition_col, local_col, offset_col, rank_col, start_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to `output_dir/shard=N`. Reading the files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards balanced by bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(add_text_sizes(docs).drop("text")).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def _exclusive_prefix_sums(n_bytes: Column, n_rows: Column, window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return struct(
        (F.sum(n_bytes).over(running_window) - n_bytes).alias("bytes"),
        (F.sum(n_rows).over(running_window) - n_rows).alias("rows"),
    )


def _range_partition_id(sizes: DataFrame) -> Column:
    """Return a partition id that is monotonic in row order and stable across task retries.

    Id ranges are split at quantiles. A heavily skewed id always falls on a boundary, so rows on a
    boundary and rows with a null id are split further by checksum.
    """
    n_ranges = min(max(get_shuffle_partitions(sizes.sparkSession), 2), MAX_ID_RANGES)
    doc_id = col("doc_id").cast("long")
    probabilities = array_literal(
        (step / n_ranges for step in range(1, n_ranges)), "double"
    )
    quantiles = sizes.agg(
        percentile_approx(doc_id, probabilities, 10 * n_ranges)
    ).first()[0]
    boundaries = array_literal(sorted(set(quantiles or [])), "bigint")

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride - 1) <= doc_id, index + stride
        ).otherwise(index)

    def to_partition_id(index: Column) -> Column:
        on_boundary = doc_id.isNull() | (doc_id == get(boundaries, index - 1))
        bucket = shiftright(col("text_crc32") * SPLITS_PER_ID, 32)
        return index * (SPLITS_PER_ID + 1) + when(on_boundary, bucket).otherwise(
            SPLITS_PER_ID
        )

    strides = array_literal(
        (1 << bit for bit in reversed(range(n_ranges.bit_length()))), "int"
    )
    return let(aggregate(strides, lit(0), binary_search_step), to_partition_id)
