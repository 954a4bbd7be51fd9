"""Profile every source column for review before a run."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import NumericType, StringType, StructField

from pledgebook.functions.money import zero_if_null
from pledgebook.functions.sketches import SKETCH_BITS
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import SOURCE_TABLES

# Number of intermediate groups used to merge per-partition HLL sketches before the final merge.
MERGE_GROUPS = 256

COUNT_METRICS = ("row_count", "null_count", "blank_count", "negative_count")


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Compute exact `COUNT_METRICS` and an approximate distinct count per column in one scan."""
    partial_metrics = (
        df.withColumn("_group", pmod(spark_partition_id(), MERGE_GROUPS))
        .groupBy("_group")
        .agg(array(*map(_column_metrics, df.schema)).alias("measures"))
        .select(inline("measures"))
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return (
        partial_metrics.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            *(zero_if_null(F.sum(metric)).alias(metric) for metric in COUNT_METRICS),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_distinct"),
        )
    )


def _column_metrics(field: StructField) -> Column:
    column = f"`{field.name}`"
    is_blank = (
        f"trim({column}) = ''" if isinstance(field.dataType, StringType) else "false"
    )
    is_negative = (
        f"{column} < 0" if isinstance(field.dataType, NumericType) else "false"
    )
    return expr(f"""struct(
            '{field.name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            count_if({is_blank}) AS blank_count,
            count_if({is_negative}) AS negative_count,
            hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS}) AS sketch
        )""")


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks, negatives and distinct values in each column of the six tables."""
    profiles = (
        profile_table(t.name, read_table(spark, data_dir, t)) for t in SOURCE_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)
