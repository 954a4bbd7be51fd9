"""Compare two DataFrames as multisets or as sequences. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.ordered import GroupOrder, running_sum

COUNTS_DIFFER = "left_rows != right_rows"


def count_rows_by_side(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side, as `left_rows` and `right_rows`."""
    return _count_by_side(_union_sides(left_df, right_df), left_df.columns)


def find_row_differences(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows of `count_rows_by_side` whose left and right counts differ."""
    return count_rows_by_side(left_df, right_df).filter(COUNTS_DIFFER)


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether both DataFrames have the same columns, types and rows, ignoring row order."""
    return (
        left_df.dtypes == right_df.dtypes
        and find_row_differences(left_df, right_df).isEmpty()
    )


def compare_sequences(
    left_df: DataFrame, right_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Compare the two sides group by group, both ignoring and respecting row order.

    `order_col` must be unique within each side of a group and is not itself compared.

    Returns:
        One row per group with the row counts `left_rows` and `right_rows`; `same_rows`, whether
        the sides are equal as multisets; and `first_difference`, the first 1-based position at
        which they differ or only one has a row, or null if there is none.
    """
    compare_cols = [column for column in left_df.columns if column != order_col]
    group_order = GroupOrder([*group_cols, "_is_left"], [order_col])
    sliced_df = group_order.slice(_union_sides(left_df, right_df))
    summary_df = (
        _count_by_side(sliced_df, compare_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("left_rows").alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
            (~bool_or(expr(COUNTS_DIFFER))).alias("same_rows"),
        )
    )
    first_difference_df = (
        _count_by_side(
            group_order.scan(sliced_df, _position=running_sum(lit(1))),
            [*compare_cols, "_position"],
        )
        .filter(COUNTS_DIFFER)
        .groupBy(*group_cols)
        .agg(F.min("_position").alias("first_difference"))
    )
    return skewed_lookup_join(summary_df, first_difference_df, group_cols, "left")


def _union_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    tagged_left_df = left_df.withColumn("_is_left", lit(True))
    return tagged_left_df.unionByName(right_df.withColumn("_is_left", lit(False)))


def _count_by_side(union_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    is_left = col("_is_left")
    return union_df.groupBy(*group_cols).agg(
        count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
    )
