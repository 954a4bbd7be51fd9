"""Join strategies for tables that grow with the dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def shuffle_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join two tables that each have roughly one row per cash flow.

    ID columns compress so well that Spark's file-based size estimate would lead it to broadcast
    millions of rows. A sort-merge join distributes the work and can spill to disk at any size.
    """
    return left_df.join(right_df.hint("merge"), list(join_keys), how)


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with one row per key.

    The join is null-safe. Adaptive query execution (AQE) splits a skewed partition across tasks,
    but only if the join shares no shuffle with an adjacent operator. Spark hashes null-safe keys
    differently from plain ones, so this join always gets its own shuffles, even between two
    aggregations on the same key. A lookup table within Spark's broadcast threshold is broadcast.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
