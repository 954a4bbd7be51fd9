"""Running sums, minima and maxima over skewed groups that may be too large for one task.

A window function sorts each group in a single task, and one lease or funder can account for a third
of all rows. Group sizes are therefore checked first. If a group is hot, the rows are
range-partitioned into slices so that it spans many of them. The window then runs within each slice
and is merged with the partial aggregates carried over from the group's other slices.

A plain window is sufficient for groups already aggregated to one row per day or month.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
)

from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.scratch import materialize

SLICE = "_slice"

# A group is hot if it has more rows than this, or more than this share of all rows.
HOT_GROUP_ROWS = 1_000_000
HOT_GROUP_SHARE = 0.2


class Reach(Enum):
    """The rows of a group that a running aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    FROM = auto()
    AFTER = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to merge two partial results."""

    value: Column
    reach: Reach
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def within(self, group_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Return the running aggregate as a window expression."""
        frame_end = 0 if self.reach in (Reach.THROUGH, Reach.FROM) else -1
        return self.aggregate(self.value).over(
            self._window(group_cols, order_cols, frame_end)
        )

    def across_slices(self, subtotal_col: str, group_cols: Sequence[str]) -> Column:
        """Aggregate the subtotals of the group's other slices that fall within the frame."""
        return self.aggregate(col(subtotal_col)).over(
            self._window(group_cols, [SLICE], -1)
        )

    def _window(
        self, group_cols: Sequence[str], order_cols: Sequence[str], frame_end: int
    ) -> WindowSpec:
        """Build an expanding window, since Spark recomputes a shrinking frame for every row."""
        direction = desc if self.reach in (Reach.FROM, Reach.AFTER) else asc
        window = Window.partitionBy(*group_cols).orderBy(*map(direction, order_cols))
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_sum(value: Column, reach: Reach = Reach.THROUGH) -> RunningAggregate:
    """Build a running sum, which is null if the frame contains no values."""
    return RunningAggregate(
        value, reach, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column, reach: Reach) -> RunningAggregate:
    """Build a running minimum. On structs that start with the sort key, it can emulate `lead`."""
    return RunningAggregate(value, reach, F.min, least)


def running_max(value: Column, reach: Reach) -> RunningAggregate:
    """Build a running maximum. On structs that start with the sort key, it can emulate `lag`."""
    return RunningAggregate(value, reach, F.max, greatest)


@dataclass(frozen=True)
class GroupOrder:
    """Grouping columns, and sort columns that order each group's rows without ties."""

    group: Sequence[str]
    order: Sequence[str]

    def has_hot_group(self, rows: DataFrame) -> bool:
        """Return whether any group is too large to process in a single task."""
        group_sizes_df = rows.groupBy(*self.group).count()
        max_group_rows, total_rows = group_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
        return bool(total_rows) and max_group_rows > min(
            HOT_GROUP_ROWS, HOT_GROUP_SHARE * total_rows
        )

    def slice(self, rows: DataFrame, is_skewed: bool | None = None) -> DataFrame:
        """If a group is hot, range-partition the rows and add the partition ID as `SLICE`.

        Range boundaries are sampled, so the result is materialised to keep later steps consistent.

        Args:
            rows: The rows to prepare for `scan`.
            is_skewed: The result of `has_hot_group`, if already known for similarly grouped data.
        """
        if not (self.has_hot_group(rows) if is_skewed is None else is_skewed):
            return rows
        partitioned_df = rows.repartitionByRange(*self.group, *self.order)
        return materialize(
            partitioned_df.withColumn(SLICE, spark_partition_id()), "slices"
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregate columns to the output of `slice`, which may be filtered first."""
        if SLICE not in rows.columns:
            window_exprs = {
                name: agg.within(self.group, self.order)
                for name, agg in aggregates.items()
            }
            return rows.withColumns(window_exprs)

        slice_keys = [*self.group, SLICE]
        subtotals_df = rows.groupBy(*slice_keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_exprs, result_exprs = {}, {}
        for name, agg in aggregates.items():
            carry_exprs[f"_carry_{name}"] = agg.across_slices(name, self.group)
            result_exprs[name] = agg.merge(
                agg.within(slice_keys, self.order), col(f"_carry_{name}")
            )

        # Only groups that cross a slice boundary have carry values. That leaves at most two rows
        # per slice, with no more slices than shuffle partitions, so it is safe to broadcast.
        carry_df = (
            subtotals_df.withColumns(carry_exprs)
            .drop(*aggregates)
            .dropna("all", subset=list(carry_exprs))
        )
        joined_df = skewed_lookup_join(rows, broadcast(carry_df), slice_keys, "left")
        return joined_df.withColumns(result_exprs).drop(*carry_exprs)
