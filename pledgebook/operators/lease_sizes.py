"""Count rows per lease so that partitioning by lease gives balanced tasks at any scale."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

ROWS_PER_TASK = 500_000

# Smaller datasets still get up to one task per core, as long as each has about this many rows.
MIN_ROWS = 20_000

# A lease with more rows than this is a fleet (a hot key) and is never processed by a single task.
FLEET_ROWS = 20_000


@dataclass(frozen=True)
class LeaseSizes:
    """The number of `tasks` a dataset needs and the IDs of its oversized leases (`fleets`)."""

    tasks: int
    fleets: tuple[int, ...]

    def is_fleet(self) -> Column:
        """Return whether a row belongs to a fleet. A null `lease_id` is treated as a fleet."""
        return col("lease_id").isNull() | col("lease_id").isin(*self.fleets)


def measure_lease_sizes(*tables: DataFrame) -> LeaseSizes:
    """Count the tables' rows by `lease_id`, collecting one row per fleet and one for the rest."""
    lease_ids_df = reduce(
        DataFrame.union, (table.select("lease_id") for table in tables)
    )
    fleet_id = when(col("count") > FLEET_ROWS, col("lease_id"))
    row_counts = dict(
        lease_ids_df.groupBy("lease_id")
        .count()
        .groupBy(fleet_id)
        .sum("count")
        .collect()
    )
    total_rows = sum(row_counts.values())
    num_cores = lease_ids_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        total_rows // ROWS_PER_TASK + 1, min(total_rows // MIN_ROWS + 2, num_cores)
    )
    return LeaseSizes(num_tasks, tuple(sorted(row_counts.keys() - {None})))
