"""Change data capture (CDC) helpers for applying the change log to the lease master."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from pledgebook.operators.ordered import GroupOrder, Reach, running_max
from pledgebook.sources.catalogue import LEASE_CHANGES, LEASES

LEASE_HISTORY_ORDER = GroupOrder(["lease_id"], ["valid_from"])


def is_delete() -> Column:
    """Return whether a change deletes its lease. Any other change is a full-row upsert."""
    return col("change_type").eqNullSafe("D")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each lease, regardless of duplicate or out-of-order delivery."""
    payload = struct(*(c for c in LEASE_CHANGES.columns if c != LEASES.id_column))
    latest_change = max_by(payload, struct("changed_at", "change_id"))
    latest_changes_df = changes_df.groupBy(LEASES.id_column).agg(
        latest_change.alias("change")
    )
    return latest_changes_df.select(LEASES.id_column, "change.*")


def get_undeleted_leases(latest_changes_df: DataFrame) -> DataFrame:
    """Convert the output of `get_latest_changes` to lease master rows, excluding deletes."""
    return latest_changes_df.filter(~is_delete()).select(*LEASES.columns)


def find_state_transitions(
    leases_df: DataFrame, changes_df: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return a row for each `valid_from` at which a lease's `state` differs from `previous`.

    A state is a struct of the tracked columns, or null while the lease does not exist. The master
    row is the initial state and has a null `valid_from`. Timestamp ties are resolved by the highest
    `change_id`. The result can be passed directly to `LEASE_HISTORY_ORDER.scan`.
    """
    lease_id = col(LEASES.id_column).alias("lease_id")
    state = struct(*tracked_cols)
    changed_states_df = changes_df.groupBy(
        lease_id, col("changed_at").alias("valid_from")
    ).agg(max_by(when(~is_delete(), state), "change_id").alias("state"))
    initial_states_df = leases_df.select(lease_id, state.alias("state"))
    states_df = LEASE_HISTORY_ORDER.slice(
        changed_states_df.unionByName(initial_states_df, allowMissingColumns=True)
    )
    return (
        LEASE_HISTORY_ORDER.scan(
            states_df, previous=running_max(struct("valid_from", "state"), Reach.BEFORE)
        )
        .withColumn("previous", col("previous.state"))
        .filter("state IS DISTINCT FROM previous")
    )
