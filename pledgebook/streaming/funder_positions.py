"""Incrementally update each funder's pledgeable position from the lease change log."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pledgebook import files
from pledgebook.functions.money import TOTAL_TYPE
from pledgebook.functions.rules import is_eligible
from pledgebook.operators.changes import get_undeleted_leases
from pledgebook.plans.lease_master import merge_changes, open_master, read_master_rows
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.catalogue import Table
from pledgebook.streaming.feeds import add_to_totals, start_streaming_job
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms

POSITIONS = Table(
    "funder_positions",
    {"funder": "string", "currency": "string", "leases": "bigint", "draw": TOTAL_TYPE},
)


def open_positions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of pledgeable lease counts and financed amounts per funder and currency."""
    return KeyedTable(
        spark, files.join_path(folder, "positions"), POSITIONS, ["funder", "currency"]
    )


def start_funder_positions(
    changes: DataFrame,
    leases: DataFrame,
    folder: str,
    every: timedelta | None = None,
    terms: ValuationTerms = DEFAULT_TERMS,
) -> StreamingQuery:
    """Merge each batch into the lease master and apply the resulting deltas to the positions.

    A lease is pledgeable if it is eligible under `terms`, with no upper bound on its closing date.
    """
    master = open_master(leases, files.join_path(folder, "master"))
    positions = open_positions_table(leases.sparkSession, folder)
    is_pledgeable = is_eligible(replace(terms, as_of=date.max))

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        pledgeable = get_undeleted_leases(df).filter(is_pledgeable)
        return pledgeable.selectExpr(
            "funder",
            "currency",
            f"{sign} AS leases",
            f"{sign} * coalesce(draw, 0) AS draw",
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        # The master retains earlier versions, so a failure between the two commits loses no data.
        merge_changes(master, batch, version)
        after = master.written_in(version)
        before = read_master_rows(master, after, before=version)
        deltas = compute_deltas(after, 1).unionByName(compute_deltas(before, -1))
        add_to_totals(positions, version, deltas, count="leases")

    if positions.last_version() < 0:
        add_to_totals(
            positions, 0, compute_deltas(master.read(before=1), 1), count="leases"
        )
    return start_streaming_job(changes, folder, process_batch, every)
