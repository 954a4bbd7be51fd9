"""Detect bursts of payments on a lease, which signal an early payoff or a catch-up on arrears.

A session window would need a watermark, but an arbitrarily late payment can still merge two bursts.
Instead, the job logs all payments and recomputes the bursts affected by each batch, with a single
shuffle by lease. Isolated payments are stored only in the log. To handle skew from fleet leases,
time is bucketed into slots the length of the session gap. Payments in one slot always belong to the
same burst, so a fleet's window runs over slots and its size is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from pledgebook import files
from pledgebook.functions.dates import period_number, add_elapsed_time
from pledgebook.functions.money import TOTAL_TYPE
from pledgebook.functions.rules import is_false_or_null, is_cleared
from pledgebook.operators.joins import shuffle_join, skewed_lookup_join
from pledgebook.operators.lease_sizes import measure_lease_sizes
from pledgebook.operators.narrowing import IdFilter
from pledgebook.scratch import materialized
from pledgebook.sinks.batch_log import BatchLog
from pledgebook.sinks.clustered import get_or_create_clustered_copy
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.catalogue import Table
from pledgebook.streaming.feeds import start_streaming_job

BURST_GAP = timedelta(hours=72)
MIN_INVOICES = 3

_SPAN_COLUMNS = {
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "payments": "bigint",
}
PAID_SLOTS = Table(
    "paid_slots",
    {
        "lease_id": "bigint",
        "slot": "int",
        "invoice_id": "bigint",
        **_SPAN_COLUMNS,
        "amount": TOTAL_TYPE,
    },
)
BURSTS = Table(
    "bursts",
    {"lease_id": "bigint", **_SPAN_COLUMNS, "invoices": "bigint", "amount": TOTAL_TYPE},
)


def _open_bursts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join_path(folder, "bursts"), BURSTS, ["lease_id", "started_at"]
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bursts that cover at least `MIN_INVOICES` invoices, including ongoing ones."""
    return (
        _open_bursts_table(spark, folder).read().filter(col("invoices") >= MIN_INVOICES)
    )


def build_paid_slots(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return cleared, positive payments with lease and booking time slot, rebalanced by lease."""
    eligible = payments.filter(is_cleared()).filter(
        "amount > 0 AND created_at IS NOT NULL"
    )
    invoice_filter = IdFilter(eligible.select("invoice_id"))
    candidates = invoice_filter.thin(invoices.filter(invoice_filter.near("id")), "id")
    lookup = candidates.filter("lease_id IS NOT NULL").selectExpr(
        "id AS invoice_id", "lease_id"
    )
    return (
        shuffle_join(eligible, lookup, ["invoice_id"])
        .select("lease_id", "invoice_id", "created_at", "amount")
        .hint("rebalance", "lease_id")
        .withColumns(dict.fromkeys(("started_at", "ended_at"), col("created_at")))
        .withColumns(
            {"slot": period_number("created_at", BURST_GAP), "payments": lit(1)}
        )
    )


def find_bursts(slots: DataFrame, time_ranges: DataFrame) -> DataFrame:
    """Sessionize `build_paid_slots` rows into multi-payment bursts in each lease's time range."""
    sizes = measure_lease_sizes(slots)
    non_fleet_slots = slots.filter(~sizes.is_fleet()).repartition(
        sizes.tasks, "lease_id"
    )
    bursts = _filter_overlapping(
        skewed_lookup_join(
            _aggregate_bursts(_with_burst_start(non_fleet_slots)),
            time_ranges,
            ["lease_id"],
        )
    )
    if not sizes.fleets:
        return bursts

    fleet_ranges = broadcast(time_ranges.filter(sizes.is_fleet()))
    fleet_slots = _filter_overlapping(
        slots.filter(sizes.is_fleet()).join(fleet_ranges, "lease_id")
    )
    slot_to_burst = (
        fleet_slots.groupBy("lease_id", "slot")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
        .transform(_with_burst_start)
        .select("lease_id", "slot", "burst_start")
    )
    return bursts.unionByName(
        _aggregate_bursts(
            skewed_lookup_join(fleet_slots, slot_to_burst, ["lease_id", "slot"])
        )
    )


def _with_burst_start(spans: DataFrame) -> DataFrame:
    """Add `burst_start`. A span starts a burst unless an earlier one ends within `BURST_GAP`."""
    window = Window.partitionBy("lease_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = col("started_at") <= add_elapsed_time(previous_end, BURST_GAP)
    flagged = spans.withColumn(
        "opens", when(is_false_or_null(within_gap), col("started_at"))
    )
    return flagged.withColumn("burst_start", F.max("opens").over(window))


def _aggregate_bursts(slots: DataFrame) -> DataFrame:
    bursts = slots.groupBy("lease_id", col("burst_start").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("payments").alias("payments"),
        count_distinct("invoice_id").alias("invoices"),
        F.sum("amount").alias("amount"),
    )
    return bursts.filter("payments > 1")


def start_payoff_bursts(
    payments: DataFrame,
    invoices: DataFrame,
    folder: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the bursts. Invoices are snapshotted in `folder` on the first run."""
    spark = payments.sparkSession
    bursts = _open_bursts_table(spark, folder)
    slot_log = BatchLog(
        spark, files.join_path(folder, "paid_slots"), PAID_SLOTS, ("lease_id", "slot")
    )
    invoices = get_or_create_clustered_copy(
        invoices.select("id", "lease_id"), files.join_path(folder, "invoices"), "id"
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        slot_log.write(version, build_paid_slots(batch, invoices))
        batch_slots = slot_log.written_in(version)
        lease_predicate = IdFilter(batch_slots.select("lease_id")).near("lease_id")
        padded_spans = batch_slots.select(
            "lease_id",
            add_elapsed_time("started_at", -BURST_GAP).alias("started_at"),
            add_elapsed_time("ended_at", BURST_GAP).alias("ended_at"),
        )
        stored = bursts.read(version, lease_predicate).select(*padded_spans.columns)
        affected = _filter_overlapping(
            skewed_lookup_join(stored, _get_time_ranges(padded_spans), ["lease_id"])
        )
        with materialized(affected, "touched-bursts") as stale_bursts:
            time_ranges = _get_time_ranges(padded_spans.unionByName(stale_bursts))
            min_slot = time_ranges.agg(
                F.min(period_number("since", BURST_GAP))
            ).first()[0]
            recent_slots = slot_log.read().filter(
                lease_predicate & (col("slot") >= min_slot)
            )
            bursts.commit(
                version, find_bursts(recent_slots, time_ranges), cleared=stale_bursts
            )

    return start_streaming_job(payments, folder, process_batch, every)


def _get_time_ranges(spans: DataFrame) -> DataFrame:
    """Return each lease's time range, from its earliest span start to its latest span end."""
    bounds = F.min("started_at").alias("since"), F.max("ended_at").alias("until")
    return spans.groupBy("lease_id").agg(*bounds)


def _filter_overlapping(df: DataFrame) -> DataFrame:
    """Keep rows whose span overlaps their [`since`, `until`] range, and drop those two columns."""
    return df.filter("ended_at >= since AND started_at <= until").drop("since", "until")
