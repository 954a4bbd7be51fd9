"""Incrementally update each lease's amounts due from a payment stream.

The waterfall applies to a line's cumulative payments, so a batch cannot simply be subtracted. On
the first run, the books are joined into a table mapping invoices to schedule lines. Each batch runs
the waterfall on only the affected lines, before and after its payments, and adds the delta to the
stored lease totals. This avoids fully recomputing a fleet lease that is paid in every batch. For
lines shared by several invoices, the job logs each batch's increments. The table and the logs are
clustered by their lookup keys, so a small batch reads only a few Parquet pages.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from pledgebook import files
from pledgebook.functions.money import TOTAL_TYPE
from pledgebook.functions.rules import is_cleared, is_paid_by
from pledgebook.functions.waterfall import remaining_dues
from pledgebook.operators.joins import shuffle_join
from pledgebook.operators.matching import get_leases, get_valid_invoices
from pledgebook.operators.narrowing import IdFilter
from pledgebook.scratch import materialized
from pledgebook.sinks.batch_log import BatchLog
from pledgebook.sinks.clustered import write_clustered
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.books import Books
from pledgebook.sources.catalogue import BOOKING_TIME_COLUMN, PAYMENTS, Table
from pledgebook.streaming.feeds import start_streaming_job
from pledgebook.valuation.dues import COLLATERAL_DUES, REPORTED_DUES
from pledgebook.valuation.parts import PART, BookPartitions
from pledgebook.valuation.payments import (
    LINE_SUMS,
    LINE_COLUMNS,
    PAYMENT_AGGREGATES,
    with_totals,
)
from pledgebook.valuation.periods import DUE_TOTALS, compute_due_deltas, reported_dues

STORED_DUES = Table(
    "amounts_due",
    {"lease_id": "bigint", "currency": "string", "fx": "double"}
    | dict.fromkeys(REPORTED_DUES, TOTAL_TYPE)
    | DUE_TOTALS,
)


def _open_dues_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join_path(folder, "dues"), STORED_DUES, ["lease_id"])


def read_amounts_due(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored dues, equivalent to `amounts_due` over all payments received so far."""
    stored = _open_dues_table(spark, folder).read()
    return stored.selectExpr(
        "lease_id AS idleaseparameters", "currency", "fx", *REPORTED_DUES
    )


def start_amounts_due(
    payments: DataFrame,
    books: Books,
    as_of: date,
    folder: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Initialize the dues with no payments applied, then update them with each batch.

    The books are snapshotted in `folder` on the first run. Restarting with a different `as_of`
    raises a `ValueError`.
    """
    spark = payments.sparkSession
    if (stored_date := files.pin_setting(spark, folder, "as_of", str(as_of))) != str(
        as_of
    ):
        raise ValueError(
            f"{folder} holds the amounts due as of {stored_date}, not {as_of}"
        )
    payment_log = BatchLog(
        spark,
        files.join_path(folder, "received"),
        PAYMENTS.without(BOOKING_TIME_COLUMN),
    )
    dues = _open_dues_table(spark, folder)
    billed_path = files.join_path(folder, "billed")
    if dues.last_version() < 0 or not files.is_complete(spark, billed_path):
        with materialized(_build_entries(books), "entries") as entries:
            write_clustered(
                entries.filter("invoice_id IS NOT NULL"), billed_path, ["invoice_id"]
            )
            if dues.last_version() < 0:
                with _log_and_compute_deltas(
                    _with_unpaid_totals(entries), folder, 0
                ) as initial_dues:
                    leases = initial_dues.join(get_leases(books), "lease_id")
                    dues.write_snapshot(0, _with_reported_dues(leases))

    def process_batch(batch: DataFrame, version: int) -> None:
        payment_log.write(version, batch.filter(is_cleared() & is_paid_by(as_of)))
        invoice_filter = IdFilter(payment_log.written_in(version).select("invoice_id"))
        billed, history = (
            invoice_filter.thin(
                df.filter(invoice_filter.near("invoice_id")), "invoice_id"
            )
            for df in (spark.read.parquet(billed_path), payment_log.read_numbered())
        )
        with _log_and_compute_deltas(
            _build_signed_entries(billed, history, version), folder, version
        ) as deltas:
            lease_predicate = IdFilter(deltas.select("lease_id")).near("lease_id")
            dues.commit(
                version, _apply_deltas(dues.read(where=lease_predicate), deltas)
            )

    return start_streaming_job(payments, folder, process_batch, every)


def _build_entries(books: Books) -> DataFrame:
    """Build one row per active cash flow, VAT amount and valid invoice (if any).

    Each entry includes its `LINE_COLUMNS`. Lines with multiple entries are flagged as `shared`;
    on all other lines, values the waterfall does not need are set to null.
    """
    partitions = BookPartitions(books)
    invoices = partitions.deal(
        get_valid_invoices(books).withColumn("copies", lit(1)), "copies"
    )
    line_window = Window.partitionBy("lease_id", *LINE_COLUMNS, PART)
    keep_when = dict.fromkeys(("dmonth", "ddate"), "shared")
    keep_when |= {"pmt": "shared OR is_initial = 1", "financed_vat": "is_initial = 1"}
    return (
        partitions.beside_cashflows(invoices)
        .withColumn("shared", count("*").over(line_window) > 1)
        .withColumn("vat_copies", expr("vat_copies * nvl(copies, 1)"))
        .withColumns(
            {name: when(expr(cond), col(name)) for name, cond in keep_when.items()}
        )
        .select(
            "invoice_id",
            "lease_id",
            *LINE_COLUMNS,
            "financed_vat",
            "vat_copies",
            "shared",
        )
    )


def _with_unpaid_totals(entries: DataFrame) -> DataFrame:
    """Add the `PAYMENT_AGGREGATES` of an invoice with no payments, and set `sign` to 1."""
    defaults = {
        "entries": 1,
        "with_amount": 0,
        "with_vat": 0,
        "amount": None,
        "vat": None,
    }
    return entries.withColumns(
        {name: lit(v) for name, v in (defaults | {"sign": 1}).items()}
    )


def _build_signed_entries(
    entries: DataFrame, payments: DataFrame, version: int
) -> DataFrame:
    """Return two rows for each entry paid in the batch.

    They hold the entry's `PAYMENT_AGGREGATES` before (`sign` -1) and after (`sign` 1) the batch.
    """

    def totals_as_of(sign: int, max_version: int) -> Column:
        aggs = (
            f"{sql} FILTER (WHERE batch <= {max_version}) AS {name}"
            for name, sql in PAYMENT_AGGREGATES.items()
        )
        return expr(f"struct({sign} AS sign, {', '.join(aggs)})")

    invoice_totals = (
        payments.groupBy("invoice_id")
        .agg(
            totals_as_of(-1, version - 1).alias("before"),
            totals_as_of(1, version).alias("after"),
        )
        .filter("after.entries > before.entries")
    )
    return (
        shuffle_join(entries, invoice_totals, ["invoice_id"])
        .select(*entries.columns, inline(array("before", "after")))
        .withColumn("entries", expr("greatest(entries, 1)"))
    )


def _sum_signed_entries(entries: DataFrame) -> DataFrame:
    """Sum entries that carry payment aggregates, weighting each by its `sign`.

    Returns:
        For each `lease_id`, one row of `LINE_SUMS` per shared `line`, and a row with a null `line`
        holding the `DUE_TOTALS` of its unshared lines.
    """
    signed_values = struct(*(expr(f"sign * {name} AS {name}") for name in LINE_SUMS))
    agg_exprs = [
        *(f"sum(added.{name}) AS {name}" for name in LINE_SUMS),
        *(f"nvl(sum(sign * {due}), 0) AS {due}_sum" for due in COLLATERAL_DUES),
        *(f"sum(if({due} IS NULL, 0, sign)) AS {due}_lines" for due in COLLATERAL_DUES),
    ]
    return (
        entries.withColumns({name: expr(sql) for name, sql in LINE_SUMS.items()})
        .withColumn("added", when(col("shared"), signed_values))
        .transform(with_totals)
        .withColumns(remaining_dues())
        .groupBy("lease_id", when(col("shared"), struct(*LINE_COLUMNS)).alias("line"))
        .agg(*map(expr, agg_exprs))
    )


@contextmanager
def _log_and_compute_deltas(
    entries: DataFrame, folder: str, version: int
) -> Iterator[DataFrame]:
    """Log changes to shared lines, and yield each lease's `DUE_TOTALS` delta across all entries."""
    with materialized(_sum_signed_entries(entries), "changes") as changes:
        shared_lines = (
            changes.filter("line IS NOT NULL")
            .selectExpr("lease_id", "line.*", f"{version} AS period", *LINE_SUMS)
            .withColumn("line_hash", xxhash64("lease_id", *LINE_COLUMNS))
        )
        table = Table("lines", dict(shared_lines.dtypes))
        sort_by = ("lease_id", "line_hash")
        line_log = BatchLog(
            entries.sparkSession, files.join_path(folder, "lines"), table, sort_by
        )
        line_log.write(version, shared_lines)

        batch_lines = line_log.written_in(version)
        lease_predicate = IdFilter(batch_lines.select("lease_id")).near("lease_id")
        line_history = IdFilter(batch_lines.select("line_hash")).seek(
            line_log.read(), "line_hash"
        )
        yield (
            compute_due_deltas(line_history.filter(lease_predicate))
            .filter(col("period") == version)
            .select("lease_id", *DUE_TOTALS)
            .unionByName(changes.filter("line IS NULL").select("lease_id", *DUE_TOTALS))
            .groupBy("lease_id")
            .agg(*(F.sum(name).alias(name) for name in DUE_TOTALS))
        )


def _with_reported_dues(leases: DataFrame) -> DataFrame:
    return leases.select("lease_id", "currency", "fx", *DUE_TOTALS, *reported_dues())


def _apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    delta_structs = deltas.select("lease_id", struct(*DUE_TOTALS).alias("move"))
    updated_totals = {name: expr(f"{name} + move.{name}") for name in DUE_TOTALS}
    return _with_reported_dues(
        stored.join(delta_structs, "lease_id").withColumns(updated_totals)
    )
