"""Incrementally refresh a stored valuation after changes to the lease master."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pledgebook import files
from pledgebook.operators.changes import get_latest_changes, get_undeleted_leases
from pledgebook.operators.narrowing import filter_books_by_leases
from pledgebook.scratch import materialize, new_scratch_path
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.books import Books, read_checked_books, read_table
from pledgebook.sources.catalogue import LEASE_CHANGES, Table
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.report import REPORT, value_books

REFRESHED_REPORT = Table(
    "refreshed_valuation", {**REPORT.columns, "refreshed": "boolean"}
)


def resolve_stored_terms(
    spark: SparkSession, store_dir: str, terms: ValuationTerms
) -> ValuationTerms:
    """Return `terms` with the clock pinned to the store's first run, so rows age consistently.

    Raises ValueError if any other term differs from that run.
    """
    if (
        files.pin_setting(spark, store_dir, "terms", terms.fingerprint)
        != terms.fingerprint
    ):
        raise ValueError(f"{store_dir} holds a valuation under other terms")
    clock = files.pin_setting(spark, store_dir, "clock", terms.clock.isoformat())
    return replace(
        terms, clock=(datetime if "T" in clock else date).fromisoformat(clock)
    )


def open_valuation(
    spark: SparkSession, books: Books, terms: ValuationTerms, store_dir: str
) -> KeyedTable:
    """Open the valuation store, initializing it with a full valuation if it is new."""
    terms = resolve_stored_terms(spark, store_dir, terms)
    store = KeyedTable(spark, store_dir, REFRESHED_REPORT, ["lease_id"])
    if store.last_version() < 0:
        store.write_snapshot(
            0, value_books(books, terms).withColumn("refreshed", lit(False))
        )
    return store


def refresh_valuation(
    store: KeyedTable, books: Books, changes: DataFrame, terms: ValuationTerms
) -> None:
    """Revalue only the leases in `changes` and replace their stored rows.

    Rows for deleted or newly ineligible leases are removed. `changes` must include the latest
    change for every lease it references.
    """
    terms = resolve_stored_terms(store.spark, store.folder, terms)
    latest_changes = materialize(get_latest_changes(changes), "deciding-changes")
    changed_ids = latest_changes.selectExpr("idleaseparameters AS lease_id")
    changed_books = filter_books_by_leases(books, changed_ids).replace(
        leases=get_undeleted_leases(latest_changes)
    )
    refreshed_rows = value_books(changed_books, terms).withColumn(
        "refreshed", lit(True)
    )
    store.commit(store.last_version() + 1, refreshed_rows, cleared=changed_ids)


def valuation_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: ValuationTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Apply the change log to the valuation stored in `output_dir` and return the result."""
    books = read_checked_books(spark, data_dir)
    store = open_valuation(
        spark, books, terms, output_dir or new_scratch_path(spark, "valuation-store")
    )
    refresh_valuation(store, books, read_table(spark, data_dir, LEASE_CHANGES), terms)
    return store.read()
