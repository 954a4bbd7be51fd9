"""Test that batch jobs reach the same state after restarts, reruns and incremental loads."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pledgebook.plans.export_load import QUARANTINE, lease_export_load
from pledgebook.plans.lease_master import get_current_leases, merge_changes, open_master
from pledgebook.plans.refresh import open_valuation, valuation_incremental_refresh
from pledgebook.plans.resume import finish_valuation, get_stage_path
from pledgebook.plans.status_history import lease_status_history
from pledgebook.sources.books import read_books, read_table
from pledgebook.sources.catalogue import LEASE_CHANGES, RUN_REQUESTS
from pledgebook.sql import load_statement
from pledgebook.terms import DEFAULT_AS_OF, DEFAULT_TERMS
from pledgebook.valuation.report import lease_valuation
from tests.building import (
    change,
    export_file,
    lease,
    moment,
    payment,
    request,
    make_valued_tables,
)
from tests.comparing import assert_matches_sql, collect_by_key, collect_sorted_rows
from tests.odd_books import export_line


def get_amount_due_by_lease(report_df):
    return collect_by_key(report_df, "lease_id", "base_curr_as_of_fx_date")


def test_partially_written_and_stale_stages_are_recomputed(spark, books_of, tmp_path):
    books = books_of(**make_valued_tables(lease()), payments=[payment(1, 60, 0)])
    stages_dir = str(tmp_path / "stages")
    archive_dir = str(tmp_path / "reports")
    earlier_terms = replace(DEFAULT_TERMS, as_of=date(2023, 5, 31))
    assert get_amount_due_by_lease(
        finish_valuation(spark, books, earlier_terms, stages_dir, archive_dir)
    ) == {1: 116}

    # Simulate the partial output left by an interrupted write.
    partial_stage_dir = Path(get_stage_path(stages_dir, "amounts_due", DEFAULT_AS_OF))
    partial_stage_dir.mkdir()
    (partial_stage_dir / "part-0.parquet").write_text("PAR1")
    assert get_amount_due_by_lease(
        finish_valuation(spark, books, DEFAULT_TERMS, stages_dir, archive_dir)
    ) == {1: 66}


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, odd_rows, folder_of, tmp_path
):
    changes_desc = sorted(
        odd_rows["changes"], key=lambda row: row["changed_at"], reverse=True
    )
    batches = [changes_desc[:30], changes_desc[30:], changes_desc[:30]]
    for batch in batches:
        master = open_master(read_books(spark, odd_dir).leases, str(tmp_path))
        merge_changes(
            master, read_table(spark, folder_of(changes=batch), LEASE_CHANGES)
        )
    assert master.written_in(master.last_version()).isEmpty()
    assert_matches_sql(
        get_current_leases(master), odd_dir, load_statement("lease_master_upsert")
    )


def test_status_history_builds_scd2_validity_intervals(spark, folder_of):
    changes = [
        change(1, "2024-04-01", draw=5),
        change(2, "2024-04-02", funder="West"),
        change(3, "2024-04-02", funder="South"),
        change(4, "2024-04-03", "D"),
        change(5, "2024-04-04", "I", funder="South"),
    ]
    history_df = lease_status_history(
        spark, folder_of(leases=[lease()], changes=changes * 2)
    )
    assert collect_by_key(
        history_df, "version_no", "funder", "valid_from", "valid_to"
    ) == {
        1: ("North", None, moment("2024-04-02")),
        2: ("South", moment("2024-04-02"), moment("2024-04-03")),
        3: ("South", moment("2024-04-04"), None),
    }


def test_incremental_refresh_is_idempotent(spark, folder_of, tmp_path):
    changes = [
        change(1, "2024-04-01", "D", 1),
        change(2, "2024-04-01", "U", 2, closingdate="2023-02-02"),
        change(3, "2024-04-01", "U", 3),
        change(4, "2024-04-01", "U", 4, status="CANCELLED"),
    ]
    tables = make_valued_tables(
        lease(1), lease(2), lease(3, status="DRAFT"), lease(4), lease(5)
    )
    data_dir = folder_of(**tables, changes=changes)
    for _ in range(2):
        refreshed_df = valuation_incremental_refresh(spark, data_dir, str(tmp_path))
        assert collect_by_key(
            refreshed_df, "lease_id", "closing_date", "refreshed"
        ) == {
            2: (date(2023, 2, 2), True),
            3: (date(2023, 1, 1), True),
            5: (date(2023, 1, 1), False),
        }


def test_valuation_store_rejects_incompatible_terms(spark, books_of, tmp_path):
    books = books_of(**make_valued_tables(lease()))
    open_valuation(spark, books, DEFAULT_TERMS, str(tmp_path))
    compatible_terms = replace(
        DEFAULT_TERMS, statuses=DEFAULT_TERMS.statuses[::-1], clock=date(2024, 1, 5)
    )
    assert get_amount_due_by_lease(
        open_valuation(spark, books, compatible_terms, str(tmp_path)).read()
    ) == {1: 116}
    with pytest.raises(ValueError, match="other terms"):
        open_valuation(
            spark, books, replace(DEFAULT_TERMS, run_rate=18.0), str(tmp_path)
        )


@pytest.mark.parametrize("clock", [date(2023, 11, 30), moment("2023-11-14 23:59:59.5")])
def test_later_refresh_matches_full_run_at_original_clock(
    spark, folder_of, tmp_path, clock
):
    terms = replace(DEFAULT_TERMS, clock=clock)
    funder_update = {"funder": "South"}
    valuation_incremental_refresh(
        spark, folder_of(**make_valued_tables(lease(1))), str(tmp_path), terms
    )
    updated_dir = folder_of(
        **make_valued_tables(lease(1)),
        changes=[change(1, "2024-04-01", **funder_update)]
    )
    later_terms = replace(terms, clock=date(2024, 4, 30))
    refreshed_df = valuation_incremental_refresh(
        spark, updated_dir, str(tmp_path), later_terms
    )
    full_run_df = lease_valuation(
        spark, folder_of(**make_valued_tables(lease(1, **funder_update))), terms
    )
    assert collect_sorted_rows(refreshed_df.drop("refreshed")) == collect_sorted_rows(
        full_run_df
    )


def test_export_load_is_idempotent(spark, folder_of, tmp_path):
    # The malformed CSV line is synthetic test data.
    first_file = export_file(
        "a.csv", export_line(lease(1)), export_line(lease(1)), '2,"open\r'
    )
    second_file = export_file("b.csv", export_line(lease(3)))
    lease_export_load(spark, folder_of(exports=first_file), str(tmp_path))
    loaded_df = lease_export_load(
        spark, folder_of(exports=first_file + second_file), str(tmp_path)
    )

    assert collect_sorted_rows(
        loaded_df.select("file_name", "line_no", "idleaseparameters")
    ) == [
        ("a.csv", 2, 1),
        ("a.csv", 3, 1),
        ("a.csv", 4, None),
        ("b.csv", 2, 3),
    ]
    quarantined_df = read_table(spark, str(tmp_path), QUARANTINE)
    assert collect_sorted_rows(quarantined_df) == [
        ("a.csv", 4, '2,"open\r', "bad_shape")
    ]
