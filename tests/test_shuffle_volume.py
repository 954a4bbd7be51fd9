"""Check that full-dataset jobs limit shuffle volume and spread fleet leases across all tasks."""

from datetime import date, timedelta
from random import Random

import pytest

from pledgebook.functions.dates import month_ends_through
from pledgebook.operators import lease_sizes, narrowing
from pledgebook.portfolio.movements import compare_consecutive_reports
from pledgebook.sources.books import read_books
from pledgebook.sources.catalogue import PAYMENTS
from pledgebook.sql import load_statement
from pledgebook.streaming.amounts_due import read_amounts_due, start_amounts_due
from pledgebook.streaming.feeds import read_feed
from pledgebook.streaming.payoff_bursts import read_bursts, start_payoff_bursts
from pledgebook.terms import DEFAULT_AS_OF
from pledgebook.valuation.dues import compute_lease_dues
from pledgebook.valuation.payments import cashflow_payments
from pledgebook.valuation.periods import dues_over_time, assign_period
from tests.building import (
    cashflow,
    invoice,
    lease,
    moment,
    payment,
    vat_row,
    write_rows,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.costs import costs_of
from tests.plans import measure_shuffle_sizes

pytestmark = pytest.mark.usefixtures("like_a_cluster")

LEASES, MONTHS = 300, 40
ROWS = range(LEASES * MONTHS)


@pytest.fixture(scope="module")
def tables():
    """Build leases with distinct monthly instalments, each with one invoice and one payment."""
    rng = Random(1)

    def generate_amount() -> float:
        return rng.randrange(1, 10**7) / 100

    def get_due_date(n: int) -> date:
        return date(2020, 1, 1) + timedelta(days=30 * (n % MONTHS))

    def make_instalment(n: int) -> dict:
        amounts = {name: generate_amount() for name in ("ipmt", "ppmt", "pmt")}
        return cashflow(
            n, n // MONTHS, dmonth=n % MONTHS, ddate=get_due_date(n), **amounts
        )

    return {
        "leases": [lease(n) for n in range(LEASES)],
        "cashflows": [make_instalment(n) for n in ROWS],
        "vat": [vat_row(n, n // MONTHS, generate_amount()) for n in ROWS],
        "invoices": [invoice(n, n, n // MONTHS) for n in ROWS],
        "payments": [
            payment(
                n,
                generate_amount(),
                payment_date=get_due_date(n),
                created_at=get_due_date(n),
            )
            for n in ROWS
        ],
    }


@pytest.fixture(scope="module")
def books(books_of, tables):
    return books_of(**tables)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Provide a function that streams payment batches through a job and returns its directory.

    ID broadcasting is disabled to simulate large batches.
    """
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_IDS", 0)

    def run_batches(start_stream, *batches) -> str:
        for batch_id, rows in enumerate(batches):
            write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", PAYMENTS, rows)
            stream_df = read_feed(spark, str(tmp_path / "inbox"), PAYMENTS)
            start_stream(stream_df, str(tmp_path / "job")).awaitTermination()
        return str(tmp_path / "job")

    return run_batches


def make_dues_stream_starter(books):
    return lambda stream_df, job_dir: start_amounts_due(
        stream_df, books, DEFAULT_AS_OF, job_dir
    )


def test_payment_batch_does_not_rejoin_books(spark, books, tables, deliver):
    with costs_of(spark) as costs:
        deliver(make_dues_stream_starter(books), tables["payments"])
    assert 0 < costs.shuffled / len(ROWS) < 220


def test_incremental_fleet_dues_match_full_recompute(
    spark, odd_dir, odd_rows, deliver, monkeypatch
):
    monkeypatch.setattr(lease_sizes, "FLEET_ROWS", 40)
    payments = odd_rows["payments"]
    job_dir = deliver(
        make_dues_stream_starter(read_books(spark, odd_dir)),
        payments[::2],
        payments[1::2],
    )
    assert_matches_sql(
        read_amounts_due(spark, job_dir), odd_dir, load_statement("lease_amounts_due")
    )


def test_valuation_shuffles_schedules_once(spark, books):
    with costs_of(spark) as costs:
        assert len(compute_lease_dues(books, DEFAULT_AS_OF).collect()) == LEASES
    assert 0 < costs.shuffled / len(ROWS) < 150


def test_duplicate_cashflows_are_merged_within_fleet_lease(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(lease_sizes, "FLEET_ROWS", 0)
    assert_matches_sql(
        cashflow_payments(spark, odd_dir), odd_dir, load_statement("cashflow_payments")
    )


def make_bursts_stream_starter(books):
    return lambda stream_df, job_dir: start_payoff_bursts(
        stream_df, books.invoices, job_dir
    )


def test_burst_detection_shuffles_log_once(spark, books, tables, deliver):
    with costs_of(spark) as costs:
        deliver(make_bursts_stream_starter(books), tables["payments"])
    assert 0 < costs.shuffled / len(ROWS) < 100


@pytest.mark.parametrize("fleet_rows", [0, 100], ids=["fleet", "small lease"])
def test_late_arriving_payment_merges_isolated_payments_into_burst(
    spark, books, deliver, monkeypatch, fleet_rows
):
    monkeypatch.setattr(lease_sizes, "FLEET_ROWS", fleet_rows)
    timestamps = [
        "2023-05-28 23:59:59",
        "2023-06-01",
        "2023-06-07",
        "2023-06-10 00:00:01",
    ]
    isolated_payments = [
        payment(n, created_at=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    job_dir = deliver(
        make_bursts_stream_starter(books),
        isolated_payments,
        [payment(9, created_at="2023-06-04")],
    )
    assert collect_sorted_rows(read_bursts(spark, job_dir)) == [
        (0, moment(timestamps[1]), moment(timestamps[2]), 3, 3, 378)
    ]


def compute_monthly_dues(books, months):
    return dues_over_time(
        books, assign_period(month_ends_through(DEFAULT_AS_OF, months))
    )


def test_multi_month_valuation_does_not_shuffle_line_items(spark, books):
    with costs_of(spark) as costs:
        compute_monthly_dues(books, 12).collect()
    assert 0 < costs.shuffled / len(ROWS) < 170


def test_report_comparison_shuffles_reports_once(spark):
    reports_df = spark.range(len(ROWS)).selectExpr(
        "if(id % 8 < 4, 'North', 'South') AS funder",
        "id DIV 4 AS lease_id",
        "add_months(DATE '2023-01-01', id % 4) AS report_month",
        "double(id) AS base_curr_as_of_fx_date",
    )
    assert (
        sum(
            sum(sizes) > len(ROWS)
            for sizes in measure_shuffle_sizes(compare_consecutive_reports(reports_df))
        )
        == 1
    )


def test_sort_partition_count_scales_with_input_size(books, monkeypatch):
    monkeypatch.setattr(lease_sizes, "ROWS_PER_TASK", len(ROWS) // 3)
    partition_counts = [
        len(sizes) for sizes in measure_shuffle_sizes(compute_monthly_dues(books, 24))
    ]
    # Two shuffles join payment totals to invoices; three co-partition the result, VAT and cash flows.
    assert partition_counts.count(10) == 5
