"""Query plan properties required for the jobs to scale to large, skewed datasets."""

from collections import Counter
from datetime import date

import pytest

from pledgebook.audits.keys import find_broken_links, find_duplicate_keys
from pledgebook.functions.dates import month_ends_through
from pledgebook.operators import narrowing
from pledgebook.operators.matching import applied_payments
from pledgebook.operators.narrowing import IdFilter, filter_books_by_leases
from pledgebook.pricing.present_value import discount_leases
from pledgebook.pricing.returns import contractual_returns
from pledgebook.servicing.settlement import settle_instalments
from pledgebook.session import default_settings
from pledgebook.sources.books import read_books
from pledgebook.terms import DEFAULT_AS_OF, DEFAULT_TERMS
from pledgebook.valuation.dues import amounts_due
from pledgebook.valuation.periods import dues_over_time, assign_period
from pledgebook.valuation.report import value_books
from tests.building import cashflow, invoice, lease, metric, payment, vat_row
from tests.plans import plan_text, get_table_scans, measure_shuffle_sizes

pytestmark = pytest.mark.usefixtures("like_a_cluster")

N_CASHFLOWS = 24_000
N_LEASES = 800
N_PARTITIONS = 12

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def wide_shuffles(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", N_PARTITIONS)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="module")
def hot_books(books_of):
    """Build skewed books in which lease 0 has a third of the cash flows.

    Its first cash flow has a third of the VAT rows, invoices and payments.
    """

    def get_skewed_key(n: int) -> int:
        return 0 if n % 3 == 0 else n

    def get_lease_id(n: int) -> int:
        return get_skewed_key(n) % N_LEASES

    def get_due_date(n: int) -> date:
        return date(2023, n % 11 + 1, 1)

    row_ids = range(N_CASHFLOWS)
    assert Counter(map(get_lease_id, row_ids))[0] >= N_CASHFLOWS / 3
    return books_of(
        leases=[lease(n) for n in range(N_LEASES)],
        metrics=[metric(n) for n in range(N_LEASES)],
        cashflows=[
            cashflow(n, get_lease_id(n), ppmt=n, ddate=get_due_date(n)) for n in row_ids
        ],
        vat=[vat_row(get_skewed_key(n), get_lease_id(n)) for n in row_ids],
        invoices=[invoice(n, get_skewed_key(n), get_lease_id(n)) for n in row_ids],
        payments=[
            payment(get_skewed_key(n), n, payment_date=get_due_date(n)) for n in row_ids
        ],
    )


def measure_max_shuffle_skew(df) -> float:
    """Return the highest max-to-mean partition size ratio, ignoring small shuffles."""
    shuffles = [sizes for sizes in measure_shuffle_sizes(df) if sum(sizes) > 50_000]
    return max(max(sizes) * len(sizes) / sum(sizes) for sizes in shuffles)


def compute_monthly_dues(books, months):
    return dues_over_time(
        books, assign_period(month_ends_through(DEFAULT_AS_OF, months))
    )


def test_skew_metric_detects_hot_keys(hot_books):
    assert measure_max_shuffle_skew(hot_books.cashflows.repartition("idlease")) > 3
    assert measure_max_shuffle_skew(hot_books.payments.repartition("invoice_id")) > 3


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(lambda books: value_books(books, DEFAULT_TERMS), id="valuation"),
        pytest.param(
            lambda books: compute_monthly_dues(books, 12), id="dues_over_time"
        ),
        contractual_returns,
        find_duplicate_keys,
        find_broken_links,
    ],
)
def test_hot_keys_are_preaggregated_before_every_shuffle(hot_books, job):
    assert measure_max_shuffle_skew(job(hot_books)) < 1.5


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [(applied_payments, 3), (settle_instalments, 1), (discount_leases, 1)],
)
def test_row_preserving_joins_split_skewed_partitions(hot_books, job, hot_joins):
    # Spark splits a skewed partition by map task, so the input needs several partitions.
    books = hot_books.replace(
        cashflows=hot_books.cashflows.repartition(4, "idtotalleasecf"),
        payments=hot_books.payments.repartition(4, "amount"),
    )
    with default_settings(books.leases.sparkSession, AGGRESSIVE_SKEW_JOIN_CONF):
        result_df = job(books, date(2023, 6, 30))
        result_df.collect()
    plan_tree, _, _ = plan_text(result_df).partition("\n\n")
    assert plan_tree.count("SortMergeJoin(skew=true)") == hot_joins


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    dues_df = amounts_due(read_books(spark, sample_dir), DEFAULT_AS_OF)
    (payment_scan,), (invoice_scan,) = get_table_scans(
        dues_df, "payment"
    ), get_table_scans(dues_df, "invoice")
    (cashflow_scan,), (lease_scan,) = get_table_scans(
        dues_df, "totalleasecf"
    ), get_table_scans(dues_df, "leaseparameters")
    assert "In(status_id, [1,3])" in payment_scan
    assert "LessThanOrEqual(payment_date,2023-11-30)" in payment_scan
    assert "In(status_id, [1,3,4])" in invoice_scan
    assert "EqualTo(re_sync_status,Active)" in cashflow_scan
    assert "created_at" not in payment_scan + invoice_scan
    assert "equipmenttype" not in lease_scan


def test_scheduled_principal_is_pruned_when_unused(hot_books):
    report_df = value_books(hot_books, DEFAULT_TERMS)
    assert len(get_table_scans(report_df, "totalleasecf")) == 2
    assert (
        len(
            get_table_scans(report_df.select("base_curr_as_of_fx_date"), "totalleasecf")
        )
        == 1
    )


def test_shuffle_volume_is_nearly_independent_of_cutoff_count(hot_books):
    one_year_volume, five_year_volume = (
        sum(map(sum, measure_shuffle_sizes(compute_monthly_dues(hot_books, n))))
        for n in (12, 60)
    )
    assert five_year_volume < 1.1 * one_year_volume


def test_ids_are_broadcast_only_within_the_limit(hot_books, monkeypatch):
    ids_df = hot_books.leases.filter("idleaseparameters IN (1, 2)").select(
        "idleaseparameters"
    )
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_IDS", 2)
    assert IdFilter(ids_df).keep(hot_books.metrics, "idlease").count() == 2
    assert "Broadcast" not in plan_text(value_books(hot_books, DEFAULT_TERMS))

    monkeypatch.setattr(narrowing, "MAX_BROADCAST_IDS", 1)
    assert IdFilter(ids_df).thin(hot_books.metrics, "idlease").count() == N_LEASES


def test_unaffected_leases_are_filtered_out_above_broadcast_limit(
    hot_books, monkeypatch
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_IDS", 0)
    ids_df = hot_books.leases.filter("idleaseparameters IN (1, 2)").select(
        "idleaseparameters"
    )
    filtered_books = filter_books_by_leases(hot_books, ids_df)
    tables = (
        filtered_books.cashflows,
        filtered_books.vat,
        filtered_books.invoices,
        filtered_books.payments,
    )
    assert [table.count() for table in tables] == [40] * 4
    assert "Broadcast" not in plan_text(filtered_books.payments)


def test_seek_matches_all_sparse_ids(spark, monkeypatch):
    df = spark.range(3000).selectExpr("xxhash64(id) AS id").union(spark.range(-5, 5))
    ids_df = df.filter("id % 3 = 0").union(spark.sql("SELECT NULL"))
    for max_zones in (10, narrowing.MAX_ZONES):
        monkeypatch.setattr(narrowing, "MAX_ZONES", max_zones)
        assert IdFilter(ids_df).seek(df, "id").count() == ids_df.count() - 1
    assert IdFilter(ids_df.filter("false")).seek(df, "id").count() == 0
