"""Test that sketch-based approximate aggregates are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from pledgebook.audits.profile import profile_table, source_column_profile
from pledgebook.servicing.payers import (
    DELAY_QUANTILES,
    approx_paying_leases,
    approx_payment_delay_quantiles,
)
from pledgebook.sources.catalogue import SOURCE_TABLES
from pledgebook.sql import expand_subqueries
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_profile(spark, data_dir):
    expected = {}
    for table in SOURCE_TABLES:
        for column, values in (
            run_sql(data_dir, f"FROM {table.name}").to_pydict().items()
        ):
            non_null, dtype = [v for v in values if v is not None], table.columns[
                column
            ]
            expected[table.name, column] = (
                len(values),
                len(values) - len(non_null),
                (
                    sum(not value.strip(" ") for value in non_null)
                    if dtype == "string"
                    else 0
                ),
                (
                    0
                    if dtype in ("string", "date", "timestamp")
                    else sum(v < 0 for v in non_null)
                ),
                about(len(set(non_null))),
            )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(source_column_profile(spark, data_dir))
    } == expected


def test_profile_high_cardinality_column_across_partitions(spark):
    profile_df = profile_table("numbers", spark.range(-5, 400_000, numPartitions=20))
    assert collect_sorted_rows(profile_df) == [
        ("numbers", "id", 400_005, 0, 0, 5, about(400_005))
    ]


def test_delay_quantiles(spark, data_dir):
    exact_sql = """
        SELECT funder, year(payment_date), list_sort(list(payment_date - ddate))
        FROM {{traced_payments}} WHERE outcome = 'applied' AND amount > 0 AND ddate IS NOT NULL
        GROUP BY ALL"""
    groups = collect_sorted_rows(run_sql(data_dir, expand_subqueries(exact_sql)))
    estimates = collect_sorted_rows(approx_payment_delay_quantiles(spark, data_dir))
    for (funder, year, delays), estimate in zip(groups, estimates, strict=True):
        assert estimate[:3] == (funder, year, len(delays))
        for quantile, delay in zip(DELAY_QUANTILES.values(), estimate[3:], strict=True):
            assert delay in delays
            assert bisect_left(delays, delay) <= (quantile + 0.002) * len(delays) + 1
            assert bisect_right(delays, delay) >= (quantile - 0.002) * len(delays) - 1


def test_paying_leases(spark, data_dir):
    exact_sql = """
        SELECT funder, date_trunc('month', payment_date)::DATE AS month_start, count(*),
               count(DISTINCT lease_id),
               list_unique(flatten(list(list(lease_id)) OVER (
                   PARTITION BY funder ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)))
        FROM payment p JOIN invoice i ON id = invoice_id
        JOIN leaseparameters ON idleaseparameters = lease_id
        WHERE p.status_id IN (1, 3) AND i.status_id IN (1, 3, 4) AND amount > 0
          AND payment_date IS NOT NULL
        GROUP BY funder, month_start"""
    expected = [
        (*row[:3], *map(about, row[3:]))
        for row in collect_sorted_rows(run_sql(data_dir, exact_sql))
    ]
    assert collect_sorted_rows(approx_paying_leases(spark, data_dir)) == expected
