"""Test that dues computed in one pass over many cutoffs match a separate valuation per cutoff."""

from datetime import date

import pytest

from pledgebook.functions.dates import month_ends_through
from pledgebook.sources.books import read_books
from pledgebook.valuation.dues import REPORTED_DUES, compute_lease_dues
from pledgebook.valuation.periods import dues_over_time, assign_period
from tests.building import cashflow, invoice, payment
from tests.comparing import assert_same_rows, collect_by_key


def test_dues_history_matches_valuation_at_each_cutoff(spark, odd_dir):
    books = read_books(spark, odd_dir)
    cutoffs = [date(2021, 1, 1), date(2023, 4, 1), date(2023, 4, 4), date(2030, 1, 1)]
    history_rows = dues_over_time(books, assign_period(cutoffs)).collect()
    for period, cutoff in enumerate(cutoffs):
        effective_rows = [
            (row.lease_id, *(row[column] for column in REPORTED_DUES))
            for row in history_rows
            if row.period <= period < (row.next_period or len(cutoffs))
        ]
        assert_same_rows(compute_lease_dues(books, cutoff), effective_rows)


def test_unpaid_initial_invoice_keeps_total_non_null_until_paid(books_of):
    # Without a VAT row, the VAT paid on an initial invoice is null. While the second invoice is
    # unpaid, it contributes a 0 that makes the total non-null, so the first payment is counted.
    books = books_of(
        cashflows=[cashflow()],
        invoices=[invoice(1, is_initial=1), invoice(2, is_initial=1)],
        payments=[
            payment(1, payment_date="2023-06-01"),
            payment(2, payment_date="2023-08-01"),
        ],
    )
    dues_df = dues_over_time(
        books, assign_period(month_ends_through(date(2023, 9, 30), 5))
    )
    assert collect_by_key(dues_df, "period", "next_period", "ppmt_due") == {
        0: (1, 100),
        1: (3, 0),
        3: (None, 100),
    }


@pytest.mark.parametrize("cutoffs", [[], [date(2023, 2, 1), date(2023, 1, 1)]])
def test_assign_period_rejects_empty_or_unsorted_cutoffs(cutoffs):
    with pytest.raises(ValueError, match="rising order"):
        assign_period(cutoffs)
