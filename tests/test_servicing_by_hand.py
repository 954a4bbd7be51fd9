"""Check servicing and pricing reports against hand-calculated values, with boundary and null cases.

Unless a test overrides them, an instalment is 110, a payment of 126 includes 16 of VAT, and the
as-of date is 30 November 2023.
"""

import pytest

from pledgebook.jobs import JOBS
from tests.building import (
    cashflow,
    day,
    invoice,
    lease,
    make_monthly_schedule,
    payment,
    make_valued_tables,
    vat_row,
)
from tests.comparing import assert_same_rows


def make_dated_payment(invoice_id, payment_date, amount=126, vat=16, **overrides):
    return payment(invoice_id, amount, vat, payment_date=payment_date, **overrides)


def test_instalment_settlement(expect):
    tables = make_monthly_schedule(1, 2, 3)
    tables["cashflows"] += [
        cashflow(4, ddate="2023-11-30", pmt=None, buyout=5),
        cashflow(5, ddate="2023-12-01"),
        cashflow(6, pmt=0),
        cashflow(7, 99),
    ]
    payments = [
        make_dated_payment(1, "2023-01-05", 55, None),
        make_dated_payment(1, "2023-01-11", 55, 0),
    ]
    payments += [
        make_dated_payment(1, "2023-01-12", -30, 0),
        make_dated_payment(2, "2023-01-20"),
    ]
    payments += [
        make_dated_payment(3, "2023-11-30", 100, 0),
        make_dated_payment(3, "2023-11-30", None),
        make_dated_payment(3, "2023-12-01"),
    ]
    expect("instalment_settlement", **tables, payments=payments)(
        (1, 1, day("2023-01-01"), 110, 80, day("2023-01-11"), 0, 10),
        (2, 1, day("2023-02-01"), 110, 110, day("2023-01-20"), 0, 0),
        (3, 1, day("2023-03-01"), 110, 100, None, 10, 274),
        (4, 1, day("2023-11-30"), 5, 0, None, 5, 0),
    )


def test_arrears_aging(expect):
    due_dates = [
        "2023-10-31",
        "2023-10-30",
        "2023-10-01",
        "2023-09-30",
        "2023-09-01",
        "2023-08-31",
    ]
    cashflows = [
        cashflow(n, ddate=due_date, pmt=2**n) for n, due_date in enumerate(due_dates)
    ]
    expect(
        "arrears_aging",
        leases=[lease(1), lease(2, funder=None), lease(3)],
        cashflows=[*cashflows, cashflow(8), cashflow(9, 2)],
        invoices=[invoice(8, 8), invoice(9, 9, 2)],
        payments=[payment(8, 999), payment(9)],
    )(
        (1, "North", "USD", 6, 1, 2 + 4, 8 + 16, 32, day("2023-08-31"), 91),
        (2, None, "USD", 0, 0, 0, 0, 0, None, 0),
    )


@pytest.fixture(scope="module")
def two_slow_leases():
    """Build two leases 30 days past due on 31 January: one never pays, one pays on 28 February."""
    tables = make_monthly_schedule(1, 4)
    tables["leases"].append(lease(2))
    due_dates = {11: "2023-01-01", 12: "2023-02-28", 13: None}
    tables["cashflows"] += [
        cashflow(n, 2, ddate=due_date) for n, due_date in due_dates.items()
    ]
    return tables | {
        "invoices": [invoice(11, 11, 2)],
        "payments": [make_dated_payment(11, "2023-02-28")],
    }


def test_delinquency_roll_rates(expect, two_slow_leases):
    expect("delinquency_roll_rates", **two_slow_leases)(
        (day("2023-02-28"), 1, 0, 1, 0.5),
        (day("2023-02-28"), 1, 2, 1, 0.5),
        (day("2023-03-31"), 2, 3, 1, 1.0),
        (day("2023-04-30"), 3, 4, 1, 1.0),
    )


def test_delinquency_projection(spark, folder_of, two_slow_leases):
    projection_df = JOBS["delinquency_projection"](spark, folder_of(**two_slow_leases))
    expected = [
        (start_bucket, months, current, over_90 if months >= 4 - start_bucket else 0.0)
        for start_bucket, (current, over_90) in enumerate(
            [(1.0, 0.0), (0.5, 0.5), (0.0, 1.0), (0.0, 1.0)]
        )
        for months in range(1, 37)
    ]
    assert_same_rows(projection_df, expected)


def test_vintage_curves(expect):
    closing_dates = {1: "2022-11-30", 2: "2022-11-01", 3: "2022-12-01", 4: None}
    due_dates = {1: "2023-03-01", 2: "2023-03-02", 3: "2023-09-01", 4: "2023-01-01"}
    expect(
        "vintage_curves",
        leases=[
            lease(n, closingdate=closing_date)
            for n, closing_date in closing_dates.items()
        ],
        cashflows=[cashflow(n, n, ddate=due_date) for n, due_date in due_dates.items()],
    )((2022, 6, 3, 1, 1 / 3), (2022, 12, 2, 2, 1.0))


def test_late_payment_streaks(expect):
    payments = [
        make_dated_payment(3, "2023-03-31"),
        make_dated_payment(4, "2023-05-02"),
        make_dated_payment(5, "2023-05-01", None),
    ]
    expect(
        "late_payment_streaks",
        **make_monthly_schedule(1, 2, 3, 4, 5, 9, 11),
        payments=payments,
    )((1, 4, day("2023-04-01"), day("2023-09-01"), 3, 213, 220))


def test_monthly_collections_usd(expect):
    quotes = [
        {"rate_date": "2022-12-31", "mxn_per_usd": 10.0},
        {"rate_date": "2023-02-01", "mxn_per_usd": 50.0},
        {"rate_date": "2023-02-01", "mxn_per_usd": 20.0, "published_at": "2023-02-01"},
        {"rate_date": "2023-02-02", "mxn_per_usd": 0.0},
    ]
    payment_dates = [
        "2022-12-30",
        "2022-12-31",
        "2023-01-31",
        "2023-02-01",
        "2023-02-02",
    ]
    expect(
        "monthly_collections_usd",
        **make_valued_tables(lease(1, currency="MXN"), lease(2, funder=None)),
        payments=[
            *(make_dated_payment(1, payment_date) for payment_date in payment_dates),
            make_dated_payment(2, "2023-02-01", -26, None),
        ],
        quotes=quotes,
    )(
        ("North", day("2022-12-01"), 2, 1, 11.0, 11.0),
        ("North", day("2023-01-01"), 1, 0, 11.0, 11.0),
        ("North", day("2023-02-01"), 2, 0, 11.0, 22.0),
        (None, day("2023-02-01"), 1, 0, -26.0, -26.0),
    )


def test_lease_ledger(expect):
    payments = [
        make_dated_payment(1, "2023-01-01", 60, 0),
        make_dated_payment(1, "2023-01-02", None),
    ]
    payments += [
        make_dated_payment(12, "2023-11-30"),
        make_dated_payment(12, "2023-12-01"),
    ]
    expect("lease_ledger", **make_monthly_schedule(1, 12), payments=payments)(
        (1, day("2023-01-01"), 110, 60, 50),
        (1, day("2023-01-02"), 0, 0, 50),
        (1, day("2023-11-30"), 0, 110, -60),
    )


def test_unbilled_cashflows(expect):
    cashflows = [cashflow(n, ddate="2023-11-30") for n in (1, 2, 3)]
    cashflows += [
        cashflow(4, pmt=None),
        cashflow(5, ddate="2023-12-01"),
        cashflow(6, ddate=None),
    ]
    invoices = [invoice(1, 1), invoice(2, 2, None), invoice(3, 2, status_id=2)]
    invoices.append(invoice(4, 3, status_id=None))
    expect(
        "unbilled_cashflows", leases=[lease()], cashflows=cashflows, invoices=invoices
    )(
        (2, 1, day("2023-11-30"), 110, 0, 2, "other_lease"),
        (3, 1, day("2023-11-30"), 110, 0, 1, "void_only"),
        (4, 1, day("2023-06-01"), 0, 182, 0, "never_billed"),
    )


def test_vat_monthly_position(expect):
    tables = make_monthly_schedule(1, 2, 3, 12) | {"leases": [lease(currency=None)]}
    tables["cashflows"][1]["is_residualvalue"] = 1
    vat = [
        vat_row(1, 1, 16),
        vat_row(1, 1, 20),
        vat_row(1, 2, 99),
        vat_row(2),
        vat_row(12),
    ]
    payments = [make_dated_payment(1, "2023-02-28")] * 2 + [
        make_dated_payment(12, "2023-11-30", vat=None)
    ]
    expect("vat_monthly_position", **tables, vat=vat, payments=payments)(
        (None, day("2023-01-01"), 20, 0, -20),
        (None, day("2023-02-01"), 0, 32, 12),
        (None, day("2023-03-01"), 0, 0, 12),
        (None, day("2023-11-01"), 0, 0, 12),
    )


def test_lease_present_value(expect):
    cashflows = [cashflow(n, n, ddate="2024-11-29") for n in (1, 2, 3)]
    cashflows += [cashflow(4, 1, ddate="2023-11-30")]
    cashflows += [cashflow(5, 2, ddate="2025-11-29", pmt=None, residualval=330)]
    stressed_discount = (1 + 0.02 / 12) ** -12
    leases = [lease(1), lease(2, coupon=0.0), lease(3, coupon=None)]
    expect("lease_present_value", leases=leases, cashflows=cashflows)(
        (1, 1, 110, 110 / 1.01**12, 110 / (1 + 0.14 / 12) ** 12, 1.0),
        (2, 2, 440, 440.0, 110 * stressed_discount + 330 * stressed_discount**2, 1.75),
        (3, 1, 110, None, None, None),
    )


def test_realised_pool_irr(expect):
    terminated = {"status": "TERMINATED", "closingdate": "2021-03-01"}
    leases = (
        lease(1, **terminated),
        lease(2, **terminated),
        lease(3, **terminated, funder=None),
        lease(4),
    )
    payments = [
        make_dated_payment(1, "2022-03-01", 2400),
        make_dated_payment(1, "2021-03-01"),
        make_dated_payment(2, "2022-03-01", -5),
    ]
    expect("realised_pool_irr", **make_valued_tables(*leases), payments=payments)(
        ("North", "USD", 2021, 2, 2000, 2400, 1.2),
        (None, "USD", 2021, 1, 1000, 0, None),
    )
