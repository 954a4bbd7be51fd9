"""Check each valuation rule on a small case with hand-calculated expected values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from pledgebook import ValuationTerms, value_books
from pledgebook.plans.resume import join_stage_balances
from pledgebook.terms import DEFAULT_AS_OF, DEFAULT_TERMS
from pledgebook.valuation.dues import amounts_due, apply_waterfall
from pledgebook.valuation.metrics_history import get_metrics_as_of
from pledgebook.valuation.payments import match_payments
from pledgebook.valuation.principal import compute_scheduled_principal
from pledgebook.valuation.report import REPORT, value_leases
from tests.building import (
    cashflow,
    invoice,
    lease,
    metric,
    payment,
    make_valued_tables,
    vat_row,
)
from tests.comparing import collect_by_key, collect_sorted_rows

RESIDUAL_CASHFLOW = {
    "ipmt": 0,
    "ppmt": 0,
    "pmt": 0,
    "residualval": 200,
    "buyout": 1,
    "is_residualvalue": 1,
}
UNPAID_DUES = (10, 100, 16, 0)

# The base case is a cash flow of 10 interest, 100 principal and 16 VAT on one invoice. Each entry is
# (cash flow overrides, invoice overrides, payments, expected totals, expected dues).
WATERFALL_CASES = {
    "nothing paid": ({}, {}, [], (0, 0), UNPAID_DUES),
    "paid in full": ({}, {}, [payment()], (126, 16), (0, 0, 0, 0)),
    "paid in two parts": ({}, {}, [payment(1, 63, 8)] * 2, (126, 16), (0, 0, 0, 0)),
    "void invoice": ({}, {"status_id": 2}, [payment()], (0, 0), UNPAID_DUES),
    "invoice of another lease": (
        {},
        {"lease_id": -1},
        [payment()],
        (0, 0),
        UNPAID_DUES,
    ),
    "failed payment": ({}, {}, [payment(status_id=2)], (0, 0), UNPAID_DUES),
    "paid on the day": (
        {},
        {},
        [payment(payment_date="2023-11-30")],
        (126, 16),
        (0, 0, 0, 0),
    ),
    "paid a day after": (
        {},
        {},
        [payment(payment_date="2023-12-01")],
        (0, 0),
        UNPAID_DUES,
    ),
    "short of the interest": ({}, {}, [payment(1, 7, 1)], (7, 1), (2, 100, 15, 0)),
    "exactly the interest": ({}, {}, [payment(1, 10, 0)], (10, 0), (0, 100, 16, 0)),
    "into the principal": ({}, {}, [payment(1, 44, 4)], (44, 4), (0, 70, 12, 0)),
    "overpaid": ({}, {}, [payment(1, 150, 20)], (150, 20), (0, -20, 0, 0)),
    "reversed": ({}, {}, [payment(), payment(1, -126, -16)], (0, 0), UNPAID_DUES),
    "payment without amount": ({}, {}, [payment(1, None, 5)], (0, 5), (10, 100, 11, 0)),
    "unknown interest": (
        {"ipmt": None},
        {},
        [payment()],
        (126, 16),
        (None, None, 0, 0),
    ),
    "residual short": (
        RESIDUAL_CASHFLOW,
        {},
        [payment(1, 116, 16)],
        (116, 16),
        (0, 0, 0, 69),
    ),
    "residual met": (
        RESIDUAL_CASHFLOW,
        {},
        [payment(1, 233, 32)],
        (233, 32),
        (0, 0, 0, 0),
    ),
    "initial, paid twice": (
        {},
        {"is_initial": 1},
        [payment()] * 2,
        (220, 252),
        (10, 100, 0, 0),
    ),
    "initial, unpaid": ({}, {"is_initial": 1}, [], (0, 0), UNPAID_DUES),
    "initial, unknown rent": (
        {"pmt": None},
        {"is_initial": 1},
        [payment()],
        (None, None),
        UNPAID_DUES,
    ),
}
DUE_COLUMNS = ("ipmt_due", "ppmt_due", "vat_due", "rv_due")


@pytest.fixture(scope="module")
def waterfall_results(books_of):
    tables = make_valued_tables(*(lease(n) for n in range(len(WATERFALL_CASES)))) | {
        "payments": []
    }
    for n, (cashflow_overrides, invoice_overrides, payments, _, _) in enumerate(
        WATERFALL_CASES.values()
    ):
        tables["cashflows"][n] |= cashflow_overrides
        tables["invoices"][n] |= invoice_overrides
        tables["payments"] += [row | {"invoice_id": n} for row in payments]
    books = books_of(**tables)
    matched_df = match_payments(books, DEFAULT_AS_OF)
    totals = collect_by_key(
        matched_df, "idleaseparameters", "total_payment", "total_payment_vat"
    )
    dues = collect_by_key(
        apply_waterfall(books, DEFAULT_AS_OF), "idleaseparameters", *DUE_COLUMNS
    )
    return {case: (totals[n], dues[n]) for n, case in enumerate(WATERFALL_CASES)}


@pytest.mark.parametrize("case", WATERFALL_CASES)
def test_waterfall(waterfall_results, case):
    assert waterfall_results[case] == WATERFALL_CASES[case][3:]


def test_duplicates_affect_dues_and_scheduled_principal_differently(books_of):
    tables = make_valued_tables(*(lease(n) for n in range(1, 7)))
    tables["cashflows"].append(cashflow(10, 1))
    tables["vat"] += [vat_row(10, 1), vat_row(3, 3, 8), vat_row(4, 4)]
    tables["invoices"] += [invoice(10, 10, 1), invoice(11, 2, 2, is_initial=1)]
    tables["vat"][4]["idlease"] = 99
    del tables["vat"][5]
    books = books_of(**tables, payments=[payment(4, 30, 0)])

    due = collect_by_key(
        amounts_due(books, DEFAULT_AS_OF), "idleaseparameters", "curr_dmd_prin"
    )
    scheduled = collect_by_key(
        compute_scheduled_principal(books), "idlease", "dmd_prin"
    )
    assert (due[1], scheduled[1]) == (
        116,
        232,
    ), "twin cash flows merge only in the dues"
    assert (due[2], scheduled[2]) == (
        232,
        116,
    ), "two kinds of invoice double only the dues"
    assert (due[3], scheduled[3]) == (
        224,
        224,
    ), "a second VAT amount doubles the principal"
    assert (due[4], scheduled[4]) == (66, 232), "a copied VAT row doubles the payment"
    assert (due[5], scheduled[5]) == (
        None,
        116,
    ), "VAT under another lease is only scheduled"
    assert (due[6], scheduled[6]) == (None, None), "without VAT there is no total"


def test_dues_round_half_away_from_zero_after_aggregation(books_of):
    books = books_of(
        leases=[lease(1), lease(2)],
        cashflows=[cashflow(1, 1, ppmt=0.4, buyout=0.4), cashflow(2, 2, ppmt=-2.5)],
        vat=[vat_row(1, 1, 0.4), vat_row(2, 2, 0)],
    )
    dues_df = amounts_due(books, DEFAULT_AS_OF).drop("currency", "fx")
    assert collect_sorted_rows(dues_df) == [(1, 0, 0, 0, 1), (2, -3, 0, 0, -3)]


def test_max_amounts_sum_without_precision_loss(books_of):
    max_amount = Decimal("9999999999999999.99")
    books = books_of(
        **make_valued_tables(lease()), payments=[payment(1, max_amount, 0)] * 50
    )
    assert match_payments(books, DEFAULT_AS_OF).first().total_payment == 50 * max_amount


def test_fx_conversion_requires_exact_mxn_currency_code(books_of):
    currencies = ["MXN", "USD", "mxn", None]
    leases = [
        lease(n, currency=currency, fx=16.0) for n, currency in enumerate(currencies)
    ]
    books = books_of(
        **make_valued_tables(*leases, lease(4, currency="MXN", fx=0.0)),
        payments=[payment(0, 60, 0)]
    )
    value_columns = list(REPORT.columns)[5:12]
    report_df = value_books(books, replace(DEFAULT_TERMS, run_rate=20))
    assert collect_by_key(report_df, "lease_id", *value_columns) == {
        0: (62.5, 5.8, 3.3, 7.25, 4.13, "MXN", 16.0),
        1: (1000, 116, 116, 116, 116, "USD", 0.0),
        2: (1000, 116, 116, 116, 116, "MXN", 16.0),
        3: (1000, 116, 116, 116, 116, None, 16.0),
        4: (None, 5.8, 5.8, None, None, "MXN", 0.0),
    }


def test_eligibility(books_of):
    eligible_leases = [
        lease(1, closingdate="2017-12-31"),
        lease(2, closingdate="2023-11-30"),
        lease(3),
    ]
    ineligible_leases = [
        lease(4, closingdate="2017-12-30"),
        lease(5, closingdate="2023-12-01"),
        lease(6, status="Active"),
        lease(7, status_detail="RESTRUCTURED"),
        lease(8, status_detail=None),
        lease(9),
        lease(10),
    ]
    tables = make_valued_tables(*eligible_leases, *ineligible_leases)
    tables["metrics"][8]["deleted_at"] = "2023-01-01"
    tables["cashflows"][9]["re_sync_status"] = "Inactive"
    tables["metrics"].append(metric(3))
    books = books_of(**tables)

    def collect_lease_ids(terms):
        return sorted(row.lease_id for row in value_books(books, terms).collect())

    assert collect_lease_ids(DEFAULT_TERMS) == [1, 2, 3, 3]
    assert collect_lease_ids(replace(DEFAULT_TERMS, ignored_details=())) == [
        1,
        2,
        3,
        3,
        7,
    ]


def test_seasoning_and_remaining_life_are_non_negative_whole_months(books_of):
    first_payment_dates = ["2023-01-14", "2023-01-15", "2024-02-29", "2020-01-30", None]
    leases = [
        lease(n, firstpaymentdate=payment_date)
        for n, payment_date in enumerate(first_payment_dates)
    ]
    books = books_of(**make_valued_tables(*leases))
    report_df = value_books(books, DEFAULT_TERMS)
    assert report_df.dtypes == list(REPORT.columns.items())
    assert collect_by_key(report_df, "lease_id", "season", "life") == {
        0: (11, 13),
        1: (10, 14),
        2: (0, 27),
        3: (46, 0),
        4: (None, None),
    }


def test_builds_report_from_precomputed_stage_results(spark, books_of):
    principal_df = spark.sql("VALUES (1L, 50.0), (2L, 60.0) AS t(idlease, dmd_prin)")
    dues_df = spark.sql(
        "VALUES (1L, 5.0), (3L, 7.0) AS t(idleaseparameters, curr_dmd_prin)"
    )
    books = books_of(**make_valued_tables(lease(1), lease(2), lease(3)))
    report_df = value_leases(
        books, join_stage_balances(principal_df, dues_df), DEFAULT_TERMS
    )
    bases = collect_by_key(
        report_df, "lease_id", "base_as_of_fx_date", "base_curr_as_of_fx_date"
    )
    assert bases == {1: (50, 5), 2: (60, None)}


def test_metric_soft_deletes_take_effect_on_utc_date(books_of):
    versions = [
        metric(ltvfacilityde=0.1, deleted_at="2023-03-31 23:59"),
        metric(ltvfacilityde=0.2, deleted_at="2023-04-01 00:00"),
        metric(ltvfacilityde=0.3),
        metric(ltvfacilityde=None),
    ]
    as_of_dates = [date(2023, 3, 30), date(2023, 3, 31), date(2023, 4, 1)]
    metrics_df = books_of(metrics=versions).metrics
    metrics_by_date = collect_by_key(
        get_metrics_as_of(metrics_df, as_of_dates), "quarter_end", "ltv", "tied_rows"
    )
    assert [metrics_by_date[as_of] for as_of in as_of_dates] == [
        (0.1, 1),
        (0.2, 1),
        (0.3, 2),
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"as_of": "2023-11-30"},
        {"run_rate": 0},
        {"run_rate": float("nan")},
        {"run_rate": "17.2"},
        {"statuses": ()},
        {"statuses": "ACTIVE"},
        {"ignored_details": ("RESTRUCTURED", None)},
    ],
    ids=str,
)
def test_invalid_terms_are_rejected(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        ValuationTerms(**{"as_of": DEFAULT_AS_OF, "run_rate": 17.0} | bad)
