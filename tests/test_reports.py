"""Test portfolio, servicing and pricing reports on small datasets with hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from pledgebook.portfolio.certificate import borrowing_base_certificate
from pledgebook.portfolio.concentration import capped_collateral_pool
from pledgebook.portfolio.covenants import covenant_compliance
from pledgebook.portfolio.cross_default import cross_default_exposure
from pledgebook.portfolio.facilities import Facility
from pledgebook.portfolio.history import collateral_history
from pledgebook.portfolio.transfers import pledge_transfers
from pledgebook.pricing.credit_loss import compute_expected_losses
from pledgebook.pricing.reamortization import schedule_reamortization
from pledgebook.pricing.residuals import residual_value_realisation
from pledgebook.pricing.returns import lease_irr
from pledgebook.servicing.accounts import oldest_first_allocation
from pledgebook.servicing.prepayments import prepayment_speeds
from pledgebook.servicing.unapplied import unapplied_cash_matches
from pledgebook.terms import DEFAULT_TERMS
from tests.building import (
    cashflow,
    change,
    facility,
    lease,
    metric,
    make_monthly_schedule,
    payment,
    make_valued_tables,
    make_tables_with_amounts,
)
from tests.comparing import collect_by_key, collect_sorted_rows


def test_borrowing_base_certificate_applies_deductions_in_order(spark, folder_of):
    tables = make_tables_with_amounts(
        (lease(1, leasename="Acme 1"), 400),
        (lease(2, leasename=" acme  2"), 300),
        (lease(3, leasename=None), 150),
        (lease(4, leasename=""), 150),
        (lease(5), 50),
        (lease(6), 20),
        (lease(7, duration=71), 7),
    )
    tables["metrics"][5] = metric(6, ltvfacilityde=None)
    tables["cashflows"] += [
        cashflow(11, 1, ppmt=0, ddate="2023-10-01"),
        cashflow(15, 5, ppmt=0, ddate="2023-09-30"),
    ]
    custom_facility = Facility(lessee_limit=Decimal("0.25"))
    certificate_df = borrowing_base_certificate(
        spark, folder_of(**tables), facility=custom_facility
    )
    assert certificate_df.first().asDict() == {
        "funder": "North",
        "leases": 7,
        "gross": 1077,
        "past_due": 50,
        "high_ltv": 20,
        "long_life": 7,
        "eligible": 1000,
        "lessee_excess": 450,
        "net_pool": 550,
        "borrowing_base": 440,
    }


@pytest.mark.parametrize(
    "term", [{"advance_rate": Decimal(80)}, {"lessee_limit": Decimal(0)}]
)
def test_facility_rejects_out_of_range_fractions(term):
    with pytest.raises(ValueError, match="at most 1"):
        Facility(**term)


def test_capping_one_industry_pushes_another_over_concentration_limit(spark, folder_of):
    amounts = [1000, 200, *[100] * 7]
    tables = make_tables_with_amounts(
        *((lease(n, industry=f"Trade {n}"), amount) for n, amount in enumerate(amounts))
    )
    capped_amounts = collect_by_key(
        capped_collateral_pool(spark, folder_of(**tables)), "lease_id", "admitted"
    )
    assert capped_amounts == approx(dict(enumerate([150, 150, *[100] * 7])))


def test_collateral_history_uses_point_in_time_payments_and_fx_rates(spark, folder_of):
    data_dir = folder_of(
        **make_valued_tables(
            lease(1, currency="MXN", closingdate="2023-04-30"), lease(2, status="DRAFT")
        ),
        payments=[payment(1, 60, 0), payment(1, 30, 0, payment_date="2023-07-16")],
        quotes=[
            {"rate_date": "2023-05-02", "mxn_per_usd": 20.0},
            {"rate_date": "2023-07-15", "mxn_per_usd": 10.0},
        ],
    )
    history_df = collateral_history(
        spark, data_dir, replace(DEFAULT_TERMS, as_of=date(2023, 7, 15))
    )
    assert collect_by_key(
        history_df, "valued_on", "unvalued", "exposure", "exposure_change"
    ) == {
        date(2023, 4, 30): (1, 0, None),
        date(2023, 5, 31): (0, Decimal("5.8"), Decimal("5.8")),
        date(2023, 6, 30): (0, Decimal("3.3"), Decimal("-2.5")),
        date(2023, 7, 15): (0, Decimal("6.6"), Decimal("3.3")),
    }


def test_missed_payments_breach_delinquency_and_default_covenants(spark, folder_of):
    payments = [payment(1, payment_date="2023-01-01")]
    facilities = [facility(max_delinquency_ratio=0.05, max_default_rate=0.15)]
    data_dir = folder_of(
        **make_monthly_schedule(1, 2, 3, 4, 5, 6),
        payments=payments,
        facilities=facilities,
    )
    compliance_df = covenant_compliance(spark, data_dir)
    assert collect_by_key(
        compliance_df, "month_end", "default_rate", "breaches", "months_in_breach"
    ) == {
        date(2023, 2, 28): (0, [], 0),
        date(2023, 3, 31): (0, ["delinquency_ratio"], 1),
        date(2023, 4, 30): (0, ["delinquency_ratio"], 2),
        date(2023, 5, 31): (4, ["delinquency_ratio", "default_rate"], 3),
    }


def test_final_instalment_is_tracked_until_default_or_payment(spark, folder_of):
    def collect_monthly_status(payments):
        compliance_df = covenant_compliance(
            spark, folder_of(**make_monthly_schedule(3), payments=payments)
        )
        return collect_by_key(
            compliance_df, "month_end", "performing", "delinquent", "defaulted"
        )

    assert collect_monthly_status([]) == {
        date(2023, 4, 30): (1, 1, 0),
        date(2023, 5, 31): (1, 0, 1),
    }
    late_payments = [payment(3, payment_date="2023-05-31")]
    assert collect_monthly_status(late_payments) == {
        date(2023, 4, 30): (1, 1, 0),
        date(2023, 5, 31): (1, 0, 0),
    }


def test_default_outside_pool_triggers_cross_default(spark, folder_of):
    tables = make_valued_tables(
        lease(1, leasename="Acme 1"),
        lease(2, leasename="Acme 2", status_detail="RESTRUCTURED"),
        lease(3, leasename="Acme 3", closingdate="2016-01-01", currency="MXN"),
    )
    tables["cashflows"][0]["ddate"] = "2024-01-01"
    terms = replace(DEFAULT_TERMS, run_rate=20.0)
    assert collect_sorted_rows(
        cross_default_exposure(spark, folder_of(**tables), terms)
    ) == [(1, "North", "ACME", 116, 0, 2, 0, Decimal("115.50"), False)]


def test_cross_default_flags_other_leases_of_same_lessee(spark, folder_of):
    tables = make_valued_tables(
        lease(1, leasename="Acme 1"),
        lease(2, leasename="ACME 2"),
        lease(3, leasename="Acme 3", funder=None),
        lease(4, leasename="Other 1"),
        lease(5, leasename=""),
        lease(6, leasename=""),
    )
    for non_defaulted_id in (2, 3, 4, 5):
        tables["cashflows"][non_defaulted_id - 1]["ddate"] = "2023-09-01"
    cross_default_df = cross_default_exposure(spark, folder_of(**tables))
    assert collect_by_key(
        cross_default_df, "lease_id", "defaulted_exposure", "visible_to_funder"
    ) == {
        2: (116, True),
        3: (116, False),
    }


def test_pledge_transfers_only_count_funder_changes_on_existing_leases(
    spark, folder_of
):
    changes = [
        change(1, "2024-04-30 23:59", funder="West"),
        change(2, "2024-04-30 23:59", funder="South", draw=900),
        change(3, "2024-05-01", funder="North"),
        change(4, "2024-05-02", funder="North", draw=5),
        change(5, "2024-05-03", "D"),
        change(6, "2024-05-04", "I", funder="South"),
    ]
    assert collect_sorted_rows(
        pledge_transfers(spark, folder_of(leases=[lease()], changes=changes * 2))
    ) == [
        (date(2024, 4, 1), "North", "South", "USD", 1, 900),
        (date(2024, 5, 1), "South", "North", "USD", 1, 1000),
    ]


def test_realised_residual_is_clamped_between_zero_and_amount_owed(spark, folder_of):
    tables = make_monthly_schedule(1, 2, 3, 4, 12)
    for residual_cashflow in tables["cashflows"][1:]:
        residual_cashflow |= {
            "is_residualvalue": 1,
            "pmt": 0,
            "residualval": 190,
            "buyout": 10,
        }
    payments = [payment(1), payment(2, 500, 0), payment(3, 100, 0), payment(4, -50, 0)]
    realised_df = residual_value_realisation(
        spark, folder_of(**tables, payments=payments)
    )
    assert collect_sorted_rows(realised_df) == [
        ("TRUE LEASE", "USD", 2023, 3, 1, 600, 300, 0.5)
    ]


def test_impairment_stage_determines_expected_loss_horizon(spark):
    pool_df = spark.sql("""SELECT *, 'North' AS funder, 1000 AS exposure
           FROM VALUES (1, 30, 40d, 1d), (2, 0, 2d, 0.4d), (3, 31, NULL, NULL), (4, 91, 9d, 0.8d)
               AS pool(lease_id, days_past_due, life, ltv)""")
    projection_df = spark.sql("""VALUES (1, 12, 0.2d), (0, 5, 0.01d), (2, 36, 0.7d)
               AS projection(start_bucket, horizon_months, p_over_90)""")
    assert collect_by_key(
        compute_expected_losses(pool_df, projection_df),
        "lease_id",
        "stage",
        "expected_loss",
    ) == {
        1: (1, approx(100)),
        2: (1, approx(1)),
        3: (2, approx(700)),
        4: (3, approx(375)),
    }


def test_principal_counts_as_prepaid_only_when_over_thirty_days_early(spark, folder_of):
    payments = [
        payment(5, payment_date="2023-04-01"),
        payment(6, payment_date="2023-04-01"),
    ]
    speeds_df = prepayment_speeds(
        spark, folder_of(**make_monthly_schedule(4, 5, 6, 12), payments=payments)
    )
    assert collect_by_key(speeds_df, "month_start", *speeds_df.columns[3:]) == {
        date(2023, 1, 1): (400, 0, 0, 400, 0, 0),
        **{date(2023, month, 1): (0, 0, 0, 400, 0, 0) for month in (2, 3)},
        date(2023, 4, 1): (0, 100, 100, 200, approx(1 / 3), approx(1 - (2 / 3) ** 12)),
        date(2023, 5, 1): (0, 100, 0, 100, 0, 0),
        **{date(2023, month, 1): (0, 0, 0, 100, 0, 0) for month in range(6, 12)},
    }


def test_unapplied_cash_matches_nearest_open_instalment(spark, folder_of):
    payments = [
        payment(3, payment_date="2023-03-01"),
        payment(91, payment_date="2023-03-02"),
        payment(92, payment_date="2023-04-16"),
        payment(93, payment_date="2023-04-17"),
        payment(94, payment_date="2023-06-15"),
        payment(95, payment_date="2023-06-16"),
        payment(96, 127, payment_date="2023-04-01"),
    ]
    matches_df = unapplied_cash_matches(
        spark, folder_of(**make_monthly_schedule(3, 4, 5), payments=payments)
    )
    assert collect_by_key(
        matches_df, "invoice_id", "candidates", "suggested_cashflow_id"
    ) == {
        91: (1, 4),
        92: (2, 4),
        93: (2, 5),
        94: (1, 5),
        95: (0, None),
        96: (0, None),
    }


def test_payments_are_allocated_to_oldest_instalment_first(spark, folder_of):
    amounts = {"2023-01-05": 60, "2023-01-06": 50, "2023-01-07": -5, "2023-01-08": 150}
    payments = [
        payment(2, amount, 0, payment_date=paid_on)
        for paid_on, amount in amounts.items()
    ]
    allocation_df = oldest_first_allocation(
        spark, folder_of(**make_monthly_schedule(1, 2), payments=payments)
    )
    assert collect_sorted_rows(allocation_df.drop("lease_id")) == [
        (date(2023, 1, 5), 1, 60, False),
        (date(2023, 1, 6), 1, 50, True),
        (date(2023, 1, 8), None, 40, False),
        (date(2023, 1, 8), 2, 110, True),
    ]


def test_irr_is_solved_in_range_and_null_out_of_range(spark, folder_of):
    factors = [0.09, 0.11, 1.0, 1.15, 10.9, 11.1]
    due_dates = {1: "2022-01-01", 2: "2023-01-01"}
    data_dir = folder_of(
        leases=[
            lease(n, draw=20_000, closingdate="2021-01-01") for n in range(len(factors))
        ],
        cashflows=[
            cashflow(
                10 * n + years, n, pmt=round(10_000 * factor**years, 2), ddate=due_date
            )
            for n, factor in enumerate(factors)
            for years, due_date in due_dates.items()
        ],
    )
    solved_factors = collect_by_key(
        lease_irr(spark, data_dir), "lease_id", "annual_factor"
    )
    too_low, *in_range, too_high = solved_factors.values()
    assert (too_low, too_high) == (None, None)
    assert in_range == approx(factors[1:-1], rel=1e-12)


def test_final_reamortized_payment_absorbs_rounding_difference(spark, folder_of):
    data_dir = folder_of(
        leases=[lease(coupon=0.1)],
        cashflows=[cashflow(month, ddate=date(2024, month, 15)) for month in (1, 2, 4)],
    )
    schedule_df = schedule_reamortization(spark, data_dir)
    assert collect_by_key(schedule_df, "period_no", "interest", "principal") == {
        1: (Decimal("3.00"), Decimal("99.01")),
        2: (Decimal("2.01"), Decimal("100.00")),
        3: (Decimal("1.01"), Decimal("100.99")),
    }
