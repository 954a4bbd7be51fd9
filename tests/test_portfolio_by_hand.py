"""Test portfolio reports against hand-calculated results, covering boundary values and nulls."""

from tests.building import (
    cashflow,
    day,
    lease,
    metric,
    payment,
    request,
    make_valued_tables,
    make_tables_with_amounts,
)


def test_funder_collateral_summary(expect):
    loan = lease(2, product="LOAN", coupon=0.2, duration=None)
    tables = make_tables_with_amounts(
        (lease(1), 300), (loan, 100), (lease(3, funder=None), None)
    )
    tables["metrics"].append(metric(1, ltvfacilityde=1.0))
    north_totals = (2, 0, 2000.0, 400.0, 400.0, 0.14, 0.95, 14.0)
    unvalued_totals = (1, 1, 1000.0, None, None, None, None, None)
    expect("funder_collateral_summary", **tables)(
        (0, None, None, None, 3, 1, 3000.0, 400.0, 400.0, 0.14, 0.95, 14.0),
        (1, "North", None, None, *north_totals),
        (2, "North", "USD", None, *north_totals),
        (3, "North", "USD", "TRUE LEASE", 1, 0, 1000.0, 300.0, 300.0, 0.12, 1.0, 14.0),
        (3, "North", "USD", "LOAN", 1, 0, 1000.0, 100.0, 100.0, 0.2, 0.8, None),
        (1, None, None, None, *unvalued_totals),
        (2, None, "USD", None, *unvalued_totals),
        (3, None, "USD", "TRUE LEASE", *unvalued_totals),
    )


def test_portfolio_stratification(expect):
    at_boundary = lease(1, coupon=0.15, draw=50_000, duration=22)
    below_boundary = lease(2, coupon=None, draw=49_999.99, duration=21)
    expect(
        "portfolio_stratification",
        **make_tables_with_amounts(
            (at_boundary, 300), (below_boundary, 100), (lease(3), 0)
        ),
    )(
        ("North", "ltv", 3, 2, 400.0, 1.0),
        ("North", "season", 0, 2, 400.0, 1.0),
        ("North", "coupon", 2, 1, 300.0, 0.75),
        ("North", "coupon", -1, 1, 100.0, 0.25),
        *(("North", dimension, 1, 1, 300.0, 0.75) for dimension in ("life", "draw")),
        *(("North", dimension, 0, 1, 100.0, 0.25) for dimension in ("life", "draw")),
    )


def test_industry_concentration(expect):
    exposures = [
        (" freight ", 300),
        ("FREIGHT", 300),
        ("", 50),
        (None, 100),
        ("Ore", 150),
        ("Oil", 100),
    ]
    tables = make_tables_with_amounts(
        *(
            (lease(n, industry=industry), amount)
            for n, (industry, amount) in enumerate(exposures)
        )
    )
    expect("industry_concentration", **tables)(
        ("North", "FREIGHT", 2, 600.0, 0.6, 1, 450.0, 0.415),
        ("North", "UNKNOWN", 2, 150.0, 0.15, 2, 0.0, 0.415),
        ("North", "ORE", 1, 150.0, 0.15, 2, 0.0, 0.415),
        ("North", "OIL", 1, 100.0, 0.1, 4, 0.0, 0.415),
    )


def test_top_lessee_exposures(expect):
    exposures = [("Acme\t 1 ", 150), (" ACME 22", 50), (None, 700)]
    exposures += [(name, 10) for name in "KJIHGFEDCB"]
    tables = make_tables_with_amounts(
        *(
            (lease(n, leasename=name), amount)
            for n, (name, amount) in enumerate(exposures)
        )
    )
    expect("top_lessee_exposures", **tables)(
        ("North", 1, "ACME", 2, 200.0, 0.2),
        *(
            ("North", rank, name, 1, 10.0, 0.01)
            for rank, name in enumerate("BCDEFGHIJ", start=2)
        ),
    )


def test_fx_sensitivity(expect):
    mxn_lease = lease(1, currency="MXN", fx=34.4666)
    tables = make_tables_with_amounts(
        (mxn_lease, 172_333), (lease(2, currency="mxn"), 100), (lease(3), None)
    )
    usd_by_shock = {-20: 12_500, -10: 11_111.11, -5: 10_526.32, 0: 10_000}
    usd_by_shock |= {5: 9523.81, 10: 9090.91, 20: 8333.33}
    amounts = {
        shock: (v + 100.0, v + 100.0, v - 1e4, v - 5e3)
        for shock, v in usd_by_shock.items()
    }
    expect("fx_sensitivity", **tables)(
        *(
            ("North", shock, 17.2333 * (1 + shock / 100), *amounts[shock])
            for shock in usd_by_shock
        )
    )


def test_collateral_rollforward(expect):
    tables = make_tables_with_amounts(
        (lease(1, closingdate="2023-10-31"), 500),
        (lease(2, closingdate="2023-11-01", currency="MXN"), 180_421),
        (lease(3), None),
    )
    payments = [
        payment(1, 110, 0, payment_date=paid_on)
        for paid_on in ("2023-10-31", "2023-11-01")
    ]
    expect("collateral_rollforward", **tables, payments=payments)(
        ("North", 400.0, 1, 10_000.0, 110.0, 469.32, 10_759.32)
    )


def test_report_archive_trend(expect):
    leases = lease(1), lease(2, status="BOOKED"), lease(3, closingdate="2023-09-01")
    tables = make_valued_tables(*leases, lease(4, funder="", closingdate="2023-11-30"))
    tables["metrics"].append(metric(1))
    requests = [request(1, "2023-08-31", status_list=["ACTIVE", "BOOKED"]), request(2)]
    payments = [payment(1, 60, 0, payment_date="2023-09-01")]
    expect("report_archive_trend", **tables, requests=requests, payments=payments)(
        (day("2023-08-01"), "North", 2, 232.0, None, None, None, None),
        (day("2023-11-01"), "North", 2, 182.0, day("2023-08-01"), 1, 1, -50.0),
        (day("2023-11-01"), None, 1, 116.0, None, None, None, None),
    )


def test_runoff_ladder(expect):
    cashflows = [cashflow(1, ddate="2023-11-30"), cashflow(2, ddate="2023-12-01")]
    cashflows += [cashflow(3, ddate="2024-01-01", ipmt=None, residualval=50, buyout=5)]
    cashflows += [cashflow(n, n - 2, ddate="2023-12-31") for n in (4, 5)]
    leases = [lease(1), lease(2), lease(3, status="TERMINATED")]
    expect("runoff_ladder", leases=leases, cashflows=cashflows)(
        ("North", "USD", day("2023-10-01"), 2, 20, 200, 0, 1, 155),
        ("North", "USD", day("2024-01-01"), 1, 0, 100, 55, 1, 0),
    )


def test_collateral_audit_sample(expect):
    """For a total of 1,000, the sampling points are at 20, 60, 100 and so on."""
    amounts = [20, 39, 41, 900, -7]
    tables = make_tables_with_amounts(
        *((lease(n, funder=None), amount) for n, amount in enumerate(amounts))
    )
    expect("collateral_audit_sample", **tables)(
        (0, None, 20.0, 1, 40.0), (2, None, 41.0, 2, 80.0), (3, None, 900.0, 22, 880.0)
    )
