"""Test checks and audits against hand-computed expected rows. All invalid input is synthetic."""

from decimal import Decimal

from pledgebook.sources.catalogue import LEASES
from tests.building import (
    HEADER,
    cashflow,
    change,
    day,
    export_file,
    invoice,
    lease,
    metric,
    payment,
    request,
    make_valued_tables,
    vat_row,
)
from tests.odd_books import export_line


def test_run_request_check(expect):
    requests = [
        request(1, "2024-2-29", requested_at=None, lease_id_list=[4, 4, 5]),
        request(2, "2024-02-01"),
        request(3, "2024-02-02", fx="0.5"),
        request(4, "2023-02-29", fx="1,5"),
        request(5, fx="0"),
        request(6, status_list=[]),
        request(7, status_detail_ignore=None),
        request(8, lease_id_list=[1, None]),
    ]
    expect("run_request_check", requests=requests)(
        (1, day("2024-02-29"), 20.0, None, 2, False),
        (2, day("2024-02-01"), 20.0, None, 0, False),
        (3, day("2024-02-02"), 0.5, None, 0, True),
        (4, None, None, "bad_date", 0, False),
        (5, day("2023-11-30"), None, "bad_fx", 0, False),
        (6, day("2023-11-30"), 20.0, "bad_status_list", 0, False),
        (7, day("2023-11-30"), 20.0, "bad_ignore_list", 0, False),
        (8, day("2023-11-30"), 20.0, "bad_lease_list", 1, False),
    )


def test_export_header_check(expect):
    exports = export_file("marked", "", "x", header=f"\ufeff{HEADER.upper()}\r")
    exports += export_file("reordered", header=",".join(LEASES.header[::-1]))
    exports += export_file("bare", header=HEADER.replace("l.fx", "fx,fx"))
    exports += export_file("headless", "x", header=None)
    expect("export_header_check", exports=exports)(
        ("marked", [], [], True, True, 2),
        ("reordered", [], [], True, False, 0),
        ("bare", ["l.fx"], ["fx", "fx"], False, False, 0),
        ("headless", LEASES.header, [], False, False, 1),
    )


def test_lease_master_upsert(expect):
    changes = [change(1, "2024-04-02", "D", 1), change(9, "2024-04-01", "U", 1)]
    changes += [
        change(n, "2024-04-01", "U", 2, funder=funder)
        for n, funder in ((2, "West"), (8, None))
    ]
    changes += [change(3, "2024-04-01", "U", 4), change(4, "2024-04-01", "D", 5)]
    columns = "idleaseparameters", "funder", "last_change_id"
    expect(
        "lease_master_upsert",
        *columns,
        leases=[*map(lease, (1, 2, 3))],
        changes=changes * 2,
    )((2, None, 8), (3, "North", None), (4, "North", 3))


def test_lease_export_diff(expect):
    exported = [
        lease(1, fx=None),
        lease(3),
        lease(3),
        lease(4),
        lease(4, draw=1, funder=None),
    ]
    exports = export_file(
        "a", *map(export_line, [*exported, lease(5), lease(6, product="")])
    )
    leases = [lease(1, fx=None), lease(2), lease(3), lease(4), lease(6, product="")]
    expect("lease_export_diff", leases=leases, exports=exports)(
        (2, 1, 0, 0, "missing", []),
        (3, 1, 2, 2, "repeated", []),
        (4, 1, 2, 1, "changed", ["funder", "draw"]),
        (5, 0, 1, 0, "extra", []),
        (6, 1, 1, 0, "changed", ["product"]),
    )


def test_export_file_verdicts(expect):
    leases = [lease(1, fx=None), lease(2), lease(3)]
    line1, line2, _ = map(export_line, leases)
    exports = export_file("same", line1, "cut", line2) + export_file(
        "swapped", line2, line1
    )
    exports += export_file("longer", line1, line2, line2) + export_file("empty")
    exports += export_file("refused", line1, header="id")
    expect("export_file_verdicts", leases=leases, exports=exports)(
        ("same", 2, 2, True, True, None),
        ("swapped", 2, 2, True, False, 1),
        ("longer", 3, 2, False, False, 3),
        ("empty", 0, 0, True, True, None),
    )


def test_valuation_run_diff(expect):
    updates = {
        1: {"status": "DRAFT"},
        2: {},
        3: {"funder": None, "duration": 25},
        4: {"fx": 9.0},
    }
    changes = [
        change(n, "2024-04-01", "U", n, **values) for n, values in updates.items()
    ]
    tables = make_valued_tables(
        lease(1), lease(2, closingdate="2017-12-30"), lease(3), lease(4)
    )
    expect("valuation_run_diff", **tables, changes=changes)(
        (1, "removed", 1, 0, 116.0, None, []),
        (2, "added", 0, 1, None, 116.0, []),
        (3, "changed", 1, 1, 116.0, 116.0, ["funder", "term", "life"]),
    )


def test_lease_exclusion_reasons(expect):
    tables = make_valued_tables(
        lease(1, closingdate="2017-12-31"), lease(2, closingdate="2023-12-01")
    )
    tables["leases"].append(
        lease(3, status="Active", status_detail=None, closingdate=None)
    )
    tables["metrics"] += [metric(1), metric(3, deleted_at="2023-01-01")]
    tables["cashflows"].append(cashflow(3, 3, is_initial=1))
    expect("lease_exclusion_reasons", **tables)(
        (1, [], True, 2),
        (2, ["closing_date"], False, 0),
        (
            3,
            ["status", "status_detail", "closing_date", "no_metrics", "no_cashflow"],
            False,
            0,
        ),
    )


def test_payment_application(expect):
    invoices = [
        invoice(1),
        invoice(2, status_id=None),
        invoice(3, 99),
        invoice(4, 1, None),
    ]
    invoices += [invoice(5, 2, 9), invoice(6, 3)]
    payments = [payment(1, status_id=None), payment(1, payment_date=None)]
    payments += [payment(1, payment_date="2023-12-01"), payment(1, None)]
    payments += [payment(1, -5, None, payment_date="2023-11-30")]
    payments += [payment(n) for n in (None, 2, 3, 4, 5, 6)]
    cashflows = [cashflow(1), cashflow(2, 9), cashflow(3, re_sync_status="active")]
    tables = {"leases": [lease()], "cashflows": cashflows, "invoices": invoices}
    columns = "invoice_id", "net_amount", "cashflow_id", "lease_id", "outcome"
    expect("payment_application", *columns, **tables, payments=payments)(
        (1, 110, 1, 1, "not_cleared"),
        (1, 110, 1, 1, "undated"),
        (1, 110, 1, 1, "after_cutoff"),
        (1, 0, 1, 1, "applied"),
        (1, -5, 1, 1, "applied"),
        (None, 110, None, None, "no_invoice"),
        (2, 110, 1, 1, "void_invoice"),
        (3, 110, 99, 1, "no_cashflow"),
        (4, 110, 1, None, "lease_mismatch"),
        (5, 110, 2, 9, "no_lease"),
        (6, 110, 3, 1, "not_live"),
    )


def test_duplicate_key_audit(expect):
    expect(
        "duplicate_key_audit",
        metrics=[
            *[metric(1, irr=None)] * 2,
            metric(2),
            metric(2, deleted_at="2023-01-01"),
        ],
        vat=[vat_row(5), vat_row(5), vat_row(5, None), vat_row(None), vat_row(None)],
        invoices=[
            invoice(1, 7),
            invoice(2, 7, is_initial=1),
            invoice(3, 7, status_id=2),
        ],
    )(
        ("metrics_per_lease", 1, 2, 1),
        ("vat_per_cashflow", 5, 3, 2),
        ("invoices_per_cashflow", 7, 2, 2),
    )


def test_broken_reference_audit(expect):
    expect(
        "broken_reference_audit",
        leases=[lease(1), lease(2)],
        metrics=[metric(1), metric(9), metric(9)],
        cashflows=[cashflow(1), cashflow(2, None)],
        vat=[vat_row(1, 2), vat_row(2, 1), vat_row(1, None)],
        invoices=[invoice(1), invoice(2, 8, 9)],
        payments=[payment(1), payment(None)],
    )(
        ("keymetrics.idlease", "unknown", 9, 2),
        ("totalleasecf.idlease", "missing", None, 1),
        ("vat.idcf", "other_lease", 1, 1),
        ("vat.idlease", "missing", None, 1),
        ("invoice.cashflow_id", "unknown", 8, 1),
        ("invoice.lease_id", "unknown", 9, 1),
        ("payment.invoice_id", "missing", None, 1),
    )


def test_cashflow_miscount_audit(expect):
    cashflows = [cashflow(1), cashflow(2, is_residualvalue=1), cashflow(5, dmonth=5)]
    cashflows += [cashflow(3, buyout=None), cashflow(4, residualval=None, buyout=9)]
    vat = [
        vat_row(1),
        vat_row(1, 1, None),
        vat_row(1, 2, 5),
        vat_row(2),
        vat_row(2, 1, 3),
    ]
    invoices = [invoice(1), invoice(2, is_initial=None), invoice(3, 5), invoice(4, 5)]
    tables = {
        "leases": [lease()],
        "cashflows": cashflows,
        "vat": vat,
        "invoices": invoices,
    }
    expect("cashflow_miscount_audit", **tables)(
        (1, 1, 3, 4, 0), (2, 1, 2, 1, 0), (3, 1, 1, 1, 1), (4, 1, 1, 1, 1)
    )


def test_waterfall_formula_impact(expect):
    tables = make_valued_tables(lease(1), lease(2), lease(3))
    del tables["vat"][2]
    expect(
        "waterfall_formula_impact", **tables, payments=[payment(1), payment(2, 140, 10)]
    )((1, "USD", 0, 0, 0), (2, "USD", -20 + 6, 6, -20), (3, "USD", None, 100, None))


def test_late_payment_restatement(expect):
    booking_times = (None, "2023-11-30 23:59:59", "2023-12-01")
    payments = [payment(1, 30, 0, created_at=booked_at) for booked_at in booking_times]
    payments.append(payment(2, payment_date="2023-12-01", created_at="2023-12-01"))
    expect(
        "late_payment_restatement",
        **make_valued_tables(lease(1), lease(2)),
        payments=payments,
    )((1, "USD", 66, 36, -30, 1), (2, "USD", 116, 116, 0, 0))


def test_duplicate_payment_suspects(expect):
    days = ("01", "01", "04", "07", "11")
    payments = [
        payment(1, 50, None, payment_date=f"2024-01-{day_str}") for day_str in days
    ]
    payments += [payment(None), payment(2, 0), payment(3, status_id=2)] * 2
    expect("duplicate_payment_suspects", payments=payments)(
        (1, 50, day("2024-01-01"), day("2024-01-07"), 4, 1, 150)
    )


def test_schedule_integrity_audit(expect):
    cashflows = [cashflow(1), cashflow(2, dmonth=2), cashflow(3, 3), cashflow(4, 2)]
    cashflows += [
        cashflow(5, 2, pmt=110.01),
        cashflow(6, 2, dmonth=5, ddate="2023-05-31"),
    ]
    cashflows += [cashflow(7, 2, dmonth=4, ddate=None, ipmt=None)]
    leases = [lease(1, duration=2), lease(2, duration=4), lease(3, duration=None)]
    expect("schedule_integrity_audit", leases=leases, cashflows=cashflows)(
        (1, 2, 0, 0, 0, 0, 0, True),
        (2, 4, 2, 1, 2, 1, 1, False),
        (3, 1, None, 0, 0, 0, 0, False),
    )


def test_schedule_resync_changes(expect):
    old = [{"pmt": 1}, {}, {"dmonth": 2}, {"dmonth": 3}, {"dmonth": 4, "ddate": None}]
    new = [{}, {"dmonth": 3, "pmt": None, "buyout": 9}, {"dmonth": 4}, {"dmonth": 5}]
    cashflows = [
        cashflow(n, re_sync_status="Inactive", **row) for n, row in enumerate(old)
    ]
    cashflows += [cashflow(10 + n, **row) for n, row in enumerate(new)] + [
        cashflow(20, 2)
    ]
    due_date = day("2023-06-01")
    expect("schedule_resync_changes", cashflows=cashflows)(
        (1, 2, "dropped", 110, None, due_date, None),
        (1, 3, "repriced", 110, 9, due_date, due_date),
        (1, 4, "moved", 110, 110, None, due_date),
        (1, 5, "added", None, 110, None, due_date),
    )


def test_draw_reconciliation(expect):
    draws = {1: 115, 2: 114.99, 3: 117.01, 4: None, 5: 116}
    tables = make_valued_tables(*(lease(n, draw=draw) for n, draw in draws.items()))
    tables["leases"][-1] = lease(6)
    expect("draw_reconciliation", "lease_id", "dmd_prin", "gap", "verdict", **tables)(
        (1, 116, 1, "agrees"),
        (2, 116, Decimal("1.01"), "over"),
        (3, 116, Decimal("-1.01"), "under"),
        (4, 116, None, "unknown"),
        (5, 116, None, "no_lease"),
        (6, None, None, "no_schedule"),
    )


def test_closing_fx_audit(expect):
    closing_day_and_fx = {1: (8, 51.0), 2: (1, 51.5), 3: (9, 50.0), 4: (1, None)}
    leases = [
        lease(n, currency="MXN", closingdate=f"2023-01-0{closing_day}", fx=fx)
        for n, (closing_day, fx) in closing_day_and_fx.items()
    ]
    quotes = [{"rate_date": "2023-01-01", "mxn_per_usd": rate} for rate in (40.0, 50.0)]
    quotes.append({"rate_date": "2023-01-08", "mxn_per_usd": 0.0})
    quote_date = day("2023-01-01")
    expect("closing_fx_audit", leases=[*leases, lease(5)], quotes=quotes)(
        (1, day("2023-01-08"), 51.0, quote_date, 50.0, 1.02, "ok"),
        (2, quote_date, 51.5, quote_date, 50.0, 1.03, "off_market"),
        (3, day("2023-01-09"), 50.0, None, None, None, "no_quote"),
        (4, quote_date, None, quote_date, 50.0, None, "no_fx"),
    )
