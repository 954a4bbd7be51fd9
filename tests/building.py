"""Build small books for tests. Each row factory provides defaults that a test can override."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pledgebook.sources import catalogue
from pledgebook.sources.catalogue import MONEY_TYPE, Table

TABLES = {
    "leases": catalogue.LEASES,
    "metrics": catalogue.METRICS,
    "cashflows": catalogue.CASHFLOWS,
    "vat": catalogue.VAT,
    "invoices": catalogue.INVOICES,
    "payments": catalogue.PAYMENTS,
    "changes": catalogue.LEASE_CHANGES,
    "exports": catalogue.LEASE_EXPORTS,
    "quotes": catalogue.FX_RATES,
    "requests": catalogue.RUN_REQUESTS,
    "facilities": catalogue.FACILITIES,
    "drawings": catalogue.DRAWINGS,
}
HEADER = ",".join(catalogue.LEASES.header)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def lease(lease_id: int = 1, **values) -> dict:
    return {
        "idleaseparameters": lease_id,
        "status_detail": "IN GOOD STANDING",
        "leasename": f"Lessee {lease_id}",
        "funder": "North",
        "product": "TRUE LEASE",
        "status": "ACTIVE",
        "draw": 1000,
        "currency": "USD",
        "fx": 20.0,
        "industry": "Freight",
        "equipmenttype": "Trucks",
        "coupon": 0.12,
        "firstpaymentdate": "2023-01-30",
        "duration": 24,
        "closingdate": "2023-01-01",
    } | values


def metric(lease_id: int | None = 1, **values) -> dict:
    return {
        "idlease": lease_id,
        "ltvfacilityde": 0.8,
        "irr": 0.15,
        "deleted_at": None,
    } | values


def cashflow(cashflow_id: int = 1, lease_id: int | None = 1, **values) -> dict:
    return {
        "idtotalleasecf": cashflow_id,
        "idlease": lease_id,
        "dmonth": 1,
        "ipmt": 10,
        "ppmt": 100,
        "pmt": 110,
        "residualval": 0,
        "buyout": 0,
        "is_residualvalue": 0,
        "re_sync_status": "Active",
        "is_initial": 0,
        "ddate": "2023-06-01",
    } | values


def vat_row(cashflow_id: int | None = 1, lease_id: int | None = 1, vatkept=16) -> dict:
    return {"idcf": cashflow_id, "idlease": lease_id, "vatkept": vatkept}


def invoice(
    invoice_id: int = 1, cashflow_id: int | None = 1, lease_id=1, **values
) -> dict:
    ids = {"id": invoice_id, "cashflow_id": cashflow_id, "lease_id": lease_id}
    return ids | {"status_id": 3, "is_initial": 0, "created_at": "2023-05-20"} | values


def payment(invoice_id: int | None = 1, amount=126, amount_vat=16, **values) -> dict:
    amounts = {"invoice_id": invoice_id, "amount": amount, "amount_vat": amount_vat}
    dates = {"payment_date": "2023-06-01", "created_at": "2023-06-01 12:00"}
    return amounts | dates | {"status_id": 1} | values


def change(
    change_id: int, changed_at: str, kind: str = "U", lease_id: int = 1, **values
) -> dict:
    row = {"idleaseparameters": lease_id} if kind == "D" else lease(lease_id, **values)
    return {"change_id": change_id, "changed_at": changed_at, "change_type": kind} | row


def request(request_id: int = 1, as_of: str = "2023-11-30", **values) -> dict:
    run_year, run_month, run_day = as_of.split("-")
    return {
        "request_id": request_id,
        "requested_at": "2023-12-02",
        "run_year": run_year,
        "run_month": run_month,
        "run_day": run_day,
        "fx": "20",
        "status_list": ["ACTIVE"],
        "status_detail_ignore": [],
    } | values


def facility(terms_id: int = 1, funder: str | None = "North", **values) -> dict:
    defaults = {"effective_from": "2020-01-01", "advance_rate": 0.5}
    return {"terms_id": terms_id, "funder": funder} | defaults | values


def drawing(
    drawing_id: int = 1, amount=100, funder: str | None = "North", **values
) -> dict:
    defaults = {"value_date": "2023-11-30", "currency": "USD", "status": "SETTLED"}
    return (
        {"drawing_id": drawing_id, "funder": funder, "amount": amount}
        | defaults
        | values
    )


def export_file(name: str, *lines: str, header: str | None = HEADER) -> list[dict]:
    numbered = enumerate([header, *lines], start=1)
    return [
        {"file_name": name, "line_no": n, "line_text": t}
        for n, t in numbered
        if t is not None
    ]


def make_valued_tables(*leases: dict) -> dict[str, list[dict]]:
    """Build tables in which each lease has metrics and one unpaid cash flow worth 116 with VAT."""
    ids = [row["idleaseparameters"] for row in leases]
    return {
        "leases": list(leases),
        "metrics": [metric(n) for n in ids],
        "cashflows": [cashflow(n, n) for n in ids],
        "vat": [vat_row(n, n) for n in ids],
        "invoices": [invoice(n, n, n) for n in ids],
    }


def make_tables_with_amounts(
    *leases_and_amounts: tuple[dict, int]
) -> dict[str, list[dict]]:
    """Build tables in which each lease is worth the given amount, none of which is due yet."""
    amounts = {row["idleaseparameters"]: amount for row, amount in leases_and_amounts}
    return make_valued_tables(*(row for row, _ in leases_and_amounts)) | {
        "cashflows": [
            cashflow(n, n, ppmt=amounts[n], ddate="2024-06-01") for n in amounts
        ],
        "vat": [vat_row(n, n, 0) for n in amounts],
    }


def make_monthly_schedule(*months: int) -> dict[str, list[dict]]:
    """Build a lease that owes 110 on the first of each given month of 2023, using months as ids."""
    return {
        "leases": [lease()],
        "cashflows": [cashflow(month, ddate=date(2023, month, 1)) for month in months],
        "invoices": [invoice(month, month) for month in months],
    }


def write_rows(path: Path, table: Table, rows: Sequence[dict]) -> None:
    """Write one Parquet file. Dates and timestamps may be strings, and amounts any numeric type."""
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no {unknown_columns}"
    columns = {
        name: pa.array(
            [_convert(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for name, dtype in table.columns.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_books(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all `TABLES` and return the folder path. Tables not given in `rows` are empty."""
    assert rows.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_rows(folder / f"{table.name}.parquet", table, rows.get(name, ()))
    return str(folder)


def _convert(value, dtype: str):
    converter = {MONEY_TYPE: Decimal, "date": day, "timestamp": moment}.get(dtype)
    return converter(str(value)) if converter and value is not None else value
