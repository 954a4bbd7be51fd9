"""Generate small datasets far dirtier than real data. All names and corrupt lines are synthetic.

Values are sampled from short lists to produce key collisions, ties and exact boundary values.
Every nullable column is sometimes null, and every foreign key that can be orphaned sometimes is.
"""

import csv
import io
from datetime import timedelta
from random import Random

from tests import building
from tests.building import HEADER, day, moment

N_LEASES = 90
EDGE_CASE_TEXTS = (
    "",
    " ",
    "Straße 7",
    " two  spaces\t12 ",
    'quote " and, comma 3',
    "back\\slash\\",
    'escaped \\" quote',
    "line\nfeed 1",
    "both\r\nbreaks 2\n",
    "return\r",
    "ñandú 🚜 44",
    "# 5",
    "NULL",
    "77",
)
DUE_DATES = (
    *(f"2023-{month:02d}-01" for month in range(1, 13)),
    *("2022-02-28", "2023-07-31", "2023-08-31", "2023-10-31", "2023-11-30"),
    *("2024-01-15", "2024-01-31", "2024-02-29", "2024-04-01", "2025-06-30"),
)


class EdgeCaseBooksGenerator:
    """Generate reproducible random rows for all tables from a seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        leases = [self.lease(lease_id) for lease_id in range(N_LEASES)]
        cashflows = self.cashflows()
        invoices = self.invoices(cashflows)
        return {
            "leases": leases,
            "metrics": self.repeated([self.metric() for _ in range(4 * N_LEASES)]),
            "cashflows": cashflows,
            "vat": self.repeated(self.vat(cashflows)),
            "invoices": invoices,
            "payments": self.repeated(self.payments(invoices, cashflows)),
            "changes": self.repeated([self.change(n, leases) for n in range(N_LEASES)]),
            "exports": self.exports(leases),
            "quotes": self.repeated([self.quote() for _ in range(60)]),
            "requests": [self.request(n) for n in range(40)],
            "facilities": [self.facility(n) for n in range(30)],
            "drawings": self.repeated([self.drawing(n) for n in range(60)]),
        }

    def facility(self, terms_id: int) -> dict:
        return building.facility(
            terms_id,
            self.pick("North", "", "South, B", "North ", null=0.1),
            effective_from=self.pick(
                "2020-01-01", "2023-06-30", "2023-11-30", "2023-12-01"
            ),
            advance_rate=self.pick(0.0, 0.5, 0.825, 0.9),
            max_days_past_due=self.pick(29, 90, 700, null=0.3),
            max_ltv=self.pick(0.8, 2.0, null=0.3),
            max_life=self.pick(12, 60, null=0.3),
            lessee_limit=self.pick(0.075, 0.5, null=0.3),
            max_delinquency_ratio=self.pick(0.05, 0.5, null=0.3),
            max_default_rate=self.pick(0.15, 3.0, null=0.3),
        )

    def drawing(self, drawing_id: int) -> dict:
        return building.drawing(
            drawing_id,
            self.pick(-300, 0.01, 55.55, 4000),
            self.pick("North", "north", "South, B", "Elsewhere", null=0.2),
            value_date=self.mostly("2023-11-30", "2023-12-01"),
            currency=self.pick("MXN", "mxn", "USD"),
            status=self.mostly("SETTLED", "Settled"),
        )

    def pick(self, *values, null: float = 0.04):
        return None if self.random.random() < null else self.random.choice(values)

    def mostly(self, common_value, *rare_values):
        return (
            common_value
            if self.random.random() < 0.9
            else self.random.choice((None, *rare_values))
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def lease_id(self) -> int:
        """Return a skewed lease ID: about a third are hot key 7, and a few match no lease."""
        return (
            7 if self.random.random() < 1 / 3 else self.random.randrange(N_LEASES + 3)
        )

    def lease(self, lease_id: int) -> dict:
        closing_dates = (
            "2017-12-31",
            "2018-06-15",
            "2022-12-31",
            "2023-05-31",
            "2023-11-30",
        )
        return building.lease(
            lease_id,
            status_detail=self.mostly(
                self.pick("PAID", "CHARGED OFF"), "RESTRUCTURED", ""
            ),
            leasename=self.pick(*EDGE_CASE_TEXTS, f"Lessee {lease_id % 9} {lease_id}"),
            funder=self.pick(*["North"] * 6, "north", "", "South, B", null=0.1),
            product=self.pick("LOAN", "LEASE", ""),
            status=self.mostly(
                self.pick("ACTIVE", "TERMINATED"), "Active", "DRAFT", "BOOKED"
            ),
            draw=self.pick(0, -5, 100, 350.05, 900, 50_000, 1_000_000),
            currency=self.pick("MXN", "MXN", "USD", "USD", "mxn", "MXN ", ""),
            fx=self.pick(0.0, -0.0, 1.0, 19.6, 20.0, 20.4, 17.1234, -3.0),
            industry=self.pick(
                *"AABCDEFGHI", " a ", "", "straße", "STRASSE", "unknown"
            ),
            equipmenttype=self.pick(*EDGE_CASE_TEXTS, 'long "text", ' * 800),
            coupon=self.pick(0.0, 0.1, 0.15, 0.123449, 0.00005, 1.0, 1.5, -0.1),
            firstpaymentdate=self.pick(
                "2020-01-31", "2023-02-28", "2023-11-14", "2024-03-15"
            ),
            duration=self.pick(0, -3, 4, 12, 48),
            closingdate=self.mostly(
                self.pick(*closing_dates), "2017-12-30", "2023-12-01", "1923-05-01"
            ),
        )

    def metric(self) -> dict:
        delete_times = (
            "2023-03-31 23:59:59.999999",
            "2023-04-01",
            "2023-10-01 03:00",
            "2024-01-01",
        )
        return building.metric(
            self.mostly(self.random.randrange(N_LEASES + 3), 7),
            ltvfacilityde=self.pick(0.0, 0.6, 0.75, 0.9, null=0.15),
            irr=self.pick(0.0, -0.0, -0.05, 0.2, null=0.15),
            deleted_at=self.pick(*delete_times, null=0.6),
        )

    def cashflows(self) -> list[dict]:
        rows = [
            building.cashflow(
                lease_id=self.pick(self.lease_id(), null=0.01),
                dmonth=self.pick(*range(-1, 8)),
                ipmt=self.pick(0, 10, 10, 10.25),
                ppmt=self.pick(100, 100, 100.5, 0, -20, 0.07),
                pmt=self.pick(110, 110, 110, 110.75, 0, -10),
                residualval=self.mostly(0, 200),
                buyout=self.mostly(0, 0.5),
                is_residualvalue=self.mostly(0, 1, 1, 2),
                re_sync_status=self.mostly(
                    "Active", "Inactive", "Inactive", "Inactive", "active"
                ),
                is_initial=self.mostly(0, 0, 0, 1),
                ddate=self.pick(*DUE_DATES),
            )
            for _ in range(12 * N_LEASES)
        ]
        return [
            row | {"idtotalleasecf": n} for n, row in enumerate(self.repeated(rows))
        ]

    def vat(self, cashflows: list[dict]) -> list[dict]:
        return [
            building.vat_row(
                self.mostly(row["idtotalleasecf"], -1),
                self.mostly(row["idlease"], 8),
                self.pick(16, 16, 8.5, 0, -4),
            )
            for row in self.random.choices(cashflows, k=2 * len(cashflows))
        ]

    def invoices(self, cashflows: list[dict]) -> list[dict]:
        issue_times = ("2023-02-15", "2023-09-17", "2024-02-15 23:59:59", "2024-02-16")
        invoiced_cashflows = self.random.choices(cashflows, k=len(cashflows) * 3 // 2)
        return [
            building.invoice(
                invoice_id,
                self.mostly(row["idtotalleasecf"], -1),
                self.mostly(row["idlease"], 8),
                status_id=self.pick(1, 1, 3, 3, 4, 4, 2, 5),
                is_initial=self.pick(0, 0, 0, 0, 1, 2),
                created_at=self.pick(*issue_times),
            )
            for invoice_id, row in enumerate(invoiced_cashflows)
        ]

    def payments(self, invoices: list[dict], cashflows: list[dict]) -> list[dict]:
        due_dates = {row["idtotalleasecf"]: row["ddate"] for row in cashflows}
        rows = []
        for invoice in self.random.choices(invoices, k=2 * len(invoices)):
            payment_delay = timedelta(
                days=self.random.choice((-4, 0, 0, 3, 6, 30, 31, 90, 91))
            )
            paid_on = (
                day(due_dates.get(invoice["cashflow_id"]) or "2023-05-01")
                + payment_delay
            )
            booking_lag = timedelta(
                hours=self.random.choice((0, 0, 72, 73, 191, 192, 1000))
            )
            rows.append(
                building.payment(
                    self.mostly(invoice["id"], -1, 3, 3),
                    self.pick(126, 126, 126, 63, 26, 20, 400, 0, -126),
                    self.pick(16, 16, 16, 8, 0, -16, null=0.1),
                    status_id=self.pick(1, 1, 1, 3, 3, 2, 4),
                    payment_date=self.pick(paid_on),
                    created_at=self.pick(moment(str(paid_on)) + booking_lag),
                )
            )
        return rows

    def change(self, change_id: int, leases: list[dict]) -> dict:
        lease_id = self.lease_id()
        changed_at = f"2024-04-{self.random.randint(1, 12):02d}"
        operation = self.random.choice("UUUIDDd")
        original = leases[lease_id % N_LEASES] | {"idleaseparameters": lease_id}
        values = self.random.choice(
            (self.lease(lease_id), original, original | {"fx": 18.5})
        )
        return building.change(change_id, changed_at, operation, lease_id, **values)

    def quote(self) -> dict:
        dates = (
            "2022-12-23",
            "2022-12-24",
            "2023-03-01",
            "2023-05-31",
            "2023-11-22",
            "2023-12-01",
        )
        return {
            "rate_date": self.random.choice(dates),
            "mxn_per_usd": self.pick(20.0, 20.0, 17.5, 0.0, -1.0, null=0.2),
            "published_at": self.pick("2023-12-01", "2023-12-02", null=0.4),
        }

    def request(self, request_id: int) -> dict:
        return building.request(
            request_id,
            requested_at=self.pick("2023-12-01", "2023-12-02", null=0.3),
            run_year=self.mostly("2023", "23", "1899", "2023 ", "２０２３"),
            run_month=self.mostly(self.pick("5", "05", "9", "11"), "13", "0", "1-1"),
            run_day=self.mostly(self.pick("30", "31", "1"), "001", "30\n"),
            fx=self.mostly(
                self.pick("17", "20.50"), "0.0", "17,5", "", "1e1", ".5", "5.", "-1"
            ),
            status_list=self.mostly(
                self.pick(["ACTIVE"] * 2, ["TERMINATED", "ACTIVE"]), [], [None]
            ),
            status_detail_ignore=self.mostly(self.pick([], ["PAID"]), ["PAID", None]),
            lease_id_list=self.mostly(self.pick([], [2, 2, 33], null=0.5), [1, None]),
        )

    def exports(self, leases: list[dict]) -> list[dict]:
        headers = [
            HEADER,
            f"\ufeff{HEADER.upper()}\r",
            HEADER,
            HEADER,
            HEADER.replace("l.", ""),
        ]
        headers += [f"{HEADER},l.extra,l.extra,", "", None, f"\ufeff\ufeff{HEADER}"]
        rows = building.export_file("header_only.csv")
        for file_index, header in enumerate(headers):
            sampled = self.random.choices(
                [*leases, self.lease(3), self.lease(N_LEASES + 1)], k=40
            )
            lines = [self.damaged(export_line(row)) for row in sampled]
            rows += building.export_file(
                f"part_{file_index}.csv", *lines, header=header
            )
        valid_lines = [export_line(row) for row in leases if "" not in row.values()]
        return rows + building.export_file("in_order.csv", *valid_lines)

    def damaged(self, line: str) -> str:
        without_id = line.partition(",")[2]
        bad_lines = (
            "",
            "\r",
            line[:25],
            f"{line},",
            f'"{line}',
            f'1"2,{without_id}',
            f"{line}\r\r",
        )
        bad_ids = (
            "",
            '""',
            '"12"',
            "1.0",
            " 5",
            "+5",
            "-0",
            "007",
            "9223372036854775808",
            "٣",
        )
        variants = (*bad_lines, *(f"{bad_id},{without_id}" for bad_id in bad_ids))
        return self.random.choice((line, f"{line}\r", self.random.choice(variants)))


def export_line(row: dict) -> str:
    """Serialize a lease row as a CSV export line."""
    dates = {
        c: f"{day(row[c]):%d/%m/%y}"
        for c in ("firstpaymentdate", "closingdate")
        if row[c]
    }
    buffer = io.StringIO()
    csv.writer(buffer).writerow((row | dates).values())
    return buffer.getvalue().removesuffix("\r\n")
