"""Names and schemas of the lessor's tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType

MONEY_TYPE = "decimal(18,2)"
# Opt-in money type with four decimal places. Floating-point amounts are rounded to this scale.
PRECISE_MONEY_TYPE = "decimal(20,4)"

# When a row was booked. The valuation itself never reads it, so extracts leave it out.
BOOKING_TIME_COLUMN = "created_at"

# Other source types that are accepted for a catalogue type.
_ACCEPTED_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("boolean", "tinyint", "smallint"),
    "double": ("float",),
    PRECISE_MONEY_TYPE: ("float", "double"),
}
_MONEY_SCALES = {MONEY_TYPE: 2, PRECISE_MONEY_TYPE: 4}


class SchemaError(ValueError):
    """Raised when a table is missing or its schema does not match the catalogue."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name and an ordered mapping of columns to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    @property
    def id_column(self) -> str:
        """The first column: the table's primary key or a foreign key."""
        return next(iter(self.columns))

    @property
    def prefix(self) -> str:
        """The column name prefix used in CSV headers."""
        return f"{self.name[0]}."

    @property
    def header(self) -> list[str]:
        """The prefixed column names used in CSV headers."""
        return [self.prefix + column for column in self.columns]

    def without(self, column: str) -> "Table":
        """Return a copy without the given column."""
        return Table(
            self.name, {c: dtype for c, dtype in self.columns.items() if c != column}
        )

    def with_money(self, precise: bool) -> "Table":
        """Return a copy with money columns widened to `PRECISE_MONEY_TYPE` if `precise` is set."""
        money_columns = [
            c for c, dtype in self.columns.items() if precise and dtype == MONEY_TYPE
        ]
        return Table(
            self.name,
            {**self.columns, **dict.fromkeys(money_columns, PRECISE_MONEY_TYPE)},
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        )
        return spark.range(0).selectExpr(*nulls).filter("false")

    def cast(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in order and cast them to the declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.columns.items())
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate and `cast` external data.

        Raises `SchemaError` if a column is missing or cannot be cast safely.
        """
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        errors = [
            f"{column} is missing"
            for column in self.columns
            if column not in actual_types
        ]
        errors += [
            f"{column} is {actual_types[column].simpleString()}, not {dtype}"
            for column, dtype in self.columns.items()
            if column in actual_types
            and not _is_compatible_type(actual_types[column], dtype)
        ]
        if errors:
            raise SchemaError(f"table {self.name}: " + "; ".join(errors))
        return self.cast(df)


def _is_compatible_type(actual: DataType, expected: str) -> bool:
    if expected in _MONEY_SCALES and isinstance(actual, DecimalType):
        return (
            actual.scale <= _MONEY_SCALES[expected]
            and actual.precision - actual.scale <= 16
        )
    return actual.simpleString() in (expected, *_ACCEPTED_TYPES.get(expected, ()))


LEASES = Table(
    "leaseparameters",
    {
        "idleaseparameters": "bigint",
        "status_detail": "string",
        "leasename": "string",
        "funder": "string",
        "product": "string",
        "status": "string",
        "draw": MONEY_TYPE,
        "currency": "string",
        "fx": "double",
        "industry": "string",
        "equipmenttype": "string",
        "coupon": "double",
        "firstpaymentdate": "date",
        "duration": "int",
        "closingdate": "date",
    },
)
METRICS = Table(
    "keymetrics",
    {
        "idlease": "bigint",
        "ltvfacilityde": "double",
        "irr": "double",
        "deleted_at": "timestamp",
    },
)
CASHFLOWS = Table(
    "totalleasecf",
    {
        "idtotalleasecf": "bigint",
        "idlease": "bigint",
        "dmonth": "int",
        "ipmt": MONEY_TYPE,
        "ppmt": MONEY_TYPE,
        "pmt": MONEY_TYPE,
        "residualval": MONEY_TYPE,
        "buyout": MONEY_TYPE,
        "is_residualvalue": "int",
        "re_sync_status": "string",
        "is_initial": "int",
        "ddate": "date",
    },
)
VAT = Table("vat", {"idcf": "bigint", "idlease": "bigint", "vatkept": MONEY_TYPE})
INVOICES = Table(
    "invoice",
    {
        "id": "bigint",
        "cashflow_id": "bigint",
        "lease_id": "bigint",
        "status_id": "int",
        "is_initial": "int",
        BOOKING_TIME_COLUMN: "timestamp",
    },
)
PAYMENTS = Table(
    "payment",
    {
        "invoice_id": "bigint",
        "status_id": "int",
        "payment_date": "date",
        "amount": MONEY_TYPE,
        "amount_vat": MONEY_TYPE,
        BOOKING_TIME_COLUMN: "timestamp",
    },
)
LEASE_CHANGES = Table(
    "lease_change",
    {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "change_type": "string",
        **LEASES.columns,
    },
)
LEASE_EXPORTS = Table(
    "lease_export", {"file_name": "string", "line_no": "int", "line_text": "string"}
)
FX_RATES = Table(
    "fx_rate",
    {"rate_date": "date", "mxn_per_usd": "double", "published_at": "timestamp"},
)
RUN_REQUESTS = Table(
    "run_request",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "run_year": "string",
        "run_month": "string",
        "run_day": "string",
        "fx": "string",
        "status_list": "array<string>",
        "status_detail_ignore": "array<string>",
        "lease_id_list": "array<bigint>",
    },
)
FACILITIES = Table(
    "facility",
    {
        "terms_id": "bigint",
        "funder": "string",
        "effective_from": "date",
        "advance_rate": "double",
        "max_days_past_due": "int",
        "max_ltv": "double",
        "max_life": "int",
        "lessee_limit": "double",
        "max_delinquency_ratio": "double",
        "max_default_rate": "double",
    },
)
DRAWINGS = Table(
    "facility_drawing",
    {
        "drawing_id": "bigint",
        "funder": "string",
        "value_date": "date",
        "amount": MONEY_TYPE,
        "currency": "string",
        "status": "string",
    },
)

SOURCE_TABLES = (LEASES, METRICS, CASHFLOWS, VAT, INVOICES, PAYMENTS)
EXTRACT_TABLES = tuple(table.without(BOOKING_TIME_COLUMN) for table in SOURCE_TABLES)
OTHER_TABLES = (
    LEASE_CHANGES,
    LEASE_EXPORTS,
    FX_RATES,
    RUN_REQUESTS,
    FACILITIES,
    DRAWINGS,
)
ALL_TABLES = (*SOURCE_TABLES, *OTHER_TABLES)
