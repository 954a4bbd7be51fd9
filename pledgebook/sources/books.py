"""The six source tables of a valuation and their Parquet readers."""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pledgebook import files
from pledgebook.sources import catalogue
from pledgebook.sources.catalogue import BOOKING_TIME_COLUMN, SchemaError, Table

log = logging.getLogger(__name__)


class Books:
    """The lessor's source tables, loaded lazily so that a job opens only the tables it uses."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = open_table

    @cached_property
    def leases(self) -> DataFrame:
        """The lease master, one row per lease."""
        return self._open_table(catalogue.LEASES)

    @cached_property
    def metrics(self) -> DataFrame:
        """Versions of each lease's credit metrics."""
        return self._open_table(catalogue.METRICS)

    @cached_property
    def cashflows(self) -> DataFrame:
        """Scheduled cash flows, including superseded ones."""
        return self._open_table(catalogue.CASHFLOWS)

    @cached_property
    def vat(self) -> DataFrame:
        """VAT financed with a cash flow."""
        return self._open_table(catalogue.VAT)

    @cached_property
    def invoices(self) -> DataFrame:
        """Invoices, including void ones."""
        return self._open_table(catalogue.INVOICES)

    @cached_property
    def payments(self) -> DataFrame:
        """Payments, including failed ones."""
        return self._open_table(catalogue.PAYMENTS)

    def replace(self, **tables: DataFrame) -> "Books":
        """Return a copy with the given tables replaced, e.g. `replace(leases=corrected)`."""
        unknown = [
            n
            for n in tables
            if not isinstance(getattr(Books, n, None), cached_property)
        ]
        if unknown:
            raise TypeError(f"the books have no table named {', '.join(unknown)}")
        books = Books(self._open_table)
        vars(books).update(vars(self), **tables)
        return books


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's Parquet path under `data_dir`: a single file or a directory of parts."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding the cost of schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_books(spark: SparkSession, data_dir: str) -> Books:
    """Return `Books` backed by the Parquet tables in `data_dir`."""
    return Books(lambda table: read_table(spark, data_dir, table))


def read_checked_books(
    spark: SparkSession, data_dir: str, fine_money: bool = False
) -> Books:
    """Return `Books` that raise `SchemaError` on access to a missing or incompatible table.

    A declared schema reads a missing column as nulls, so jobs that publish a valuation validate
    the stored schema against the catalogue first. Booking times are not required or read.
    Amounts with three or four decimals, or in floating point, are rejected unless `fine_money`.
    """

    def read_and_validate(table: Table) -> DataFrame:
        try:
            source_df = spark.read.parquet(table_path(data_dir, table))
        except AnalysisException as error:
            raise SchemaError(
                f"table {table.name} cannot be read from {data_dir}"
            ) from error
        return (
            table.without(BOOKING_TIME_COLUMN).with_money(fine_money).conform(source_df)
        )

    return Books(read_and_validate)


def validate_table_schemas(spark: SparkSession, data_dir: str) -> None:
    """Raise `SchemaError` if any table present in `data_dir` does not match the catalogue."""
    for table in catalogue.ALL_TABLES:
        if files.exists(spark, table_path(data_dir, table)):
            source_df = spark.read.parquet(table_path(data_dir, table))
            table.without(BOOKING_TIME_COLUMN).conform(source_df)
            if BOOKING_TIME_COLUMN in table.columns.keys() - map(
                str.lower, source_df.columns
            ):
                log.warning(
                    "table %s has no %s, which reads as null",
                    table.name,
                    BOOKING_TIME_COLUMN,
                )
