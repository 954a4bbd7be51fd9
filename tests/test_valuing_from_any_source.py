"""Tests for month-end valuation from a database, and with sub-cent amounts from every source."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit
from pledgebook.sources.books import read_checked_books, table_path
from pledgebook.sources.catalogue import EXTRACT_TABLES, PAYMENTS, SchemaError, Table
from pledgebook.sources.csv_extracts import write_extract
from pledgebook.sql import load_statement
from pledgebook.terms import DEFAULT_TERMS
from pledgebook.valuation.report import value_books
from tests.building import cashflow, lease, make_valued_tables
from tests.comparing import assert_matches_sql

MONTH_END_ARGS = "--year 2023 --month 11 --day 30 --fx 17.2333 --clock 2023-11-30"


def write_sub_cent_books(spark, folder_of, output_dir: Path, buyout_type: str) -> str:
    """Write Parquet and CSV books with two cash flows whose buyouts differ by less than a cent.

    If truncated to cents, they would be deduplicated and counted only once in the dues.
    """
    source_dir = folder_of(
        **make_valued_tables(lease())
        | {"cashflows": [cashflow(1), cashflow(2)], "invoices": []}
    )
    for table in EXTRACT_TABLES:
        df = table.cast(spark.read.parquet(table_path(source_dir, table)))
        if "buyout" in table.columns:
            df = df.withColumn(
                "buyout", expr("0.0023 * idtotalleasecf").cast(buyout_type)
            )
        if "vatkept" in table.columns:
            df = df.union(df.withColumn("idcf", lit(2)))
        df.write.parquet(table_path(str(output_dir), table))
        write_extract(df, str(output_dir), Table(table.name, dict(df.dtypes)))
    return str(output_dir)


def test_fine_money_rejects_five_decimal_places(spark, folder_of, tmp_path):
    books = read_checked_books(
        spark, write_sub_cent_books(spark, folder_of, tmp_path, "decimal(9,5)"), True
    )
    with pytest.raises(SchemaError, match="buyout is decimal"):
        value_books(books, DEFAULT_TERMS)


def test_fine_money_does_not_affect_whole_cent_amounts(spark, odd_dir):
    report_df = value_books(
        read_checked_books(spark, odd_dir, fine_money=True), DEFAULT_TERMS
    )
    assert_matches_sql(report_df, odd_dir, load_statement("lease_valuation"))
