"""Test the four CLI commands using the shared test SparkSession."""

from decimal import Decimal
from pathlib import Path

import pytest

from pledgebook import cli
from pledgebook.jobs import JOBS
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import EXTRACT_TABLES, PAYMENTS
from pledgebook.sources.csv_extracts import write_extract
from pledgebook.streaming.daily_collections import open_daily_totals
from tests.building import lease, payment, make_valued_tables, write_rows
from tests.comparing import collect_by_key

MONTH_END_ARGS = "--year 2023 --month 6 --day 30 --fx 10"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture(scope="module")
def tables(folder_of):
    leases = lease(1, currency="MXN"), lease(2), lease(3, status="BOOKED")
    return folder_of(**make_valued_tables(*leases), payments=[payment(1, 60, 0)])


@pytest.fixture(scope="module")
def extracts(spark, tables, tmp_path_factory):
    extracts_dir = str(tmp_path_factory.mktemp("extracts"))
    for table in EXTRACT_TABLES:
        write_extract(read_table(spark, tables, table), extracts_dir, table)
    return extracts_dir


def test_snapshot_prints_control_totals(spark, run, extracts, tmp_path, capsys):
    run(f"snapshot --extracts {extracts} --output {tmp_path}")
    assert "3000.00" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path), PAYMENTS).first().amount == 60


def test_run_forwards_job_arguments(spark, run, tables, tmp_path):
    job = "borrowing_base_certificate"
    facility_args = "--lessee-limit 1 --advance-rate 0.5"
    run(
        f"run {job} {MONTH_END_ARGS} {facility_args} --tables {tables} --output {tmp_path}"
    )
    assert spark.read.parquet(f"{tmp_path}/{job}").first().borrowing_base == Decimal(
        "119.30"
    )


def test_run_prints_result_without_output_path(run, tables, capsys):
    run(f"run lease_scheduled_principal --tables {tables}")
    assert "116.00" in capsys.readouterr().out


def test_run_rejects_table_with_missing_column(run, folder_of, capsys):
    data_dir = folder_of(**make_valued_tables(lease()))
    write_rows(Path(data_dir, "payment.parquet"), PAYMENTS.without("amount_vat"), [])
    with pytest.raises(SystemExit, match="2"):
        run(f"run lease_amounts_due {MONTH_END_ARGS} --tables {data_dir}")
    assert "amount_vat is missing" in capsys.readouterr().err


def test_run_warns_on_missing_created_at_column(run, folder_of, caplog):
    data_dir = folder_of()
    write_rows(Path(data_dir, "payment.parquet"), PAYMENTS.without("created_at"), [])
    run(f"run run_request_check --tables {data_dir}")
    assert caplog.messages == ["table payment has no created_at, which reads as null"]


def test_stream_processes_available_files_and_stops(spark, run, tables, tmp_path):
    for name in ("a", "b"):
        write_rows(
            tmp_path / "feeds" / "payment" / f"{name}.parquet", PAYMENTS, [payment(2)]
        )
    path_args = f"--feeds {tmp_path}/feeds --tables {tables} --output {tmp_path}/job"
    run(f"stream daily_collections {path_args} --files-per-batch 1")
    totals = open_daily_totals(spark, f"{tmp_path}/job")
    assert collect_by_key(totals.read(), "currency", "payments", "amount") == {
        "USD": (2, 252)
    }
    assert totals.last_version() == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("--year 2023 --month 2 --day 30 --fx 10 --tables {tables}", "range"),
        ("--year 2023 --month 6 --day 30 --tables {tables}", "--fx is required"),
        ("--year 2023 --month 6 --day 30 --fx 0 --tables {tables}", "above 0"),
        (f"{MONTH_END_ARGS} --tables {{tables}} --report-parts 0", "report_parts"),
        (f"{MONTH_END_ARGS} --tables {{tables}}/nowhere", "cannot be read"),
        (
            f"{MONTH_END_ARGS} --jdbc-url jdbc:none --jdbc-password-env NOT_SET_ANYWHERE",
            "is not set",
        ),
    ],
)
def test_invalid_argument_writes_no_output(
    run, tables, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit, match="2"):
        run(
            f"value {arguments.format(tables=tables)} --archive {tmp_path}/a --store {tmp_path}/s"
        )
    assert complaint in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_help_lists_all_jobs(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("run --help")
    assert set(JOBS) <= set(capsys.readouterr().out.split())
