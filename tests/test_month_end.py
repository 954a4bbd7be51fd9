"""Test the output files written by the month-end run."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pledgebook.plans.backfill import valuation_requested_runs
from pledgebook.plans.resume import valuation_resume
from pledgebook.sources.catalogue import PAYMENTS, Table
from tests.building import lease, metric, request, make_valued_tables


def list_parquet_dirs(output_dir: Path) -> list[str]:
    store_dir = output_dir / "store"
    return sorted(
        {
            str(part_file.parent.relative_to(store_dir))
            for part_file in store_dir.rglob("*.parquet")
        }
    )


def read_report_rows(output_dir: Path, month: str = "2023-11") -> list[dict]:
    (report_path,) = (output_dir / "reports" / month).glob("*.csv")
    with report_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


@pytest.mark.parametrize("job", [valuation_resume, valuation_requested_runs])
@pytest.mark.usefixtures("like_a_cluster")
def test_report_is_written_as_single_csv_file(spark, folder_of, tmp_path, job):
    job(
        spark,
        folder_of(**make_valued_tables(*map(lease, range(30))), requests=[request()]),
        str(tmp_path),
    )
    assert len(read_report_rows(tmp_path)) == 30
