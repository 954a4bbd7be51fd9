"""Backfill the monthly report archive from the queue of run requests."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgebook import files
from pledgebook.scratch import materialize, new_scratch_path
from pledgebook.session import run_concurrently
from pledgebook.sinks.report_archive import month_folder, read_archive, write_report
from pledgebook.sources.books import Books, read_checked_books, read_table
from pledgebook.sources.catalogue import RUN_REQUESTS
from pledgebook.sources.run_requests import validate_requests
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.periods import dues_over_time, assign_period
from pledgebook.valuation.report import compute_balances_with, value_leases


@dataclass(frozen=True)
class BackfillRun:
    """The latest valid run request for a month."""

    request_id: int
    terms: ValuationTerms

    def receipt(self, archive_dir: str) -> str:
        """Return the path of the request's completion marker file.

        The marker is stored next to the report, so overwriting the report also removes it.
        """
        return files.join_path(
            month_folder(archive_dir, self.terms.as_of), f"_request_{self.request_id}"
        )


def backfill_archive(
    books: Books,
    requests_df: DataFrame,
    clock: date,
    archive_dir: str,
    rejected_dir: str,
) -> list[int]:
    """Write the report for each month whose latest valid request has not yet completed.

    Invalid requests are written to `rejected_dir` with their validation error. A request's lease
    list does not filter its report. Returns the IDs of the requests that were run.
    """
    spark = requests_df.sparkSession
    validated_df = validate_requests(requests_df)
    files.overwrite_writer(
        validated_df.filter("problem IS NOT NULL").drop("is_latest")
    ).parquet(rejected_dir)

    runs = _collect_latest_runs(validated_df, clock)
    pending_runs = [
        run for run in runs if not files.exists(spark, run.receipt(archive_dir))
    ]
    if pending_runs:
        _write_monthly_reports(spark, books, pending_runs, archive_dir)
    return [run.request_id for run in pending_runs]


def _collect_latest_runs(validated_df: DataFrame, clock: date) -> list[BackfillRun]:
    """Collect the run parameters to the driver. There is at most one run per calendar month."""
    runs = [
        BackfillRun(
            request.request_id,
            ValuationTerms(
                as_of=request.as_of_date,
                run_rate=request.run_rate,
                statuses=tuple(request.status_list),
                ignored_details=tuple(request.status_detail_ignore),
                clock=clock,
            ),
        )
        for request in validated_df.filter("is_latest").collect()
    ]
    return sorted(runs, key=lambda run: run.terms.as_of)


def _compute_balances_by_run(
    books: Books, run_terms: Sequence[ValuationTerms]
) -> DataFrame:
    """Compute balances for the leases included in any run, with one period per run."""
    combined_terms = replace(
        run_terms[-1],
        statuses=tuple({status for terms in run_terms for status in terms.statuses}),
        ignored_details=tuple(
            set.intersection(*(set(terms.ignored_details) for terms in run_terms))
        ),
    )
    period = assign_period([terms.as_of for terms in run_terms])
    return compute_balances_with(
        lambda filtered_books: dues_over_time(filtered_books, period),
        books,
        combined_terms,
    )


def _write_monthly_reports(
    spark: SparkSession, books: Books, runs: Sequence[BackfillRun], archive_dir: str
) -> None:
    """Compute the balances for all months in a single pass, then write each month's report."""
    balances_df = materialize(
        _compute_balances_by_run(books, [run.terms for run in runs]), "balances"
    )

    def write_month(period: int) -> None:
        run = runs[period]
        period_balances_df = balances_df.filter(
            f"period <= {period} AND (next_period > {period}) IS NOT FALSE"
        )
        write_report(
            value_leases(books, period_balances_df, run.terms),
            archive_dir,
            run.terms.as_of,
        )
        files.touch(spark, run.receipt(archive_dir))

    run_concurrently(spark, write_month, range(len(runs)))


def build_requested_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None, clock: date
) -> DataFrame:
    """Backfill `reports` under `output_dir` from the tables in `data_dir` and read the archive."""
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    archive_dir = files.join_path(output_dir, "reports")
    rejected_dir = files.join_path(output_dir, "rejected")
    requests_df = read_table(spark, data_dir, RUN_REQUESTS)
    backfill_archive(
        read_checked_books(spark, data_dir),
        requests_df,
        clock,
        archive_dir,
        rejected_dir,
    )
    return read_archive(spark, archive_dir)


def valuation_requested_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: date = DEFAULT_TERMS.clock,
) -> DataFrame:
    """Process the request queue and return the amounts from all archived reports."""
    return build_requested_reports(spark, data_dir, output_dir, clock).select(
        "report_month",
        "lease_id",
        "funder",
        "status",
        "currency",
        "draw",
        "base_as_of_fx_date",
        "base_curr_as_of_fx_date",
        "base_as_of_closing_fx",
        "base_curr_as_of_closing_fx",
    )
