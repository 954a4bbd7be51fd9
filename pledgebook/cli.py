"""Command-line interface. Arguments are validated before any output is written."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pledgebook import files
from pledgebook import terms as defaults
from pledgebook.jobs import JOBS
from pledgebook.plans.month_end import run_month_end
from pledgebook.plans.snapshot import (
    control_totals,
    snapshot_database,
    snapshot_extracts,
)
from pledgebook.portfolio.facilities import Facility
from pledgebook.scratch import temporary_folder
from pledgebook.session import build_session
from pledgebook.sources.books import (
    Books,
    validate_table_schemas,
    read_books,
    read_checked_books,
)
from pledgebook.sources.catalogue import INVOICES, LEASE_CHANGES, PAYMENTS, Table
from pledgebook.sources.database import Database
from pledgebook.streaming.amounts_due import start_amounts_due
from pledgebook.streaming.daily_collections import start_daily_collections
from pledgebook.streaming.feeds import read_feed
from pledgebook.streaming.funder_positions import start_funder_positions
from pledgebook.streaming.payment_ingest import start_payment_ingest
from pledgebook.streaming.payoff_bursts import start_payoff_bursts
from pledgebook.streaming.unpaid_invoices import start_invoice_alerts
from pledgebook.terms import ValuationTerms

STREAMS = (
    "payment_ingest",
    "daily_collections",
    "amounts_due",
    "invoice_alerts",
    "payoff_bursts",
    "funder_positions",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with an error message and status 2 on an invalid argument or table."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("pledgebook").setLevel(logging.INFO)
    try:
        args.command(args)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. `@FILE` reads arguments from a file, one per line."""
    parser = ArgumentParser(
        prog="pledgebook",
        description="Value leases pledged as collateral.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True)
    _configure_value_parser(
        commands.add_parser("value", help="run the month-end valuation")
    )
    _configure_snapshot_parser(
        commands.add_parser("snapshot", help="copy the source tables into Parquet")
    )
    _configure_run_parser(
        commands.add_parser("run", help="run another job or a report")
    )
    _configure_stream_parser(
        commands.add_parser("stream", help="keep a result current as files arrive")
    )
    return parser


def _configure_value_parser(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_value)
    _add_terms_args(parser)
    _add_source_args(parser, parquet=True)
    add_arg = parser.add_argument
    add_arg("--archive", required=True, help="folder of the monthly CSV reports")
    add_arg("--store", required=True, help="folder of the per-lease Parquet store")
    add_arg(
        "--lease", nargs="*", type=int, help="replace only these leases in the store"
    )
    add_arg(
        "--preview", type=int, default=0, metavar="ROWS", help="print the first rows"
    )
    add_arg(
        "--report-parts",
        type=int,
        default=1,
        help="CSV files in the report; default: 1",
    )


def _configure_snapshot_parser(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_snapshot)
    _add_source_args(parser, parquet=False)
    parser.add_argument("--output", required=True, help="folder of the snapshot")


def _configure_run_parser(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_run)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    add_arg = parser.add_argument
    add_arg("job", choices=JOBS, metavar="JOB")
    _add_terms_args(parser)
    add_arg("--tables", required=True, help="folder of Parquet tables")
    add_arg(
        "--output", help="folder for the results; without it the first rows are shown"
    )
    add_arg("--previous-as-of", type=date.fromisoformat, help="date of the run before")
    add_arg("--previous-rate", type=float, help="rate of the run before")
    add_arg(
        "--quarter-ends", nargs="+", type=date.fromisoformat, help="dates to look at"
    )
    _add_facility_args(parser)


def _configure_stream_parser(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_stream)
    add_arg = parser.add_argument
    add_arg("job", choices=STREAMS)
    _add_as_of_args(parser)
    add_arg("--feeds", required=True, help="folder with an inbox for each table")
    add_arg("--tables", help="folder of the Parquet tables that stand still")
    add_arg("--output", required=True, help="folder of the job's results and progress")
    add_arg("--every", type=float, metavar="SECONDS", help="default: catch up and stop")
    add_arg("--files-per-batch", type=int, help="default: all that have arrived")


def _add_as_of_args(parser: ArgumentParser) -> None:
    for part in ("year", "month", "day"):
        parser.add_argument(f"--{part}", type=int, help=f"{part} of the as-of date")


def _add_terms_args(parser: ArgumentParser) -> None:
    _add_as_of_args(parser)
    parser.add_argument("--fx", type=float, help="pesos per dollar on the as-of date")
    parser.add_argument(
        "--status",
        nargs="+",
        default=defaults.PLEDGEABLE_STATUSES,
        help="lease statuses to take",
    )
    parser.add_argument(
        "--ignore-detail",
        nargs="*",
        default=defaults.IGNORED_DETAILS,
        help="details to leave out",
    )
    parser.add_argument(
        "--first-closing",
        type=date.fromisoformat,
        default=defaults.FIRST_CLOSING,
        help="first closing date that is eligible",
    )
    parser.add_argument(
        "--clock",
        type=date.fromisoformat,
        default=defaults.now(),
        help="day on which age and remaining life are measured; default: now",
    )


def _add_source_args(parser: ArgumentParser, parquet: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    if parquet:
        source_group.add_argument("--tables", help="folder of Parquet tables")
    source_group.add_argument("--extracts", help="folder of CSV extracts")
    source_group.add_argument("--jdbc-url", help="address of the database")
    parser.add_argument("--jdbc-user", help="database user")
    parser.add_argument(
        "--jdbc-password-env", metavar="NAME", help="variable with the password"
    )
    parser.add_argument("--jdbc-connections", type=int, default=Database.connections)
    parser.add_argument(
        "--fine-money",
        action="store_true",
        help="accept four decimals and floating point",
    )


def _add_facility_args(parser: ArgumentParser) -> None:
    def share(text: str) -> Decimal:
        return Decimal(str(float(text)))

    add_arg = parser.add_argument_group(
        "terms to try instead of each funder's own"
    ).add_argument
    add_arg("--max-days-past-due", type=int)
    add_arg("--max-ltv", type=float)
    add_arg("--max-life-months", type=int)
    add_arg("--lessee-limit", type=share, help="share of the pool")
    add_arg("--advance-rate", type=share, help="share that is lent")


def _get_required_arg(args: Namespace, name: str):
    if getattr(args, name) is None:
        raise ValueError(f"--{name.replace('_', '-')} is required")
    return getattr(args, name)


def _parse_as_of(args: Namespace) -> date:
    return date(*(_get_required_arg(args, part) for part in ("year", "month", "day")))


def _parse_terms(args: Namespace) -> ValuationTerms:
    return ValuationTerms(
        as_of=_parse_as_of(args),
        run_rate=_get_required_arg(args, "fx"),
        statuses=tuple(args.status),
        ignored_details=tuple(args.ignore_detail),
        first_closing=args.first_closing,
        clock=args.clock,
    )


def _parse_facility(args: Namespace) -> Facility | None:
    values = {field.name: getattr(args, field.name) for field in fields(Facility)}
    overrides = {name: value for name, value in values.items() if value is not None}
    return Facility(**overrides) if overrides else None


def _parse_database(args: Namespace) -> Database:
    options = {"user": args.jdbc_user} if args.jdbc_user else {}
    if args.jdbc_password_env:
        if args.jdbc_password_env not in os.environ:
            raise ValueError("the variable named by --jdbc-password-env is not set")
        options["password"] = os.environ[args.jdbc_password_env]
    return Database(args.jdbc_url, options, args.jdbc_connections)


def _take_snapshot(spark: SparkSession, args: Namespace, folder: str) -> Books:
    if args.extracts:
        return snapshot_extracts(spark, args.extracts, folder, args.fine_money)
    return snapshot_database(spark, _parse_database(args), folder, args.fine_money)


@contextmanager
def _open_books(spark: SparkSession, args: Namespace) -> Iterator[Books]:
    """Read Parquet tables in place, or stage any other source in a temporary snapshot."""
    if args.tables:
        yield read_checked_books(spark, args.tables, args.fine_money)
        return
    with temporary_folder(spark, "snapshot") as folder:
        yield _take_snapshot(spark, args, folder)


def _handle_value(args: Namespace) -> None:
    terms = _parse_terms(args)
    spark = build_session(f"pledgebook value {terms.as_of}")
    with _open_books(spark, args) as books:
        run_month_end(
            books,
            terms,
            args.archive,
            args.store,
            lease_ids=args.lease,
            preview_rows=args.preview,
            report_parts=args.report_parts,
        )


def _handle_snapshot(args: Namespace) -> None:
    spark = build_session("pledgebook snapshot")
    _take_snapshot(spark, args, args.output)
    control_totals(spark, args.output).show(truncate=False)


def _handle_run(args: Namespace) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters

    # Dates and rates have library defaults, but scheduled runs must pass them explicitly.
    resolvers = {
        "terms": lambda: _parse_terms(args),
        "as_of": lambda: _parse_as_of(args),
        "clock": lambda: args.clock,
        "output_dir": lambda: _get_required_arg(args, "output"),
        "previous_as_of": lambda: _get_required_arg(args, "previous_as_of"),
        "previous_rate": lambda: _get_required_arg(args, "previous_rate"),
        "quarter_ends": lambda: _get_required_arg(args, "quarter_ends"),
        "facility": lambda: _parse_facility(args),
    }
    job_kwargs = {
        name: resolve() for name, resolve in resolvers.items() if name in job_params
    }
    spark = build_session(f"pledgebook {args.job}")
    validate_table_schemas(spark, args.tables)
    result_df = job(spark, args.tables, **job_kwargs)
    if not args.output:
        result_df.show()
    elif "output_dir" not in job_params:
        files.overwrite_writer(result_df).parquet(
            files.join_path(args.output, args.job)
        )


def _handle_stream(args: Namespace) -> None:
    spark = build_session(f"pledgebook {args.job}")
    options = {
        "folder": args.output,
        "every": timedelta(seconds=args.every) if args.every else None,
    }

    def read_stream(table: Table) -> DataFrame:
        return read_feed(
            spark, files.join_path(args.feeds, table.name), table, args.files_per_batch
        )

    def load_books() -> Books:
        validate_table_schemas(spark, _get_required_arg(args, "tables"))
        return read_books(spark, args.tables)

    match args.job:
        case "payment_ingest":
            query = start_payment_ingest(read_stream(PAYMENTS), **options)
        case "daily_collections":
            query = start_daily_collections(
                read_stream(PAYMENTS), load_books(), **options
            )
        case "amounts_due":
            query = start_amounts_due(
                read_stream(PAYMENTS), load_books(), _parse_as_of(args), **options
            )
        case "invoice_alerts":
            query = start_invoice_alerts(
                read_stream(INVOICES), read_stream(PAYMENTS), **options
            )
        case "payoff_bursts":
            query = start_payoff_bursts(
                read_stream(PAYMENTS), load_books().invoices, **options
            )
        case _:
            query = start_funder_positions(
                read_stream(LEASE_CHANGES), load_books().leases, **options
            )
    query.awaitTermination()
