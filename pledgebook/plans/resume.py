"""Resumable valuation that checkpoints its two expensive stages."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgebook import files
from pledgebook.scratch import materialize, new_scratch_path
from pledgebook.session import run_concurrently
from pledgebook.sinks.report_archive import write_report
from pledgebook.sources.books import Books, read_checked_books
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms
from pledgebook.valuation.dues import amounts_due
from pledgebook.valuation.principal import compute_scheduled_principal
from pledgebook.valuation.report import value_leases

STAGES: dict[str, Callable[[Books, date], DataFrame]] = {
    "amounts_due": amounts_due,
    "scheduled_principal": lambda books, _: compute_scheduled_principal(books),
}


def get_stage_path(stages_dir: str, stage_name: str, as_of: date) -> str:
    """Return a stage's checkpoint path, partitioned by date to prevent reuse across dates."""
    return files.join_path(stages_dir, stage_name, f"as_of={as_of.isoformat()}")


def save_missing_stages(
    spark: SparkSession, books: Books, as_of: date, stages_dir: str
) -> None:
    """Compute and save each stage that is incomplete for `as_of`. Completed stages read no data."""

    def save_stage(stage_name: str) -> None:
        stage_path = get_stage_path(stages_dir, stage_name, as_of)
        if not files.is_complete(spark, stage_path):
            files.overwrite_writer(STAGES[stage_name](books, as_of)).parquet(stage_path)

    run_concurrently(spark, save_stage, STAGES)


def join_stage_balances(principal: DataFrame, dues: DataFrame) -> DataFrame:
    """Join the `scheduled_principal` and `amounts_due` stages into balances for `value_leases`.

    Leases without scheduled principal are dropped; leases without dues get a null balance.
    """
    return principal.selectExpr("idlease AS lease_id", "dmd_prin").join(
        dues.selectExpr("idleaseparameters AS lease_id", "curr_dmd_prin"),
        "lease_id",
        "left",
    )


def finish_valuation(
    spark: SparkSession,
    books: Books,
    terms: ValuationTerms,
    stages_dir: str,
    archive_dir: str,
) -> DataFrame:
    """Write and return the monthly report, computing only the missing stages.

    If both stages are checkpointed, the only sources read are the lease master and credit metrics.
    """
    save_missing_stages(spark, books, terms.as_of, stages_dir)
    checkpoints = {
        name: spark.read.parquet(get_stage_path(stages_dir, name, terms.as_of))
        for name in STAGES
    }
    balances = join_stage_balances(
        checkpoints["scheduled_principal"], checkpoints["amounts_due"]
    )
    report = materialize(value_leases(books, balances, terms), "valuation")
    write_report(report, archive_dir, terms.as_of)
    return report


def valuation_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: ValuationTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Run the valuation in two phases that share only the `stages` directory in `output_dir`."""
    output_dir = output_dir or new_scratch_path(spark, "staged-valuation")
    stages_dir = files.join_path(output_dir, "stages")
    archive_dir = files.join_path(output_dir, "reports")
    save_missing_stages(
        spark, read_checked_books(spark, data_dir), terms.as_of, stages_dir
    )
    return finish_valuation(
        spark, read_checked_books(spark, data_dir), terms, stages_dir, archive_dir
    )
