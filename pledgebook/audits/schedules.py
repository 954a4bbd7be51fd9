"""Audit payment schedules: integrity checks, draw reconciliation and resync changes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct, when

from pledgebook.functions.money import TOTAL_TYPE, net_amount_owed
from pledgebook.functions.rules import is_false_or_null, first_matching_label
from pledgebook.operators import matching
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.sources.books import Books, read_books
from pledgebook.valuation.principal import compute_scheduled_principal

DRAW_TOLERANCE = Decimal("1.00")
FAULT_COLUMNS = (
    "missing_months",
    "repeated_months",
    "split_errors",
    "unplaced",
    "date_reversals",
)


def check_schedules(books: Books) -> DataFrame:
    """Return the `FAULT_COLUMNS` counts and a `sound` flag for each lease with instalments.

    Instalments are pre-aggregated by month number and date, so the row count per lease is bounded
    by its term and the number of distinct dates, regardless of how many assets it has.
    """
    has_split_error = is_false_or_null(col("pmt") == col("ipmt") + col("ppmt"))
    instalment_counts = (
        matching.get_live_cashflows(books)
        .filter("is_residualvalue = 0")
        .groupBy("lease_id", col("dmonth").cast("long").alias("dmonth"), "ddate")
        .agg(count("*").alias("rows"), count_if(has_split_error).alias("split_errors"))
    )
    prior_months_window = (
        Window.partitionBy("lease_id")
        .orderBy("dmonth")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    scheduled_date = when(col("dmonth").isNotNull(), col("ddate"))
    monthly_counts = (
        instalment_counts.withColumn(
            "is_reversed",
            scheduled_date < F.max(scheduled_date).over(prior_months_window),
        )
        .groupBy("lease_id", "dmonth")
        .agg(
            F.sum("rows").alias("instalments"),
            F.sum("split_errors").alias("split_errors"),
            _count_rows_where(scheduled_date.isNull()).alias("unplaced"),
            _count_rows_where(col("is_reversed")).alias("date_reversals"),
        )
    )
    term = when(col("duration") < 1, 0).otherwise(col("duration"))
    return (
        monthly_counts.join(matching.get_leases(books), "lease_id")
        .groupBy("lease_id", "duration")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in monthly_counts.columns[2:]
            ),
            (term - expr("count_if(dmonth BETWEEN 1 AND duration)")).alias(
                "missing_months"
            ),
            expr("count_if(dmonth IS NOT NULL AND instalments > 1)").alias(
                "repeated_months"
            ),
        )
        .selectExpr(
            "lease_id",
            "instalments",
            *FAULT_COLUMNS,
            f"{' + '.join(FAULT_COLUMNS)} <=> 0 AS sound",
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def reconcile_draws(books: Books, tolerance: Decimal = DRAW_TOLERANCE) -> DataFrame:
    """Compute `gap` (scheduled principal minus amount financed) per lease id in either source."""
    schedules = (
        compute_scheduled_principal(books)
        .filter("idlease IS NOT NULL")
        .selectExpr("idlease AS lease_id", "dmd_prin", "true AS has_schedule")
    )
    leases = matching.get_leases(books).withColumn("has_lease", lit(True))
    verdict = first_matching_label(
        {
            "no_lease": isnull("has_lease"),
            "no_schedule": isnull("has_schedule"),
            "unknown": isnull("gap"),
            "over": col("gap") > tolerance,
            "under": col("gap") < -tolerance,
        },
        otherwise="agrees",
    )
    return (
        leases.join(schedules, "lease_id", "full")
        .withColumn("gap", col("dmd_prin") - col("draw"))
        .select(
            "lease_id", "currency", "draw", "dmd_prin", "gap", verdict.alias("verdict")
        )
    )


def diff_resyncs(books: Books) -> DataFrame:
    """Compare the latest active and latest superseded rows per resynchronised lease and month."""
    cashflows = matching.get_all_cashflows(books).filter(
        "is_initial = 0 AND lease_id IS NOT NULL AND dmonth IS NOT NULL"
    )
    resynced_leases = (
        cashflows.filter("re_sync_status = 'Inactive'").select("lease_id").distinct()
    )

    def get_latest_cashflow(status: str) -> Column:
        row_struct = struct(
            "cashflow_id", net_amount_owed().cast(TOTAL_TYPE).alias("amount"), "ddate"
        )
        return F.max(when(col("re_sync_status") == status, row_struct))

    change_type = first_matching_label(
        {
            "added": isnull("old"),
            "dropped": isnull("new"),
            "repriced": expr("old.amount != new.amount"),
            "moved": expr("old.ddate IS DISTINCT FROM new.ddate"),
        }
    )
    return (
        skewed_lookup_join(cashflows, resynced_leases, ["lease_id"], "left_semi")
        .filter("re_sync_status IN ('Inactive', 'Active')")
        .groupBy("lease_id", "dmonth")
        .agg(
            get_latest_cashflow("Inactive").alias("old"),
            get_latest_cashflow("Active").alias("new"),
        )
        .withColumn("movement", change_type)
        .filter("movement IS NOT NULL")
        .selectExpr(
            "lease_id",
            "dmonth",
            "movement",
            "old.amount AS old_amount",
            "new.amount AS new_amount",
            "old.ddate AS old_date",
            "new.ddate AS new_date",
        )
    )


def schedule_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each live schedule for missing or duplicate months, wrong totals and date errors."""
    return check_schedules(read_books(spark, data_dir))


def draw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount financed on each lease with its scheduled principal."""
    return reconcile_draws(read_books(spark, data_dir))


def schedule_resync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what the latest resynchronisation changed in each schedule, month by month."""
    return diff_resyncs(read_books(spark, data_dir))
