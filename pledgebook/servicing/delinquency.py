"""Roll rates between delinquency buckets, and projections based on them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    transform,
    zip_with,
)

from pledgebook.functions.dates import month_end, month_number
from pledgebook.functions.money import zero_if_null
from pledgebook.operators.matching import get_leases
from pledgebook.servicing.settlement import settle_instalments
from pledgebook.sources.books import Books, read_books
from pledgebook.terms import DEFAULT_AS_OF

# Bucket 0 is current. Later buckets each span this many days past due; the last is open-ended.
BUCKET_DAYS = 30
WORST_BUCKET = 4
BUCKETS = range(WORST_BUCKET + 1)
HORIZON_MONTHS = 36


def assign_bucket(days_past_due: Column) -> Column:
    """Map the days past due of a lease's oldest open instalment to a delinquency bucket."""
    return least(ceil(days_past_due / BUCKET_DAYS), lit(WORST_BUCKET)).cast("int")


def compute_monthly_buckets(
    books: Books, as_of: date, until_settled: bool = False
) -> DataFrame:
    """Compute each lease's `bucket` at every `month` end from its first instalment to its last.

    `until_settled` extends the range to the month the lease is fully settled, capped at `as_of`.
    Instalments are aggregated by due date first, so each lease's window has one row per date.
    """
    settled_month = month_number(F.max(coalesce("settled_on", lit(date.max))))
    due_dates = (
        settle_instalments(books, as_of)
        .groupBy("lease_id", "ddate")
        .agg(settled_month.alias("settled_month"))
        .join(get_leases(books).select("lease_id"), "lease_id")
        .withColumn("due_month", month_number("ddate"))
    )
    lease_window = Window.partitionBy("lease_id")
    preceding_window = lease_window.orderBy("ddate").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_month = (
        month_number(lit(as_of))
        if until_settled
        else F.max("due_month").over(lease_window)
    )
    window_columns = {
        "earlier_settled": F.max("settled_month").over(preceding_window),
        "next_month": lead("due_month").over(lease_window.orderBy("ddate")),
        "last_month": last_month,
    }

    # Each due date covers the month ends at which it is open and those before the next due date,
    # starting once all earlier due dates are settled. This avoids exploding the same months
    # repeatedly for a lease that stops paying.
    settlement_bound = "settled_month" if until_settled else "settled_month - 1"
    month_bounds = {
        "first": expr("greatest(due_month, earlier_settled)"),
        "last": expr(
            f"least(last_month, greatest(due_month, {settlement_bound}, next_month - 1))"
        ),
    }
    bucket = assign_bucket(zero_if_null(datediff(month_end("month"), "oldest_open")))
    return (
        due_dates.withColumns(window_columns)
        .withColumns(month_bounds)
        .filter("first <= last")
        .withColumn("month", explode(sequence("first", "last")))
        .groupBy("lease_id", "month")
        .agg(expr("min(if(month < settled_month, ddate, NULL))").alias("oldest_open"))
        .select("lease_id", "month", bucket.alias("bucket"))
    )


def compute_bucket_transitions(buckets: DataFrame) -> DataFrame:
    """Return `from_bucket` and `to_bucket` per lease and `month`, excluding its first month."""
    previous_bucket = lag("bucket").over(
        Window.partitionBy("lease_id").orderBy("month")
    )
    transitions = buckets.withColumn("from_bucket", previous_bucket).withColumnRenamed(
        "bucket", "to_bucket"
    )
    return transitions.filter("from_bucket IS NOT NULL")


def compute_roll_rates(buckets: DataFrame) -> DataFrame:
    """Compute the lease count and `roll_rate` of each bucket transition per month end."""
    from_bucket_total = F.sum("leases").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return (
        compute_bucket_transitions(buckets)
        .groupBy(month_end("month").alias("month_end"), "from_bucket", "to_bucket")
        .agg(count("*").alias("leases"))
        .withColumn("roll_rate", col("leases") / from_bucket_total)
    )


def project_roll_rates(
    roll_rates: DataFrame, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Project the pooled roll rates as a Markov chain with the worst bucket as an absorbing state.

    Unobserved buckets are also absorbing. The transition matrix is aggregated into a single row.
    """

    def probability_sql(start: int, end: int) -> str:
        identity_entry = f"{int(start == end)}d"
        if start == WORST_BUCKET:
            return identity_entry
        count_sql = f"sum(if(from_bucket = {start} AND to_bucket = {end}, leases, 0))"
        return f"coalesce({count_sql} / sum(if(from_bucket = {start}, leases, NULL)), {identity_entry})"

    def advance_one_month(state_probs: Column, _: Column) -> Column:
        def compute_bucket_probability(transition_probs: Column) -> Column:
            joint_probs = zip_with(state_probs, transition_probs, lambda x, y: x * y)
            return least(
                aggregate(joint_probs, lit(0.0), lambda acc, x: acc + x), lit(1.0)
            )

        return transform("matrix", compute_bucket_probability)

    matrix = array(
        *(array(*(expr(probability_sql(s, end)) for s in BUCKETS)) for end in BUCKETS)
    )
    initial_state = array(
        *(expr(f"double(start_bucket = {bucket})") for bucket in BUCKETS)
    )
    return (
        roll_rates.agg(matrix.alias("matrix"))
        .withColumn("start_bucket", expr(f"explode(sequence(0, {WORST_BUCKET - 1}))"))
        .withColumn("horizon_months", expr(f"explode(sequence(1, {horizon_months}))"))
        .withColumn(
            "chances",
            aggregate(
                expr("sequence(1, horizon_months)"), initial_state, advance_one_month
            ),
        )
        .selectExpr(
            "start_bucket",
            "horizon_months",
            "chances[0] AS p_current",
            f"chances[{WORST_BUCKET}] AS p_over_90",
        )
    )


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute month-over-month lease counts and roll rates between delinquency buckets."""
    return compute_roll_rates(
        compute_monthly_buckets(read_books(spark, data_dir), as_of)
    )


def delinquency_projection(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project the probability that a lease in each bucket becomes over 90 days past due."""
    return project_roll_rates(delinquency_roll_rates(spark, data_dir, as_of))
