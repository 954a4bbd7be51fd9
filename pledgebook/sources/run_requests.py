"""Parse and validate the queue of valuation requests, whose arguments arrive as strings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    desc,
    exists,
    expr,
    isnull,
    row_number,
    trunc,
    when,
)

from pledgebook.functions.money import zero_if_null
from pledgebook.functions.rules import first_matching_label
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import RUN_REQUESTS

_DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"
_RATE_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's `as_of_date`, `run_rate`, first `problem`, `listed_leases`, `is_latest`.

    `is_latest` flags the most recent valid request for each as-of month, which takes precedence.
    """
    date_str = expr("run_year || '-' || run_month || '-' || run_day")
    rate = when(col("fx").rlike(_RATE_PATTERN), col("fx").try_cast("double"))
    validation_error = first_matching_label(
        {
            "bad_date": isnull("as_of_date"),
            "bad_fx": isnull("run_rate"),
            "bad_status_list": (zero_if_null(array_size("status_list")) == 0)
            | _contains_null("status_list"),
            "bad_ignore_list": isnull("status_detail_ignore")
            | _contains_null("status_detail_ignore"),
            "bad_lease_list": _contains_null("lease_id_list"),
        }
    )
    window = Window.partitionBy(trunc("as_of_date", "month"), "problem")
    row_num = row_number().over(
        window.orderBy(desc("requested_at"), desc("request_id"))
    )
    return (
        requests.withColumns(
            {
                "as_of_date": when(
                    date_str.rlike(_DATE_PATTERN), date_str.try_cast("date")
                ),
                "run_rate": when(rate > 0, rate),
                "listed_leases": zero_if_null(
                    array_size(array_distinct(array_compact("lease_id_list")))
                ),
            }
        )
        .withColumn("problem", validation_error)
        .withColumn("is_latest", isnull("problem") & (row_num == 1))
    )


def _contains_null(column: str) -> Column:
    return exists(column, lambda item: item.isNull())


def run_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request and flag the latest valid one for each month."""
    return validate_requests(read_table(spark, data_dir, RUN_REQUESTS)).select(
        "request_id", "as_of_date", "run_rate", "problem", "listed_leases", "is_latest"
    )
