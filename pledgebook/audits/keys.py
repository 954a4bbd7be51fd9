"""Audit duplicate keys, referential integrity and the resulting cash flow miscounts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from pledgebook.functions.rules import first_matching_label
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join, skewed_lookup_join
from pledgebook.operators.matching import CASHFLOW_KEY
from pledgebook.operators.narrowing import IdFilter
from pledgebook.scratch import materialize
from pledgebook.sources.books import Books, read_books
from pledgebook.valuation.parts import DUPLICATE_KEY_COLUMNS, residual_value


def find_duplicate_keys(books: Books) -> DataFrame:
    """Find duplicates of keys that the valuation expects to be unique.

    `variants` counts the distinct payloads: 1 means exact duplicates, more means conflicting values.
    """
    checks = [
        _find_duplicate_keys(
            "metrics_per_lease",
            matching.get_active_metrics(books),
            "lease_id",
            ["ltv", "irr"],
        ),
        _find_duplicate_keys(
            "vat_per_cashflow",
            matching.get_vat_rows(books),
            "cashflow_id",
            ["lease_id", "vatkept"],
        ),
        _find_duplicate_keys(
            "invoices_per_cashflow",
            matching.get_valid_invoices(books),
            "cashflow_id",
            ["lease_id", "is_initial"],
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def _find_duplicate_keys(
    check_name: str, df: DataFrame, key: str, payload_cols: Sequence[str]
) -> DataFrame:
    return (
        df.filter(col(key).isNotNull())
        .groupBy(col(key).alias("key_value"), *payload_cols)
        .count()
        .groupBy("key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
        .select(lit(check_name).alias("check_name"), "*")
    )


def find_broken_links(books: Books) -> DataFrame:
    """Find foreign keys that are null, orphaned, or reference another lease's cash flow.

    Rows are checked regardless of status and aggregated per key before joining the parent table.
    """

    def select_foreign_keys(
        link_name: str, df: DataFrame, lease_expr: str = "CAST(NULL AS bigint)"
    ) -> DataFrame:
        column = link_name.partition(".")[2]
        return df.selectExpr(
            f"'{link_name}' AS link_name",
            f"{column} AS ref_value",
            f"{lease_expr} lease",
        )

    def select_parent_keys(
        df: DataFrame, column: str, lease_expr: str = "CAST(NULL AS bigint)"
    ) -> DataFrame:
        return df.selectExpr(
            f"{column} AS ref_value", f"{lease_expr} AS owner", "true AS is_known"
        )

    lease_refs = [
        select_foreign_keys("keymetrics.idlease", books.metrics),
        select_foreign_keys("totalleasecf.idlease", books.cashflows),
        select_foreign_keys("vat.idlease", books.vat),
        select_foreign_keys("invoice.lease_id", books.invoices),
    ]
    cashflow_refs = [
        select_foreign_keys("vat.idcf", books.vat, lease_expr="idlease"),
        select_foreign_keys(
            "invoice.cashflow_id", books.invoices, lease_expr="lease_id"
        ),
    ]
    invoice_refs = [select_foreign_keys("payment.invoice_id", books.payments)]
    violations = [
        _find_broken_references(
            lease_refs, select_parent_keys(books.leases, "idleaseparameters")
        ),
        _find_broken_references(
            cashflow_refs,
            select_parent_keys(books.cashflows, "idtotalleasecf", lease_expr="idlease"),
        ),
        _find_broken_references(invoice_refs, select_parent_keys(books.invoices, "id")),
    ]
    return (
        reduce(DataFrame.unionByName, violations)
        .groupBy("link_name", "problem", "ref_value")
        .agg(F.sum("count").alias("row_count"))
    )


def _find_broken_references(
    ref_dfs: Sequence[DataFrame], parent_keys: DataFrame
) -> DataFrame:
    refs = reduce(DataFrame.unionByName, ref_dfs)
    ref_counts = refs.groupBy("link_name", "ref_value", "lease").count()
    problem = first_matching_label(
        {
            "missing": isnull("ref_value"),
            "unknown": isnull("is_known"),
            "other_lease": col("lease") != col("owner"),
        }
    )
    checked = shuffle_join(ref_counts, parent_keys, ["ref_value"], "left").withColumn(
        "problem", problem
    )
    return checked.filter("problem IS NOT NULL")


def find_miscounts(books: Books) -> DataFrame:
    """Find live cash flows that the valuation counts more than once or may merge as duplicates.

    `scheduled_count` and `due_count` are the number of times a cash flow is counted in the
    scheduled principal and in the amounts due. `twins` is the number of other cash flows on the
    same lease with identical values.
    """
    cashflows = matching.get_live_cashflows(books).withColumn("rv", residual_value())

    # Duplicate keys are rare. Detect them from a single narrow column per table, then prefilter
    # the join inputs to those keys.
    hash_expr = f"xxhash64({', '.join(DUPLICATE_KEY_COLUMNS)})"
    vat = matching.get_vat_rows(books)
    invoices = matching.get_valid_invoices(books)
    duplicate_keys = (
        cashflows.selectExpr("'values' AS kind", f"{hash_expr} AS key")
        .union(vat.selectExpr("'vat'", "cashflow_id"))
        .union(invoices.selectExpr("'invoice'", "cashflow_id"))
        .groupBy("kind", "key")
        .count()
        .filter("count > 1")
    )
    key_filter = IdFilter(materialize(duplicate_keys.select("key"), "repeated-keys"))
    vat = key_filter.keep(vat, "cashflow_id")
    invoices = key_filter.keep(invoices, "cashflow_id")
    candidates = key_filter.keep(cashflows, hash_expr)

    duplicate_counts = (
        candidates.groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg((count("*") - 1).alias("twins"))
        .filter("twins > 0")
    )
    duplicates = skewed_lookup_join(
        candidates, duplicate_counts, DUPLICATE_KEY_COLUMNS
    ).select(*CASHFLOW_KEY, "twins")
    vat_counts = vat.groupBy("cashflow_id").agg(count("*").alias("scheduled_count"))
    overcounted = (
        key_filter.keep(cashflows, "cashflow_id")
        .join(vat_counts.filter("scheduled_count > 1"), "cashflow_id", "left")
        .join(
            _find_conflicting_values(vat, "vatkept", "vat_amounts"),
            list(CASHFLOW_KEY),
            "left",
        )
        .join(
            _find_conflicting_values(invoices, "is_initial", "invoice_kinds"),
            list(CASHFLOW_KEY),
            "left",
        )
        .selectExpr(
            *CASHFLOW_KEY,
            "scheduled_count",
            "if(is_residualvalue = 1, 1, nvl(vat_amounts, 1)) * nvl(invoice_kinds, 1) AS due_count",
        )
        .filter("scheduled_count > 1 OR due_count > 1")
    )
    miscounts = overcounted.join(duplicates, list(CASHFLOW_KEY), "full")
    default_counts = {"scheduled_count": 1, "due_count": 1, "twins": 0}
    return matching.filter_to_known_leases(miscounts.fillna(default_counts), books)


def _find_conflicting_values(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count distinct `column` values (including null) per cash flow, keeping counts above 1."""
    distinct_values = df.select(*CASHFLOW_KEY, column).distinct()
    return (
        distinct_values.groupBy(*CASHFLOW_KEY)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > 1)
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that inflate row counts or amounts in the valuation."""
    return find_duplicate_keys(read_books(spark, data_dir))


def broken_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys that are null, orphaned, or reference another lease's cash flow."""
    return find_broken_links(read_books(spark, data_dir))


def cashflow_miscount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cash flows that the valuation counts more than once or may merge."""
    return find_miscounts(read_books(spark, data_dir))
