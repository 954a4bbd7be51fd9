"""Helpers for inspecting the physical plan of a DataFrame."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|GlobalLimit"
)


def plan_text(result: DataFrame) -> str:
    """Return the `explain("formatted")` output. After an action, this is the executed plan."""
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(result._jdf.queryExecution(), "formatted")


def assert_scalable_operators(result: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, Python UDFs or global limits."""
    assert UNSCALABLE_OPERATOR_PATTERN.findall(plan_text(result)) == []


def get_table_scans(result: DataFrame, table_name: str) -> list[str]:
    """Return the plan text for each scan of a table, including its pushed filters and columns."""
    return [
        node
        for node in plan_text(result).split("\n\n")
        if f"/{table_name}.parquet" in node
    ]


def measure_shuffle_sizes(result: DataFrame) -> list[list[int]]:
    """Execute the DataFrame and return the partition sizes in bytes for each shuffle."""
    result.collect()
    return list(_iter_shuffle_sizes(result._jdf.queryExecution().executedPlan()))


def _iter_shuffle_sizes(node: JavaObject) -> Iterator[list[int]]:
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffle_sizes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_shuffle_sizes(node.plan())
    for child_index in range(node.children().size()):
        yield from _iter_shuffle_sizes(node.children().apply(child_index))
