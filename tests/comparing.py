"""Compare a DataFrame with the result of a DuckDB query, or with other expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_by_key(result: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping a unique key to the value of one column, or to a tuple of several."""
    rows = collect_sorted_rows(result.select(key, *columns))
    values_by_key = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert the rows are equal as multisets, with a float tolerance for summation order."""
    actual_rows = collect_sorted_rows(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = collect_sorted_rows(expected) if is_table else _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert actual.dtypes == [
        (field.name, _to_spark_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def _to_spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if pa.types.is_list(arrow_type):
        return f"array<{_to_spark_type(arrow_type.value_type)}>"
    name = str(arrow_type).partition("[")[0]
    return {"int32": "int", "int64": "bigint", "bool": "boolean", "date32": "date"}.get(
        name, name
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
