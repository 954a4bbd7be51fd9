"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")


def document_key() -> Column:
    """Build a null-safe key that distinguishes documents with duplicate ids. Null ids sort last.

    Its fields are nullable to match the schema of a materialized copy. Otherwise, joining with
    such a copy would trigger another shuffle.
    """
    key = F.struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    return key.cast("struct<unnamed: boolean, id: long, variant: long>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    If inlined in a lambda, it would be evaluated once per array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array from one literal, which is much faster to plan than one per element."""
    csv_literal = lit(",".join(map(str, values)))
    return array_remove(split(csv_literal, ","), "").cast(f"array<{element_type}>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def pack_rows(docs_df: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the whole row as a struct, so its columns cannot be overwritten."""
    return docs_df.select(*input_cols, F.struct("*").alias("row"))


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the original columns from the struct added by `pack_rows`."""
    return df.select("row.*")
