"""Build small corpora for tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé\u00a0wörds 😀\x00\x1f end",
    "x" * 70_000,
]

# Names that collide with the operators' internal columns, and one that needs quoting.
CLASHING_COLUMNS = ["key", "row", "count", "n_rows", "a.b"]
CLASHING_COLUMNS += [
    "_key",
    "_keys",
    "_fields",
    "_host",
    "_part",
    "_rank",
    "_share",
    "_symbols",
    "_copy",
]


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text) pairs, with extra columns that operators must preserve."""
    return with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_records(result: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that the extra `make_documents` columns are unchanged."""
    rows = result.toArrow().to_pylist()
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows
