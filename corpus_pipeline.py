"""Pipeline that turns raw documents into a sharded training data mixture.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Stages preserve all input columns regardless of name, process texts without truncation, and return
an empty result for empty input.

    spark-submit corpus_pipeline.py TABLES SHARDS
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from pledgebook.llm.cluster import store_result
from pledgebook.llm.columns import pack_rows, unpack_rows
from pledgebook.llm.decontamination import to_completion_tasks, find_leaks
from pledgebook.llm.mixing import (
    LANGUAGE_WEIGHTS,
    Mixture,
    resample_by_copies,
    fit_mix,
    language_classifier,
)
from pledgebook.llm.near_dedup import drop_near_duplicates
from pledgebook.llm.quality import apply_quality_rules, add_text_metrics
from pledgebook.llm.sharding import assign_shards, add_text_sizes, write_shards
from pledgebook.llm.tables import read_table
from pledgebook.session import build_session

# Downsample only: upsampling would reintroduce duplicates after deduplication.
MIXTURE = Mixture(LANGUAGE_WEIGHTS, budget=0.7, max_rate=1.0)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and entire sources that mostly fail these checks.

    Texts without a source are evaluated individually. Duplicate rows are kept or dropped together.
    """
    evaluated = apply_quality_rules(
        add_text_metrics(pack_rows(docs, "doc_id", "source", "text")).drop("text")
    )
    return unpack_rows(evaluated.filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id.

    Near duplicates share 80% of their five-word shingles. Null ids sort last, and null or blank
    texts are never treated as duplicates of another document.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item anywhere in their text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark_items = to_completion_tasks(read_table(spark, sf_dir, "benchmark"))
    return unpack_rows(
        find_leaks(pack_rows(docs, "text"), benchmark_items).filter(size("leaks") == 0)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the language weights, detecting language from the text alone.

    Null and empty texts are sampled like an average document. Duplicate rows are kept or dropped
    together.
    """
    classifier = language_classifier(spark, sf_dir)
    classified = classifier.classify(pack_rows(docs, "doc_id", "text")).drop("text")
    # Classification runs twice to avoid materializing a copy of all texts.
    return unpack_rows(
        resample_by_copies(
            fit_mix(classified, classifier.domains, MIXTURE).rate(classified)
        )
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `text_crc32`, `shard` and `slot` columns.

    Null texts have size 1, null ids sort first, and each duplicate row gets its own slot.
    """
    return assign_shards(add_text_sizes(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing and reading back each result.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_result(partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into the shards of a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents, benchmark and labels in Parquet"
    )
    parser.add_argument("shards", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.tables), args.shards)


if __name__ == "__main__":
    main()
