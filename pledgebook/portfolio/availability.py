"""Compare each funder's borrowing base with its drawn balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pledgebook.functions.money import (
    PESO,
    TOTAL_TYPE,
    to_dollars,
    is_peso,
    zero_if_null,
    total,
)
from pledgebook.portfolio.certificate import borrowing_base_certificate
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import DRAWINGS
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms


def compare_with_drawings(
    certificate: DataFrame, drawings: DataFrame, terms: ValuationTerms
) -> DataFrame:
    """Return `borrowing_base`, settled `movements` and dollars `drawn` per funder in either input.

    Movements are deduplicated. Peso amounts are summed before conversion to dollars.
    """
    settled_drawings = drawings.filter(
        (col("status") == "SETTLED") & (col("value_date") <= terms.as_of)
    )
    drawn_totals = (
        settled_drawings.select(
            "drawing_id", "funder", "amount", when(is_peso(), PESO).alias("currency")
        )
        .distinct()
        .groupBy("funder", "currency")
        .agg(count("*").alias("movements"), total("amount").alias("amount"))
        .withColumn("drawn", to_dollars("amount", terms.run_rate).cast(TOTAL_TYPE))
    )
    return (
        certificate.unionByName(drawn_totals, allowMissingColumns=True)
        .groupBy("funder")
        .agg(
            total("borrowing_base").alias("borrowing_base"),
            zero_if_null(F.sum("movements")).alias("movements"),
            total("drawn").alias("drawn"),
        )
    )


def facility_availability(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Report each funder's headroom or borrowing base deficiency."""
    certificate = borrowing_base_certificate(spark, data_dir, terms)
    positions = compare_with_drawings(
        certificate, read_table(spark, data_dir, DRAWINGS), terms
    )
    return positions.selectExpr(
        "funder",
        "double(borrowing_base)",
        "movements",
        "double(drawn)",
        "double(greatest(borrowing_base - drawn, 0)) AS headroom",
        "double(greatest(drawn - borrowing_base, 0)) AS deficiency",
        "if(borrowing_base > 0, double(drawn) / borrowing_base, NULL) AS utilisation",
    )
