"""Export each funder's leases to a CSV file in the layout that the funder expects."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    count_distinct,
    left,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from pledgebook import files
from pledgebook.functions.money import TOTAL_TYPE, total
from pledgebook.functions.text import CSV_DIALECT
from pledgebook.valuation.report import REPORT

CONTROL_COLUMN = "base_curr_as_of_fx_date"
PARTITION_COLUMNS = ("layout_no", "funder_key")


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a CSV file, as (report column, heading) pairs."""

    fields: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        unknown = [column for column, _ in self.fields if column not in REPORT.columns]
        if unknown or not self.fields:
            raise ValueError(f"a layout needs columns of the report, not {unknown}")
        names = [
            heading.lower() for heading in (*self.headings, *PARTITION_COLUMNS, "")
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                f"headings must be distinct, not empty and none of {PARTITION_COLUMNS}"
            )

    @property
    def headings(self) -> list[str]:
        return [heading for _, heading in self.fields]


def write_delivery(
    report: DataFrame,
    output_dir: str,
    default_layout: Layout,
    layouts: Mapping[str | None, Layout],
) -> DataFrame:
    """Overwrite `output_dir` with one CSV per funder and return a manifest read from the files.

    Null and empty funders are both treated as null. A control total is null if the layout omits
    its column. Runs one Spark job per layout, and a single task writes each funder's file.
    """
    unique_layouts = list(dict.fromkeys([default_layout, *layouts.values()]))
    funder = nullif(F.col("funder"), lit(""))
    overrides = (
        when(funder.eqNullSafe(name or None), unique_layouts.index(override))
        for name, override in layouts.items()
    )
    keyed_report = report.withColumns(
        {"layout_no": coalesce(*overrides, lit(0)), "funder_key": _folder_name(funder)}
    )
    for layout_no, layout in enumerate(unique_layouts):
        fields = (F.col(column).alias(heading) for column, heading in layout.fields)
        layout_df = keyed_report.filter(F.col("layout_no") == layout_no).repartition(
            "funder_key"
        )
        writer = files.overwrite_writer(
            layout_df.select(*PARTITION_COLUMNS, *fields)
        ).options(**CSV_DIALECT)
        writer.partitionBy(*PARTITION_COLUMNS).csv(
            output_dir, mode="append" if layout_no else "overwrite"
        )

    control_totals = (
        _read_control_totals(report.sparkSession, output_dir, *entry)
        for entry in enumerate(unique_layouts)
    )
    funders = keyed_report.select(funder.alias("funder"), "funder_key").distinct()
    return funders.join(reduce(DataFrame.union, control_totals), "funder_key").drop(
        "funder_key"
    )


def _folder_name(funder: Column) -> Column:
    """Build a readable, path-safe name that is unique even on case-insensitive file systems."""
    name = coalesce(funder, lit(""))
    slug = left(regexp_replace(name, "[^A-Za-z0-9]", ""), lit(40))
    return concat_ws("-", slug, left(md5(name), lit(16)))


def _read_control_totals(
    spark: SparkSession, output_dir: str, layout_no: int, layout: Layout
) -> DataFrame:
    """Return the header and control totals of each file in one layout.

    Each file is read by a single task, so the row with the lowest id is its header.
    """
    path = files.join_path(output_dir, f"layout_no={layout_no}")
    fields = [f"field_{i}" for i in range(len(layout.fields))]
    field_by_column = {
        column: F.col(fields[i]) for i, (column, _) in enumerate(layout.fields)
    }

    def read_grouped_by_file(header: bool) -> GroupedData:
        reader = spark.read.schema(", ".join(f"{name} string" for name in fields))
        reader.options(
            **CSV_DIALECT, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
        )
        df = reader.csv([path] if files.exists(spark, path) else [], header=header)
        name = regexp_extract("_metadata.file_path", "[^/]*/[^/]*/[^/]*$", 0)
        indexed_df = df.withColumns(
            {"file_name": name, "row": monotonically_increasing_id()}
        )
        return indexed_df.groupBy("file_name")

    def aggregate_or_null(
        column: str, agg_func: Callable[[Column], Column], dtype: str
    ) -> Column:
        return (
            agg_func(field_by_column[column])
            if column in field_by_column
            else lit(None)
        ).cast(dtype)

    control_total = aggregate_or_null(
        CONTROL_COLUMN, lambda col: total(col.cast(TOTAL_TYPE)), "double"
    )
    totals = read_grouped_by_file(header=True).agg(
        count("*").alias("report_rows"),
        aggregate_or_null("lease_id", count_distinct, "long").alias("leases"),
        control_total.alias("control_total"),
    )
    headers = read_grouped_by_file(header=False).agg(
        min_by(array(*fields), "row").alias("headings")
    )
    funder_key = regexp_extract("file_name", "funder_key=([^/]*)", 1)
    return headers.join(totals, "file_name").withColumn("funder_key", funder_key)
