"""Load books into an embedded, in-memory Derby database, which needs no server or port."""

from uuid import uuid4

from pyspark.sql import SparkSession

from pledgebook.sources.books import table_path
from pledgebook.sources.catalogue import SOURCE_TABLES


def create_embedded_database(spark: SparkSession, data_dir: str) -> str:
    """Load the raw source tables from `data_dir` into a new database and return its JDBC URL."""
    null_log_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_log_method)
    url = f"jdbc:derby:memory:books{uuid4().hex};create=true"
    for table in SOURCE_TABLES:
        df = spark.read.parquet(table_path(data_dir, table))
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, table.name)
    return url
