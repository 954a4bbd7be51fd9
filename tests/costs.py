"""Measure the bytes shuffled and written by the Spark jobs in a `with` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    """Bytes shuffled, and bytes written through Hadoop's file systems."""

    shuffled: int = 0
    written: int = 0


@contextmanager
def costs_of(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield the block's I/O metrics, populated on exit. Requires a local session."""
    metrics = IOMetrics()
    before = _read_io_metrics(spark)
    yield metrics
    after = _read_io_metrics(spark)
    metrics.shuffled, metrics.written = (
        after.shuffled - before.shuffled,
        after.written - before.written,
    )


def _read_io_metrics(spark: SparkSession) -> IOMetrics:
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    shuffle_bytes = context.statusStore().executorSummary("driver").totalShuffleWrite()
    return IOMetrics(
        shuffle_bytes, sum(counter.getBytesWritten() for counter in counters)
    )
