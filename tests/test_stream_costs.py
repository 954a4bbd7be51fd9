"""Check that bytes read by a small micro-batch barely grow with dataset and history size."""

from pathlib import Path

import pytest

from pledgebook.session import default_settings
from pledgebook.sources.books import read_books
from pledgebook.sources.catalogue import LEASE_CHANGES, PAYMENTS
from pledgebook.streaming.amounts_due import start_amounts_due
from pledgebook.streaming.daily_collections import start_daily_collections
from pledgebook.streaming.feeds import read_feed
from pledgebook.streaming.funder_positions import start_funder_positions
from pledgebook.streaming.payoff_bursts import start_payoff_bursts
from pledgebook.terms import DEFAULT_AS_OF
from tests.building import change, lease, payment, make_valued_tables, write_rows

DATASET_SIZES = (8_000, 80_000)
STREAM_STARTERS = {
    "dues": lambda stream_df, books, job_dir: start_amounts_due(
        stream_df, books, DEFAULT_AS_OF, job_dir
    ),
    "collections": start_daily_collections,
    "bursts": lambda stream_df, books, job_dir: start_payoff_bursts(
        stream_df, books.invoices, job_dir
    ),
    "positions": lambda stream_df, books, job_dir: start_funder_positions(
        stream_df, books.leases, job_dir
    ),
}

# Hadoop's counters exclude vectored reads, and its default read buffer exceeds the small file sizes.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}


@pytest.fixture(scope="module")
def folders(folder_of):
    return {
        size: folder_of(**make_valued_tables(*map(lease, range(size))))
        for size in DATASET_SIZES
    }


def get_bytes_read(spark) -> int:
    counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(counter.getBytesRead() for counter in counters)


def measure_small_batch_cost(
    spark, stream_name: str, data_dir: str, size: int, work_dir: Path
) -> int:
    table = LEASE_CHANGES if stream_name == "positions" else PAYMENTS

    def run_batch(batch_date: str, ids: range) -> int:
        def make_row(n: int) -> dict:
            return (
                payment(n, created_at=batch_date)
                if table is PAYMENTS
                else change(n, batch_date, lease_id=n)
            )

        write_rows(
            work_dir / "inbox" / f"{batch_date}.parquet",
            table,
            list(map(make_row, ids)),
        )
        bytes_before = get_bytes_read(spark)
        stream_df = read_feed(spark, str(work_dir / "inbox"), table)
        STREAM_STARTERS[stream_name](
            stream_df, read_books(spark, data_dir), str(work_dir / "job")
        ).awaitTermination()
        return get_bytes_read(spark) - bytes_before

    run_batch("2023-06-01", range(size))
    return run_batch("2023-06-02", range(500, 7000, 3000))


@pytest.mark.parametrize("stream", STREAM_STARTERS)
def test_small_batch_bytes_read_stay_bounded_with_10x_data(
    spark, folders, tmp_path, stream
):
    with default_settings(spark, READ_METRICS_CONF):
        small_dataset_bytes, large_dataset_bytes = (
            measure_small_batch_cost(
                spark, stream, folders[size], size, tmp_path / str(size)
            )
            for size in DATASET_SIZES
        )
    assert 0 < large_dataset_bytes < 1.5 * small_dataset_bytes
