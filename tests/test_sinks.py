"""Tests for keyed tables, batch logs and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import current_timestamp

from pledgebook.scratch import materialize, materialized, get_checkpoint_dir
from pledgebook.sinks.batch_log import BatchLog
from pledgebook.sinks.keyed_table import KeyedTable
from pledgebook.sources.catalogue import Table
from tests.comparing import collect_sorted_rows

PAIRS_TABLE = Table("pairs", {"key": "string", "value": "int"})


@pytest.fixture
def pairs(spark):
    return lambda values: spark.sql(f"VALUES {values} AS t(key, value)")


def test_commits_replace_and_delete_all_rows_for_a_key(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_TABLE, ["key"])
    assert (table.last_version(), collect_sorted_rows(table.read())) == (-1, [])
    table.write_snapshot(0, pairs("('a', 1), ('a', 2), ('b', 3), (NULL, 4), ('c', 5)"))
    table.commit(
        1, pairs("('a', 6), (NULL, 7), (NULL, 7)"), cleared=pairs("('a', 0), ('b', 0)")
    )
    table.commit(2, pairs("('b', 8)"), cleared=pairs("('a', 0)"))
    table.commit(2, pairs("('replayed', 0)"))

    assert collect_sorted_rows(table.read()) == [
        (None, 7),
        (None, 7),
        ("b", 8),
        ("c", 5),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [
        (None, 7),
        (None, 7),
        ("a", 6),
        ("c", 5),
    ]
    assert collect_sorted_rows(table.written_in(2)) == [("b", 8)]


def test_failed_commit_preserves_previous_state(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_TABLE, ["key"])
    table.write_snapshot(0, pairs("('a', 1)"))
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "if(id = 1, raise_error('lost'), 2) AS value"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.commit(1, failing_df.coalesce(1))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.commit(1, pairs("('a', 3)"))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_read_merges_only_latest_snapshot_and_later_changes(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_TABLE, ["key"], snapshot_every=2)
    for version in range(5):
        table.commit(
            version, pairs(f"('latest', {version}), ('key {version}', {version})")
        )
    assert collect_sorted_rows(table.read()) == [
        *((f"key {n}", n) for n in range(5)),
        ("latest", 4),
    ]
    input_dirs = {
        Path(part_file).parent.name for part_file in table.read().inputFiles()
    }
    assert input_dirs == {"0000000003.snapshot", "0000000004.changes"}


def test_batch_replay_is_idempotent(spark, pairs, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), PAIRS_TABLE)
    assert collect_sorted_rows(log.read()) == []
    for batch_id in (1, 2, 2):
        log.write(batch_id, pairs("('a', 1)"))
    assert collect_sorted_rows(log.read_numbered()) == [("a", 1, 1), ("a", 1, 2)]


def test_batch_compaction_limits_files_read(spark, pairs, tmp_path):
    log = BatchLog(spark, str(tmp_path), PAIRS_TABLE, merge_every=2)
    for batch_id in (1, 2, 3, 4, 4, 5, 6, 7):
        log.write(batch_id, pairs(f"('a', {batch_id})"))
        assert collect_sorted_rows(log.read_numbered()) == [
            ("a", n, n) for n in range(1, batch_id + 1)
        ]
    input_dirs = {
        part_file.split(f"{tmp_path}/")[1].split("/")[0]
        for part_file in log.read().inputFiles()
    }
    assert input_dirs == {"_merged-0-4", "_merged-4-6", "batch=6", "batch=7"}


def test_materialized_rows_are_stable_and_stored_in_checkpoint_dir(spark):
    df = materialize(spark.range(5).select(current_timestamp().alias("now")), "test")
    assert df.collect() == df.collect()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in part_file
        for part_file in df.inputFiles()
    )


def test_materialized_context_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3), "block") as df:
        assert df.count() == 3
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
