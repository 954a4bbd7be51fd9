"""Tests for the checkpoints that corpus operators leave in the shared checkpoint directory."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pledgebook.llm.cluster import store, store_result
from pledgebook.llm.sharding import assign_shards, add_text_sizes
from pledgebook.scratch import get_checkpoint_dir
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


@pytest.fixture
def new_steps(spark):
    """Return a function that lists the current test's remaining checkpoint paths, keyed by label."""
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    return lambda: {
        path.name.rpartition("-")[0]: path
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    }


def test_nested_store_result_deletes_intermediate_checkpoints(spark, new_steps):
    input_df = store(spark.range(10), "given")

    def build_outer():
        inner_df = store_result(
            lambda: store(input_df, "inner-step").filter("id > 2"), "inner"
        )
        assert set(new_steps()) == {"given", "inner"}
        return inner_df.filter("id < 5")

    assert sorted(row.id for row in store_result(build_outer, "outer").collect()) == [
        3,
        4,
    ]
    assert set(new_steps()) == {"given", "outer"}


def test_failure_cleans_up_without_affecting_later_checkpoints(spark, new_steps):
    def store_then_fail():
        store(spark.range(3), "step")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        store_result(store_then_fail, "result")
    store(spark.range(3), "later")
    assert set(new_steps()) == {"later"}


def test_sharding_checkpoints_exclude_text_column(spark, new_steps):
    assert assign_shards(
        add_text_sizes(make_documents(spark, enumerate(EDGE_CASE_TEXTS)))
    ).collect()
    assert all(
        "text" not in pq.read_table(path).column_names for path in new_steps().values()
    )
