"""Tests that exact corpus jobs match their reference SQL and native jobs run no Python on executors."""

import pytest

from pledgebook.llm import cluster
from pledgebook.llm.mixing import soft_domain_mix
from pledgebook.llm.near_dedup import minhash_near_dedup
from pledgebook.llm.quality import host_quality_rules
from pledgebook.llm.sharding import balanced_shards
from pledgebook.llm.substring_dedup import substring_dedup
from pledgebook.llm.url_filter import url_verdicts
from pledgebook.llm.warc_reader import warc_round_trip
from pledgebook.sql import load_statement
from tests.comparing import assert_matches_sql
from tests.plans import plan_text


@pytest.mark.parametrize(
    "job",
    [
        host_quality_rules,
        balanced_shards,
        warc_round_trip,
        url_verdicts,
        substring_dedup,
        minhash_near_dedup,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    result_df = job(spark, sample_dir).drop("text_crc32")
    assert_matches_sql(result_df, sample_dir, load_statement(job.__name__))


@pytest.mark.parametrize("job", [host_quality_rules, balanced_shards, soft_domain_mix])
def test_every_step_uses_only_built_in_functions(spark, sample_dir, monkeypatch, job):
    step_dfs = []
    original_materialize = cluster.materialize

    def materialize_spy(df, label):
        step_dfs.append(df)
        return original_materialize(df, label)

    monkeypatch.setattr(cluster, "materialize", materialize_spy)
    step_dfs.append(job(spark, sample_dir))
    plans = "".join(map(plan_text, step_dfs))
    assert len(step_dfs) > 1
    assert [
        node for node in ("Python", "Arrow", "RDD", "NestedLoop") if node in plans
    ] == []
