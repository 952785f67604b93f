"""Test the query plan properties that jobs need to scale: pruned scans and skew handling."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtbook.marts.playoffs import aggregate_playoff_runs
from courtbook.operators.combinations import skew_join_all
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import add_row_number, top_k, add_rank
from courtbook.plans.build import build_marts
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging
from courtbook.staging.models import find_superseded_entries
from tests.support.tables import make_rows


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def cluster(spark):
    """Return a session that plans queries on test data as if it were terabyte-scale."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 20,
        "adaptive.advisoryPartitionSizeInBytes": "2k",
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame in which half of the rows have the hot key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return cluster.range(0, 20_000, numPartitions=10).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_draft_scan_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan):
    picks_plan = plan(Staging(spark, sample_dir).picks("team_id"))
    pushed_filters = re.search(r"PushedFilters: (.*)", picks_plan)[1]
    assert (
        "EqualTo(lgid,NBA)" in pushed_filters
        and "IsNotNull(playerid)" in pushed_filters
    )
    read_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", picks_plan)[1])
    assert read_columns == ["draftyear", "draftround", "tmid", "playerid", "lgid"]


def test_draft_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, sample_dir, plan
):
    drafts_plan = plan(Staging(spark, sample_dir).drafts)
    assert "partial_min" in drafts_plan and "Window" not in drafts_plan
    assert drafts_plan.count(") Exchange") == 1


def test_playoff_run_aggregation_uses_one_scan_and_one_shuffle(spark, sample_dir, plan):
    runs_plan = plan(aggregate_playoff_runs(Staging(spark, sample_dir).playoffs))
    assert (runs_plan.count(") Scan parquet"), runs_plan.count(") Exchange")) == (1, 1)


def test_top_k_applies_limit_before_shuffle(skewed, plan):
    assert "row_number(), 3, Partial" in plan(top_k(skewed, ["key"], [F.desc("id")], 3))
    assert "TakeOrderedAndProject" in plan(top_k(skewed, [], [F.desc("id")], 3))


def test_lookup_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key", "left")) > 0.5
    assert largest_task_share(lookup(skewed, counts_df, ["key"])) < 0.2


def test_rank_and_row_number_split_skewed_group(skewed):
    scored_df = skewed.withColumn("score", F.col("id") % 4)
    assert largest_task_share(add_rank(scored_df, "score", "rank", ["key"])) < 0.2
    assert largest_task_share(add_row_number(skewed, ["key"], ["id"], "number")) < 0.2


def test_skew_join_splits_hot_key_on_right_side(cluster, skewed):
    keys_df = cluster.range(20_000).toDF("key")
    assert largest_task_share(skew_join_all(keys_df, [skewed], ["key"])) < 0.2


def test_skew_join_splits_single_key_fan_out_of_identical_rows(cluster):
    right_dfs = [
        cluster.range(700).selectExpr("0 AS key", f"1 AS {name}") for name in "ab"
    ]
    assert (
        largest_task_share(
            skew_join_all(cluster.range(1).toDF("key"), right_dfs, ["key"])
        )
        < 0.2
    )


def test_salted_joins_are_never_broadcast(spark, plan):
    right_dfs = [
        spark.range(700).selectExpr("0 AS key", f"1 AS {name}") for name in "ab"
    ]
    join_plan = plan(skew_join_all(spark.range(1).toDF("key"), right_dfs, ["key"]))
    assert join_plan.count(") SortMergeJoin") == len(right_dfs)


def test_skew_join_materializes_only_hot_key_rows(cluster, skewed, tmp_path):
    with patch("courtbook.runtime.scratch.shared_folder", return_value=str(tmp_path)):
        skew_join_all(cluster.range(20_000).toDF("key"), [skewed], ["key"])
    stored_keys = [
        pq.read_table(path)["key"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert set().union(*stored_keys) == {0}


def test_superseded_draft_duplicates_are_spread_across_partitions(cluster, sources):
    source_dir = sources(drafts=make_rows("playerid", *["a"] * 3000))
    assert (
        largest_task_share(
            find_superseded_entries(Staging(cluster, source_dir).raw("drafts"))
        )
        < 0.2
    )


def test_skew_join_uses_plain_join_without_hot_keys(cluster, plan):
    keys_df = cluster.range(100).toDF("key")
    join_plan = plan(
        skew_join_all(keys_df, [keys_df.withColumn("detail", F.lit(1))], ["key"])
    )
    assert join_plan.count(") SortMergeJoin") == 1


def test_build_marts_deduplicates_drafts_only_once(spark, sources):
    staging = Staging(
        spark,
        sources(bios=make_rows("bioid", "a"), drafts=make_rows("playerid", "a", None)),
    )
    expected_drafts = staging.drafts.collect()
    input_files = []

    def store_mart(name, build):
        mart_df = build()
        input_files.extend(mart_df.inputFiles())
        return materialize(mart_df)

    build_marts(staging, store_mart)
    assert not [
        path
        for path in input_files + staging.drafts.inputFiles()
        if "drafts.parquet" in path
    ]
    assert sorted(staging.drafts.collect(), key=str) == sorted(expected_drafts, key=str)
