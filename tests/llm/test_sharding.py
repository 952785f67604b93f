"""Tests for hypergeometric sampling, the communication matrix, and the shard shuffle using them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtbook.llm import jobs
from courtbook.llm.hypergeometric import hypergeometric
from courtbook.llm.sharding import build_communication_matrix, shuffle_into_shards
from tests.llm.support import TEXT_SCHEMA, create_df, get_executed_plan
from tests.support.comparison import values


def sample_hypergeometric(spark, num_successes, num_failures, num_draws, num_samples):
    params = [
        F.lit(count).cast("long") for count in (num_successes, num_failures, num_draws)
    ]
    return np.array(
        values(spark.range(num_samples).select(hypergeometric(*params, F.col("id"))))
    )


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = np.bincount(sample_hypergeometric(spark, 7, 5, 8, 20_000)) / 20_000
    expected_pmf = [
        math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(8)
    ]
    assert frequencies == pytest.approx(expected_pmf, abs=0.012)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    samples = sample_hypergeometric(spark, 10**10, 3 * 10**10, 10_000, 400)
    assert samples.mean() == pytest.approx(2500, abs=8)
    assert samples.std() == pytest.approx(math.sqrt(10_000 * 3 / 16), rel=0.15)


def test_communication_matrix_has_exact_marginals_and_hypergeometric_variance(spark):
    sizes_df = create_df(
        spark, [(3 * sender, 40) for sender in range(300)], "sender long, rows long"
    )
    matrix = np.array(
        [
            quota
            for _, quota in values(build_communication_matrix(sizes_df, 300, 7, seed=1))
        ]
    )
    assert matrix.sum(axis=1).tolist() == [40] * 300
    assert matrix.sum(axis=0).tolist() == [1715] * 2 + [1714] * 5
    assert matrix.var() == pytest.approx(40 * (1 / 7) * (6 / 7), rel=0.12)


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    input_df = spark.range(0, 6001, numPartitions=5)
    sharded_df = shuffle_into_shards(input_df, 4)
    assignments = np.array(values(sharded_df))
    ids, shards, slots = assignments.T
    assert ids.tolist() == list(range(6001))
    for shard_id, size in enumerate([1501, 1500, 1500, 1500]):
        assert sorted(slots[shards == shard_id]) == list(range(size))
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.05
    assert (np.diff(shards) == 0).mean() == pytest.approx(0.25, abs=0.03)
    assert values(shuffle_into_shards(input_df, 4)) == values(sharded_df)
    assert values(shuffle_into_shards(input_df, 4, seed=1)) != values(sharded_df)
    assert get_executed_plan(sharded_df).count("Exchange hashpartitioning") == 1
    assert "Python" not in get_executed_plan(sharded_df)


def test_duplicate_and_null_rows_get_unique_slots(spark):
    duplicate_rows = [(None, None, None)] * 5 + [("a", 1, 2)] * 5
    input_df = create_df(spark, duplicate_rows, "shard string, ticket int, row int")
    sharded_df = shuffle_into_shards(input_df, 3)
    assert sharded_df.columns == ["shard", "ticket", "row", "slot"]
    assert values(sharded_df, "shard slot") == sorted(
        (i % 3, i // 3) for i in range(10)
    )
    assert values(sharded_df, "ticket") == [None] * 5 + [1] * 5
    assert shuffle_into_shards(input_df.limit(0), 3).isEmpty()


def test_manifest_has_sizes_and_checksums_with_fewer_rows_than_shards(spark, corpus):
    docs_df = create_df(
        spark, [(1, "123456789"), (2, None), (3, ""), (4, "é" * 500_000)], TEXT_SCHEMA
    )
    manifest_df = jobs.shuffled_shards(spark, corpus(documents=docs_df))
    assert values(manifest_df, "size") == [8, 8, 17, 1_000_008]
    assert values(manifest_df, "doc_id text_crc32")[:3] == [
        (1, 0xCBF43926),
        (2, None),
        (3, 0),
    ]
    assert values(manifest_df, "shard slot law") == [
        (shard, 0, "rows") for shard in range(4)
    ]
