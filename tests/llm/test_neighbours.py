"""Tests for cross-polytope LSH, and nearest-neighbour recall against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtbook.llm import neighbours
from courtbook.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from courtbook.llm.neighbours import IndexConfig, find_nearest_neighbours
from tests.llm.support import create_df
from tests.support.comparison import values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.array(matrix) / 8**0.5)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    tables = CrossPolytopeTables.fit(vectors, tables=3, bits=6, seed=0)
    probes = tables.probes(vectors, 1000)
    assert (probes[:, :, 0] == tables.buckets(vectors)).all()
    assert sorted(probes[0].ravel()) == list(range(3 * 64))


@pytest.mark.parametrize(
    "shape", ["on the sphere", "of many lengths, off centre, with a crowd"]
)
def test_recall_is_high_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape != "on the sphere":
        vectors = 50 + vectors * rng.lognormal(0, 1, (6000, 1))
        vectors[::3] = vectors[0]
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    config = IndexConfig(bucket_rows=16, sample_queries=40)
    results = np.array(
        values(find_nearest_neighbours(df, F.col("vec_id") % 50 == 0, index=config))
    )

    recalls = []
    for query_id, top_k in zip(
        range(0, 6000, 50), results.reshape(-1, 10, 4), strict=True
    ):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ids = top_k[:, 2].astype(int).tolist()
        assert top_k[:, :2].tolist() == [[query_id, rank] for rank in range(1, 11)]
        assert top_k[:, 3] == pytest.approx(distances[ids], rel=1e-14, abs=0)
        assert ids == sorted(set(ids), key=lambda vec_id: (distances[vec_id], vec_id))
        recalls.append(np.isin(np.argsort(distances, kind="stable")[:10], ids).mean())
    non_duplicate_recalls = np.delete(recalls, np.s_[::3])
    assert np.mean(recalls) >= 0.9 and non_duplicate_recalls.mean() >= 0.9


def test_result_is_independent_of_tables_per_pass(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 16))
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)

    def search(tables_per_pass):
        config = IndexConfig(
            tables=3, tables_at_once=tables_per_pass, bucket_rows=16, target_recall=0.7
        )
        return values(
            find_nearest_neighbours(df, F.col("vec_id") % 50 == 0, index=config)
        )

    assert search(2) == search(3)


def test_duplicate_vectors_get_exact_results_without_all_pairs_comparison(
    spark, monkeypatch
):
    duplicate_vectors = [(vec_id, [1.0, 2.0]) for vec_id in range(3000)]
    duplicate_rows = [(5000, [1.0, 3.0])] * 3000
    df = create_df(
        spark,
        [*duplicate_vectors, *duplicate_rows, (2999, [1.0, 3.5]), (5001, [9.0, 9.0])],
        VECTOR_SCHEMA,
    )
    original_search = neighbours._search
    input_counts = []

    def search_spy(indexed_df, queries, *args):
        input_counts.append((indexed_df.count(), queries.count()))
        return original_search(indexed_df, queries, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    result_df = find_nearest_neighbours(df, F.col("vec_id").isin(1, 2000, 5000), k=3)
    assert values(result_df, "query_id vec_id score") == [
        *[(1, vec_id, 0.0) for vec_id in (0, 2, 3)],
        *[(2000, vec_id, 0.0) for vec_id in (0, 1, 2)],
        *[(5000, 0, 1.0), (5000, 1, 1.0), (5000, 2999, 0.5)],
    ]
    assert max(input_counts) == (7, 3)


def test_skips_invalid_rows_and_returns_all_available_neighbours(spark):
    valid_rows = [(0, [1.0, 0.0]), (3, [1.0, 3.0]), (2, [1.0, -3.0])]
    valid_rows += [(2, [9.0, 9.0]), (4, [-99.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 0.0]),
        *[(100, vector) for vector in invalid_vectors],
    ]
    df = create_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"id": F.lit("own"), "vector": F.lit(1)}
    )
    is_query = F.col("vec_id") % 100 == 0
    minimal_config = IndexConfig(tables=1, bucket_rows=1, target_recall=0)
    result_df = find_nearest_neighbours(df, is_query, index=minimal_config)
    assert values(result_df) == [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 4, 100.0)]
    for degenerate_df in (
        df.limit(0),
        df.filter("vec_id = 0"),
        df.filter("vec_id > 0"),
    ):
        empty_df = find_nearest_neighbours(degenerate_df, is_query)
        assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
