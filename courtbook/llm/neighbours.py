"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Every row is indexed in one bucket per hash table. A query probes the most likely buckets in each
table, and the candidates are ranked by exact distance. Rows and queries are shuffled by bucket, so
neither side is broadcast, and skewed buckets are split into tiles. Duplicate vectors are indexed
only under the few ids that can win a tie, so search cost does not grow with the number of duplicates.

The number of probes is tuned to the data: exact neighbours are computed by brute force for a bounded
sample of the queries, and the probe count is increased until it reaches the target recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.llm.batches import enumerate_groups
from courtbook.llm.cross_polytope import CrossPolytopeTables
from courtbook.llm.joins import TILE_COLUMNS, assign_join_tiles
from courtbook.llm.rows import checkpoint_and_free_shuffle
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import top_k
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import release
from courtbook.runtime.session import get_shuffle_partitions

_LOG = logging.getLogger(__name__)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_TILE_ROWS = 1024
_CELL_ROWS = 16_384
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class IndexConfig:
    """LSH index parameters and size limits for the two samples used to tune the index.

    Each table shuffles a copy of the vectors. Searching ``tables_at_once`` tables per pass limits
    shuffle disk usage and does not change the result.
    """

    tables: int = 8
    tables_at_once: int = 4
    bucket_rows: int = 128
    target_recall: float = 0.97
    sample_rows: int = 2000
    sample_queries: int = 200
    seed: int = 0


def find_nearest_neighbours(
    df: DataFrame, is_query: Column, k: int = 10, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return ``k`` approximate neighbours for each ``is_query`` row, or all other rows if fewer.

    The input has ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a one-based
    ``rank``, ``vec_id`` and the exact double-precision distance as ``score``. Ties go to the smaller id.

    A row is excluded if its id is null, or if its vector is null, is zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows that share an id count as
    one, using their minimum distance.
    The result is empty if there are no queries or no candidates. Other columns are ignored.
    """
    points = checkpoint_and_free_shuffle(_select_valid_points(df, is_query))
    by_dim = points.groupBy(F.size("vector").alias("length"))
    dim_stats = by_dim.agg(
        F.count_distinct("id").alias("ids"), F.bool_or("is_query").alias("asked")
    )
    modal_dim = dim_stats.orderBy(F.desc("ids"), "length").first()
    if modal_dim is None or modal_dim["ids"] == 1 or not modal_dim["asked"]:
        return _rank_matches(df.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    same_dim_points = points.filter(F.size("vector") == modal_dim["length"])
    # Keep k + 1 ids per vector, since one of them may be the query itself.
    candidates = _cap_duplicate_vectors(same_dim_points.drop("is_query"), k + 1)
    bits = max(1, round(math.log2(modal_dim["ids"] / index.bucket_rows)))
    sample = _to_vector_matrix(
        _sample_points(candidates, index.sample_rows, index.seed)
    )
    tables = CrossPolytopeTables.fit(sample, index.tables, bits, index.seed)
    indexed = checkpoint_and_free_shuffle(_with_buckets(candidates, tables))
    queries = all_queries = checkpoint_and_free_shuffle(
        same_dim_points.filter("is_query").drop("is_query").distinct()
    )
    release(points)
    # Duplicate vectors match on the first probe and would mask poor recall on the other queries.
    distinct_queries = queries.groupBy("vector").agg(F.min("id").alias("id"))
    tuning_queries = _sample_points(distinct_queries, index.sample_queries, index.seed)
    num_probes = _tune_probes(indexed, tuning_queries, tables, k, index)

    # Queries in sparse regions may find too few candidates, so retry them with more probes.
    results = []
    while num_pending := queries.count():
        rows_per_table = modal_dim["ids"] + num_pending * min(num_probes, 1 << bits)
        cells = math.ceil(rows_per_table * index.tables_at_once / _CELL_ROWS)
        cells = max(cells, get_shuffle_partitions(df.sparkSession))
        matches = _search_in_passes(
            indexed, _with_buckets(queries, tables, num_probes), k, cells, index
        )
        completed_ids = matches.filter(
            F.col("rank") == min(k, modal_dim["ids"] - 1)
        ).select("query_id")
        results.append(matches.join(completed_ids, "query_id", "semi"))
        queries = queries.join(completed_ids.toDF("id"), "id", "anti")
        num_probes = 4 * num_probes
    release(indexed, all_queries)
    return union_all(results)


def _select_valid_points(df: DataFrame, is_query: Column) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return df.filter(is_valid & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        is_query.alias("is_query"),
    )


def _cap_duplicate_vectors(points: DataFrame, max_ids: int) -> DataFrame:
    """Keep the ``max_ids`` smallest ids for each vector, since larger ids always lose the tie-break.

    Hashes are only a prefilter for likely duplicates, which keeps other vectors out of the shuffle.
    """
    hashed = points.withColumn("hash", F.xxhash64("vector"))
    hot_hashes = checkpoint_and_free_shuffle(
        hashed.groupBy("hash").count().filter(F.col("count") > max_ids)
    )
    duplicates = lookup(hashed, hot_hashes, ["hash"], "semi").distinct()
    capped = top_k(duplicates, ["vector"], ["id"], max_ids).drop("place")
    return union_all([lookup(hashed, hot_hashes, ["hash"], "anti"), capped]).drop(
        "hash"
    )


def _sample_points(points: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return (
        points.orderBy(F.xxhash64(F.lit(seed), "id", "vector"))
        .limit(sample_size)
        .toArrow()
    )


def _to_vector_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(points["vector"]).to_numpy()
    return values.astype(np.float64).reshape(len(points), -1)


def _with_buckets(
    points: DataFrame, tables: CrossPolytopeTables, num_probes: int = 1
) -> DataFrame:
    """Add the ``buckets`` to probe in all tables. A single probe gives a row's own buckets."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = math.ceil(_TILE_ROWS / num_probes)
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            vectors = _to_vector_matrix(chunk)
            buckets = (
                tables.probes(vectors, num_probes)
                if num_probes > 1
                else tables.buckets(vectors)
            )
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )
            yield chunk.append_column(
                "buckets", bucket_lists.cast(pa.list_(pa.int64()))
            )

    return points.mapInArrow(
        add_buckets, f"{points.schema.toDDL()}, buckets array<long>"
    )


def _tune_probes(
    filed: DataFrame,
    queries: pa.Table,
    tables: CrossPolytopeTables,
    k: int,
    index: IndexConfig,
) -> int:
    """Return the fewest probes per table that reach the target recall on the sampled queries."""
    ids = queries["id"].to_numpy()
    vectors = _to_vector_matrix(queries)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _exact_knn(
                ids, vectors, batch["id"].to_numpy(), _to_vector_matrix(batch), k
            )

    ground_truth = _rank_matches(
        filed.select("id", "vector").mapInArrow(brute_force, _MATCH_SCHEMA), k
    )
    # Safe to broadcast: there are at most k true neighbours per query in the bounded sample.
    neighbours = filed.join(F.broadcast(ground_truth), F.col("id") == F.col("vec_id"))
    neighbour_buckets = (
        neighbours.groupBy("query_id", "vec_id")
        .agg(F.min("buckets").alias("buckets"))
        .toArrow()
    )
    query_ids = neighbour_buckets["query_id"].to_numpy()
    buckets = np.array(neighbour_buckets["buckets"].to_pylist())

    max_probes = 16
    while True:
        cumulative_hits = []
        for query_id, vector in zip(ids, vectors, strict=True):
            hits = buckets[query_ids == query_id][:, :, None] == tables.probes(
                vector[None], max_probes
            )
            cumulative_hits.append(np.logical_or.accumulate(hits.any(axis=1), axis=1))
        recall = np.concatenate(cumulative_hits).mean(axis=0)
        if recall[-1] >= min(index.target_recall, 1):
            num_probes = int(np.argmax(recall >= min(index.target_recall, 1))) + 1
            _LOG.info(
                "%d probes per table give a recall of %.3f",
                num_probes,
                recall[num_probes - 1],
            )
            return num_probes
        max_probes *= 4


def _search_in_passes(
    filed: DataFrame, queries: DataFrame, k: int, cells: int, index: IndexConfig
) -> DataFrame:
    """Search a few tables per pass, checkpointing the top matches and freeing shuffle files."""

    def slice_buckets(points: DataFrame, start_table: int) -> DataFrame:
        buckets_per_table = (F.size("buckets") / index.tables).cast("int")
        buckets = F.slice(
            "buckets",
            start_table * buckets_per_table + 1,
            index.tables_at_once * buckets_per_table,
        )
        return points.withColumn("buckets", buckets)

    query_probes = checkpoint_and_free_shuffle(queries)
    pass_results = [
        checkpoint_and_free_shuffle(
            _search(
                slice_buckets(filed, start),
                slice_buckets(query_probes, start),
                k,
                cells,
            )
        )
        for start in range(0, index.tables, index.tables_at_once)
    ]
    matches = checkpoint_and_free_shuffle(_rank_matches(union_all(pass_results), k))
    release(query_probes, *pass_results)
    return matches


def _search(filed: DataFrame, queries: DataFrame, k: int, cells: int) -> DataFrame:
    """Rank the candidates in each query's buckets. A cell is a group of tiles searched together."""

    def search_cell(probes: pa.Table, entries: pa.Table) -> pa.Table:
        matches = [
            _select_top_matches(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k
            )
        ]
        if len(probes) and len(entries):
            query_tiles = _group_by_tile(probes)
            index_tiles = _group_by_tile(entries)
            matches += [
                _exact_knn(*query_tiles[tile], *index_tiles[tile], k)
                for tile in query_tiles.keys() & index_tiles
            ]
        columns = (
            column.to_numpy() for column in pa.Table.from_batches(matches).columns
        )
        return pa.Table.from_batches([_select_top_matches(*columns, k)])

    sides = (
        side.select("id", "vector", F.explode("buckets").alias("bucket"))
        for side in (queries, filed)
    )
    tile = F.xxhash64("bucket", *TILE_COLUMNS)
    cell = F.pmod(tile, F.lit(cells))
    probes, entries = (
        side.select("id", "vector", tile.alias("tile"), cell.alias("cell")).groupBy(
            "cell"
        )
        for side in assign_join_tiles(*sides, "bucket", "id", _TILE_ROWS)
    )
    return _rank_matches(
        probes.cogroup(entries).applyInArrow(search_cell, _MATCH_SCHEMA), k
    )


def _group_by_tile(points: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    points = points.sort_by("tile")
    tiles, starts = np.unique(points["tile"].to_numpy(), return_index=True)
    groups = (
        np.split(values, starts[1:])
        for values in (points["id"].to_numpy(), _to_vector_matrix(points))
    )
    return dict(zip(tiles.tolist(), zip(*groups, strict=True), strict=True))


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's exact ``k`` nearest neighbours among ``vectors``.

    A matrix product bounds the distances. Those that may be in the top ``k`` are then recomputed
    from the vector differences to avoid catastrophic cancellation.
    """
    sq_norm_sums = (queries * queries).sum(axis=1)[:, None] + (vectors * vectors).sum(
        axis=1
    )
    approx_sq_dist = sq_norm_sums - 2 * queries @ vectors.T
    error = 1e-12 * sq_norm_sums
    # Allow for the query's own row and duplicate ids, which do not count towards k.
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    cutoff = np.partition(approx_sq_dist + error, kth, axis=1)[:, [kth]]
    query_idx, row_idx = np.nonzero(
        ~(approx_sq_dist - error > cutoff) & (query_ids[:, None] != ids)
    )
    scores = np.empty(len(row_idx))
    chunk_size = math.ceil(_VALUES_PER_BATCH / vectors.shape[1])
    for chunk in (slice(i, i + chunk_size) for i in range(0, len(row_idx), chunk_size)):
        scores[chunk] = np.linalg.norm(
            queries[query_idx[chunk]] - vectors[row_idx[chunk]], axis=1
        )
    return _select_top_matches(query_ids[query_idx], ids[row_idx], scores, k)


def _select_top_matches(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Deduplicate matches and return the ``k`` closest for each query."""
    order = np.lexsort((scores, ids, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    _, rank = enumerate_groups(np.unique(query_ids[order], return_counts=True)[1])
    top_idx = order[rank < k]
    return pa.record_batch(
        {"query_id": query_ids, "vec_id": ids, "score": scores}
    ).take(top_idx)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_matches = top_k(deduplicated, ["query_id"], ["score", "vec_id"], k)
    return top_matches.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )
