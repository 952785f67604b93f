"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

1. Count exact document frequencies over the distinct texts. A text with too much weight in shingles
   unique to it cannot match any other, so it needs no signature.
2. Hash the remaining texts with improved consistent weighted sampling and band them into LSH buckets.
3. Verify each bucket member against the bucket's representative text using exact weighted Jaccard
   similarity. This takes one comparison per member, regardless of bucket size.
4. Members left in different clusters may still be similar to each other. Prefix filtering
   (Xiao et al., 2008) finds every such pair without enumerating all pairs in the bucket.

Near duplicates raise the document frequency of the shingles they share, so under TF-IDF alone the
same edits would weigh more in a larger cluster. Steps 1 to 4 therefore also weight texts by term
frequency alone. Every weight and overlap is an array with one entry per weighting scheme.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.llm.batches import Words, counts_to_offsets, iter_batch_slices
from courtbook.llm.counting import BlockConfig, BlockCounts, with_corpus_counts
from courtbook.llm.expressions import text_key
from courtbook.llm.joins import TILE_COLUMNS, assign_join_tiles
from courtbook.llm.rows import pack_columns, checkpoint_and_free_shuffle, unpack_columns
from courtbook.llm.weighted_sets import Vector, band_keys
from courtbook.operators.graphs import connected_components
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import top_k
from courtbook.runtime.scratch import release

_SKETCH_SCHEMA = (
    "key binary, weight array<double>, shared array<double>, rarity double, vector binary, "
    "bands array<long>"
)
_WEIGHTINGS = range(2)
_TILE_ROWS = 1024
# Prevents floating-point error in weight sums from rejecting a pair exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding for near-duplicate detection.

    Case and punctuation are ignored, and a text shorter than a shingle is one shingle. A shingle's
    weight is ``tf * (1 + ln((1 + texts) / (1 + df)))``, with exact duplicates counted once. Two
    texts match if they reach the threshold with these weights or with ``tf`` alone, which is
    unaffected by additional duplicates. The default bands miss a pair at the threshold with a
    probability of 5e-8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")

    @property
    def least(self) -> float:
        return self.threshold * (1 - _TOLERANCE)

    def is_reached(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        unions = (
            weight[scheme] + other_weight[scheme] - overlap[scheme]
            for scheme in _WEIGHTINGS
        )
        conditions = (
            overlap[scheme] >= self.least * union for scheme, union in enumerate(unions)
        )
        return reduce(operator.or_, conditions)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row.

    A cluster is a connected component of documents with equal or similar ``text``. Its id is its
    smallest ``doc_id``, and rows with any other id are duplicates. A row with a null text forms its
    own cluster, and a text without words only matches exact duplicates. Repeated rows and rows with
    a null id count as regular members.
    Empty input gives empty output, and other columns are ignored regardless of their names.
    """
    doc_keys, labels = _label_texts(docs, similarity, block_config)
    labelled = _with_label(doc_keys, labels)
    clusters = labelled.groupBy("label").agg(
        F.min("doc_id").alias("id"), F.count("key").alias("n")
    )
    cluster_id = F.coalesce("id", "doc_id")
    return lookup(labelled, clusters.filter(F.col("n") > 1), ["label"]).select(
        "doc_id",
        cluster_id.alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        (~cluster_id.eqNullSafe(F.col("doc_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Keep exactly one row, unchanged, from each cluster found by ``cluster_near_duplicates``.

    The row with the smallest ``doc_id`` is kept, with null ids last and ties broken by a hash.
    """
    doc_keys, labels = _label_texts(docs, similarity, block_config)
    id_order = F.asc_nulls_last("doc_id")
    canonical = top_k(
        lookup(doc_keys, labels, ["key"], "inner"), ["label"], [id_order, "key"], 1
    )
    duplicate_keys = checkpoint_and_free_shuffle(
        labels.join(canonical, "key", "anti").select("key")
    )
    release(doc_keys, labels)
    packed = pack_columns(
        docs.filter("text IS NOT NULL"), key=text_key("text"), doc_id=F.col("doc_id")
    )
    row_hash = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = top_k(packed, ["key"], [id_order, row_hash], 1)
    return unpack_columns(deduplicated.join(duplicate_keys, "key", "anti")).union(
        docs.filter("text IS NULL")
    )


def _label_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_config: BlockConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's text ``key``, and the cluster ``label`` of every key with a match."""
    doc_keys = checkpoint_and_free_shuffle(
        docs.select(
            "doc_id",
            text_key("text").alias("key"),
            F.octet_length("text").alias("bytes"),
        )
    )
    distinct_texts = doc_keys.select("key", "bytes").distinct()
    num_texts, corpus_bytes = distinct_texts.agg(F.count("key"), F.sum("bytes")).first()
    count_fn = partial(_count_shingles, texts=num_texts, similarity=similarity)
    sketches = checkpoint_and_free_shuffle(
        with_corpus_counts(
            docs, corpus_bytes or 0, count_fn, _SKETCH_SCHEMA, block_config
        )
    )

    star_pairs = checkpoint_and_free_shuffle(_build_star_pairs(sketches, similarity))
    star_edges = checkpoint_and_free_shuffle(
        _verify_pairs(star_pairs.filter("promising"), sketches, similarity)
    )
    initial_labels = checkpoint_and_free_shuffle(_label_components(star_edges))
    prefixes = checkpoint_and_free_shuffle(
        _get_unresolved_prefixes(star_pairs, initial_labels, sketches, similarity)
    )
    pruned = checkpoint_and_free_shuffle(_prune_prefixes(prefixes, similarity))
    cross_edges = _verify_pairs(
        _find_cross_cluster_pairs(pruned, similarity), sketches, similarity
    )
    all_edges = checkpoint_and_free_shuffle(
        initial_labels.toDF("key", "other").union(cross_edges)
    )
    labels = checkpoint_and_free_shuffle(_label_components(all_edges))
    release(
        sketches, star_pairs, star_edges, initial_labels, prefixes, pruned, all_edges
    )
    return doc_keys, labels


def _count_shingles(
    block: pa.Table, texts: int, similarity: SimilarityConfig
) -> BlockCounts:
    windows = Words.normalised(block["text"]).windows(
        similarity.shingle_words, keep_short=True
    )
    fingerprints, inverse = np.unique(windows.fingerprints, return_inverse=True)
    entries, tf = np.unique(windows.text << 32 | inverse, return_counts=True)
    text_idx = entries >> 32
    shingle_idx = entries & 0xFFFFFFFF

    def sum_by_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_idx, values, minlength=len(block))

    def build_sketches(doc_freqs: np.ndarray) -> pa.Table:
        is_shared = doc_freqs[shingle_idx] > 1
        idf = (1 + math.log(1 + texts) - np.log1p(doc_freqs)).astype(np.float32)[
            shingle_idx
        ]
        weight = np.column_stack([sum_by_text(tf * idf), sum_by_text(tf)])
        shared_weight = np.column_stack(
            [sum_by_text(tf * idf * is_shared), sum_by_text(tf * is_shared)]
        )
        candidates = np.flatnonzero(
            ((shared_weight > 0) & (shared_weight >= similarity.least * weight)).any(
                axis=1
            )
        )
        keys = block["key"].take(candidates)
        offsets = counts_to_offsets(sum_by_text(None))
        vectors, bands = [], []
        for row, key in zip(candidates, keys.to_pylist(), strict=True):
            shared_idx = offsets[row] + np.flatnonzero(
                is_shared[offsets[row] : offsets[row + 1]]
            )
            vector = Vector(
                fingerprints[shingle_idx[shared_idx]], idf[shared_idx], tf[shared_idx]
            )
            vectors.append(vector.to_bytes())
            bands.append(
                _compute_lsh_buckets(
                    key, vector, weight[row] - shared_weight[row], similarity
                )
            )
        return pa.table(
            {
                "key": keys,
                "weight": _to_weight_lists(weight[candidates]),
                "shared": _to_weight_lists(shared_weight[candidates]),
                "rarity": weight[candidates, 0] / weight[candidates, 1],
                "vector": pa.array(vectors, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            }
        )

    return BlockCounts(fingerprints, np.bincount(shingle_idx), build_sketches)


def _compute_lsh_buckets(
    key: bytes, vector: Vector, unique_weight: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute a text's LSH buckets. Shingles unique to it form one feature, identified by its key."""
    features = np.append(vector.fingerprints, np.frombuffer(key, np.uint64, 1))
    band_shape = similarity.bands, similarity.rows_per_band
    buckets = [
        band_keys(features[weights > 0], weights[weights > 0], *band_shape)
        for weights in np.vstack([vector.weights, unique_weight]).T
    ]
    return np.unique(buckets)


def _to_weight_lists(weights: np.ndarray) -> pa.Array:
    offsets = np.arange(len(weights) + 1, dtype=np.int32) * len(_WEIGHTINGS)
    return pa.ListArray.from_arrays(offsets, pa.array(weights.ravel(), pa.float64()))


def _elementwise_min(left: str, right: str) -> Column:
    return F.array(
        *[F.least(F.col(left)[scheme], F.col(right)[scheme]) for scheme in _WEIGHTINGS]
    )


def _build_star_pairs(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each bucket member with the hub, ``other``: the member with the lowest mean IDF."""
    hub_cols = ["rarity", "key", "weight", "shared"]
    members = sketches.select(*hub_cols, F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.min(F.struct(*hub_cols)).alias("hub"), F.count("*").alias("size")
    )
    paired = lookup(members, hubs.filter(F.col("size") > 1), ["bucket"], "inner")
    upper_bound = (
        _elementwise_min("shared", "hub.shared"),
        F.col("weight"),
        F.col("hub.weight"),
    )
    return paired.filter(F.col("key") != F.col("hub.key")).select(
        "bucket",
        "key",
        F.col("hub.key").alias("other"),
        similarity.is_reached(*upper_bound).alias("promising"),
    )


def _verify_pairs(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``key``, ``other``) pairs that meet the similarity threshold."""

    @F.arrow_udf("array<double>")
    def compute_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        decoded = (
            (Vector.from_bytes(data.as_py()) for data in side) for side in (left, right)
        )
        return _to_weight_lists(np.array(list(map(Vector.overlap, *decoded))))

    vectors = sketches.select("key", "weight", "vector")
    with_key_vector = lookup(
        pairs.select("key", "other").distinct(), vectors, ["key"], "inner"
    )
    vector_pairs = lookup(
        with_key_vector,
        vectors.toDF("other", "other_weight", "other_vector"),
        ["other"],
        "inner",
    )
    jaccard_terms = (
        compute_overlap("vector", "other_vector"),
        F.col("weight"),
        F.col("other_weight"),
    )
    return vector_pairs.filter(similarity.is_reached(*jaccard_terms)).select(
        "key", "other"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label every ``key`` in ``edges`` with the smallest key in its connected component."""
    endpoints = edges.select(F.explode(F.array("key", "other")).alias("key"), "other")
    labels = connected_components(endpoints, "key", "other", "label")
    return labels.union(labels.select("label").distinct().select("label", "label"))


def _with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(df, labels, ["key"]).withColumn("label", F.coalesce("label", "key"))


def _get_unresolved_prefixes(
    star_pairs: DataFrame,
    labels: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the prefix (rarest shingles) of each text in a bucket that spans multiple clusters.

    With shingles ordered from rare to common, ``rest`` is the suffix sum of a text's weights from a
    given shingle. It is an upper bound on the overlap of two texts that first match on that shingle.
    """

    def iter_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["vector"]):
                yield _extract_prefixes(batch[row_slice], similarity)

    labelled = _with_label(star_pairs, labels)
    buckets = labelled.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    unresolved = lookup(labelled, buckets.filter("mixed"), ["bucket"], "semi")
    vectors = sketches.join(unresolved.select("key", "label").distinct(), "key")
    return vectors.select("key", "label", "weight", "vector").mapInArrow(
        iter_prefixes,
        "key binary, label binary, weight array<double>, shingle long, rest array<double>",
    )


def _extract_prefixes(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingles, suffix_sums = [], []
    for data, weight in zip(
        batch["vector"].to_pylist(), batch["weight"].to_pylist(), strict=True
    ):
        vector = Vector.from_bytes(data)
        idf_order = np.argsort(vector.idf, kind="stable")
        suffix_sum = np.cumsum(vector.weights[idf_order], axis=0)
        in_prefix = (suffix_sum >= similarity.least * np.array(weight)).any(axis=1)
        shingles.append(vector.fingerprints[idf_order[in_prefix]].view(np.int64))
        suffix_sums.append(suffix_sum[in_prefix])
    row_idx = np.repeat(
        np.arange(len(batch)), [len(suffix_sum) for suffix_sum in suffix_sums]
    )
    exploded = batch.drop_columns("vector").take(row_idx)
    exploded = exploded.append_column("shingle", pa.array(np.concatenate(shingles)))
    return exploded.append_column("rest", _to_weight_lists(np.concatenate(suffix_sums)))


def _prune_prefixes(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop prefix entries that cannot match even the lowest-weight text with the same shingle.

    ``outsider`` flags entries outside that text's cluster. Every cross-cluster pair includes one.
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min(F.struct("weight", "label")).alias("lightest"),
        F.array(*[F.min(F.col("weight")[scheme]) for scheme in _WEIGHTINGS]).alias(
            "least_weight"
        ),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    entries = lookup(prefixes, shingle_stats.filter("mixed"), ["shingle"], "inner")
    upper_bound = F.col("rest"), F.col("weight"), F.col("least_weight")
    is_outsider = (F.col("label") != F.col("lightest.label")).alias("outsider")
    return entries.filter(similarity.is_reached(*upper_bound)).select(
        *prefixes.columns, is_outsider
    )


def _find_cross_cluster_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    outsiders, all_entries = assign_join_tiles(
        prefixes.filter("outsider"), prefixes, "shingle", "key", _TILE_ROWS
    )
    candidates = all_entries.select(
        "shingle", *TILE_COLUMNS, F.struct(*prefixes.columns).alias("other")
    )
    upper_bound = (
        _elementwise_min("rest", "other.rest"),
        F.col("weight"),
        F.col("other.weight"),
    )
    pairs = outsiders.join(candidates, ["shingle", *TILE_COLUMNS]).filter(
        (F.col("label") != F.col("other.label"))
        & (~F.col("other.outsider") | (F.col("key") < F.col("other.key")))
        & similarity.is_reached(*upper_bound)
    )
    return pairs.select("key", F.col("other.key").alias("other"))
