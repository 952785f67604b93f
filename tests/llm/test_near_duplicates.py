"""Tests for weighted MinHash, and near-duplicate clustering against a brute-force reference."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtbook.llm.batches import mix64
from courtbook.llm.counting import BlockConfig
from courtbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from courtbook.llm.weighted_sets import weighted_minhash
from tests.llm.support import (
    TEXT_SCHEMA,
    apply_random_edits,
    create_df,
    generate_words,
    generate_text,
    get_shingles,
)
from tests.support.comparison import values

LONG_TEXT = generate_text(1, 30_000)
EDGE_CASE_ROWS = [
    *[(900, None), (901, None), (902, ""), (903, ""), (904, "?!")],
    *[(905, "Hi you"), (906, "hi, YOU")],
    *[
        (907, LONG_TEXT),
        (908, apply_random_edits(LONG_TEXT, 0, 100)),
        (909, generate_text(2, 80)),
        (909, generate_text(2, 80)),
    ],
    *[
        (None, generate_text(2, 80)),
        (909, generate_text(2, 79)),
        (None, generate_text(3, 80)),
    ],
]


def brute_force_duplicate_classes(docs):
    counts = {text: Counter(get_shingles(text)) for _, text in docs if text is not None}
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + freq))
        for shingle, freq in doc_freqs.items()
    }
    clusters = {text: {text} for text in counts}
    for weights in (idf, dict.fromkeys(idf, 1)):
        total_weights = {
            text: sum(tf * weights[shingle] for shingle, tf in counts[text].items())
            for text in counts
        }
        for left, right in combinations(counts, 2):
            common = counts[left].keys() & counts[right].keys()
            overlap = sum(
                min(counts[left][shingle], counts[right][shingle]) * weights[shingle]
                for shingle in common
            )
            if overlap and overlap >= 0.8 * (
                total_weights[left] + total_weights[right] - overlap
            ):
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in docs:
        ids = (
            [
                member_id
                for member_id, member_text in docs
                if member_text in clusters[text]
            ]
            if text in clusters
            else [doc_id]
        )
        class_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield doc_id, class_id, len(ids), class_id != doc_id


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    features = mix64(np.arange(600, dtype=np.uint64))
    base_weights, other_weights = rng.gamma(1, 5, (2, 600))
    for blend in (0.1, 0.4, 1.0):
        blended = (1 - blend) * base_weights + blend * other_weights
        collisions = weighted_minhash(features, base_weights, 4000) == weighted_minhash(
            features, blended, 4000
        )
        similarity = (
            np.minimum(base_weights, blended).sum()
            / np.maximum(base_weights, blended).sum()
        )
        assert collisions.mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize(
    "similarity, blocking",
    [
        (SimilarityConfig(), BlockConfig(60_000)),
        (SimilarityConfig(bands=1, rows_per_band=0), BlockConfig()),
    ],
    ids=["banded", "everything in one bucket"],
)
def test_clusters_match_brute_force(spark, similarity, blocking):
    chain_words = generate_words(4, 400)
    texts = [
        *[
            apply_random_edits(generate_text(5, 150), seed, seed % 5)
            for seed in range(120)
        ],
        *[
            apply_random_edits(generate_text(10 + seed // 4, 200), seed, seed % 7)
            for seed in range(80)
        ],
        *[" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)],
        *[
            f"{generate_text(6, 150)} {generate_text(100 + seed, 5 + seed)}"
            for seed in range(30)
        ],
        *[" ".join([generate_text(7, 20)] * repeats) for repeats in (1, 2, 9, 10)],
    ]
    docs = [*enumerate(texts), *EDGE_CASE_ROWS]
    clusters_df = cluster_near_duplicates(
        create_df(spark, docs, TEXT_SCHEMA), similarity, blocking
    )
    assert Counter(values(clusters_df)) == Counter(brute_force_duplicate_classes(docs))


@pytest.mark.parametrize("copies", [1, 300])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, copies):
    original = generate_text(20, 200)
    texts = [
        original,
        *[apply_random_edits(original, seed, 3) for seed in range(copies)],
    ]
    unrelated = [(1000 + seed, generate_text(30 + seed, 200)) for seed in range(20)]
    clusters_df = cluster_near_duplicates(
        create_df(spark, [*enumerate(texts), *unrelated], TEXT_SCHEMA)
    )
    expected = [0] * len(texts) + [doc_id for doc_id, _ in unrelated]
    assert Counter(values(clusters_df, "class_id")) == Counter(expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = create_df(spark, EDGE_CASE_ROWS, TEXT_SCHEMA).withColumns(
        {"key": F.lit(1), "place": F.lit("own")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        900,
        901,
        902,
        904,
        905,
        907,
        909,
    ]


def test_clustering_ignores_unicode_punctuation_and_whitespace(spark):
    words = generate_words(8, 60, "bb")
    separators = [" ", "\N{NO-BREAK SPACE}", "” “", "—", "… ", "。"]
    texts = [separator.join(words) for separator in separators]
    docs = create_df(
        spark, list(enumerate([*texts, texts[0].replace("ü", "ö")])), TEXT_SCHEMA
    )
    assert values(cluster_near_duplicates(docs), "class_id") == [0] * 6 + [6]


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(create_df(spark, [], TEXT_SCHEMA)).isEmpty()
