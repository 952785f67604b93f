"""Tests for token budgets against hand-computed values, and sampling against a running total."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from courtbook.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_to_weights
from tests.llm.support import DOCUMENT_SCHEMA, create_df, generate_text
from tests.support.comparison import values


@pytest.mark.parametrize(
    "budget, expected",
    [
        (80, [10, 10, 20, 40]),
        (400, [10, 90, 100, 200]),
        (1000, [10, 200, 150, 640]),
        (9000, [10, 200, 150, 1000]),
        (7, [1, 1, 2, 3]),
    ],
    ids=[
        "no shortage",
        "siblings cover",
        "ancestors cover",
        "all used up",
        "whole tokens",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, budget, expected):
    capacities = {
        "a en x": 10,
        "a en y": 200,
        "a fr x": 150,
        "b en z": 1000,
        "c en z": 500,
    }
    rows = [(path.split(), capacity) for path, capacity in capacities.items()]
    leaves = create_df(spark, rows, "path array<string>, capacity long")
    levels = [
        MixtureLevel(F.col("domain"), {"c": 0}),
        MixtureLevel(F.col("lang")),
        MixtureLevel(F.col("source")),
    ]
    assert [
        budget for _, budget in values(allocate_leaf_budgets(leaves, levels, budget))
    ] == expected


def test_each_leaf_selects_prefix_of_seeded_epoch_order(spark):
    sources = ["hot"] * 9000 + ["scarce"] * 100 + [None] * 900
    rows = [
        (i, generate_text(i, 1 + i % 5), "aa", source)
        for i, source in enumerate(sources)
    ]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    levels = [MixtureLevel(F.col("lang")), MixtureLevel(F.col("source"), {"hot": 2})]
    mixed_df = mix_to_weights(
        docs.repartition(5), levels, budget=12_600, max_epochs=2, seed=3
    )

    doc_hash = F.xxhash64("doc_id", "text")
    sort_keys = [
        F.xxhash64(F.lit(3), F.lit(epoch).cast("long"), doc_hash) for epoch in (0, 1)
    ]
    candidates_by_source = defaultdict(list)
    for row in docs.select("*", F.posexplode(F.array(*sort_keys))).collect():
        candidates_by_source[row.source].append(
            (row.pos, row.col, row.doc_id, len(row.text.split()))
        )
    expected = []
    for source, remaining_budget in {"hot": 8000, "scarce": 600, None: 4000}.items():
        for epoch, _, doc_id, num_tokens in sorted(candidates_by_source[source]):
            if remaining_budget > 0:
                expected.append((doc_id, epoch, num_tokens))
            remaining_budget -= num_tokens
    assert values(mixed_df, "doc_id epoch n_tokens") == sorted(expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, "a b", None, None)] * 2 + [(None, generate_text(0, 50_000), None, None)]
    rows += [(2, None, None, None), (3, " ", "aa", "only blanks")]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"path": F.lit("own"), "epoch": F.lit("old")}
    )
    levels = [MixtureLevel(F.col("lang")), MixtureLevel(F.col("source"))]
    mixed_df = mix_to_weights(docs, levels, corpus_share=5, max_epochs=3)
    assert Counter(values(mixed_df, "doc_id path")) == {(1, "own"): 6, (None, "own"): 3}
    assert set(values(mixed_df, "epoch")) == {0, 1, 2}
    assert mix_to_weights(docs.limit(0), levels).isEmpty()
