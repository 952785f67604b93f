"""Tests for the corpus pipeline, per stage with known bad records and end to end."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from courtbook.llm.rows import checkpoint_and_free_shuffle
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.support.comparison import values

ITEM_SCHEMA = "item_id long, text string"
BENCHMARK_TEXT = generate_text(999, 30)
CLEAN_DOCS = [
    (i, generate_text(i, 200, lang), lang, f"src{i % 7}")
    for i, lang in enumerate(["aa", "bb"] * 50)
]
DIRTY_DOCS = [
    *[(200, None, "aa", "src0"), (201, "", None, None), (202, "1 2 3", "bb", "src1")],
    *[
        CLEAN_DOCS[0],
        (203, *CLEAN_DOCS[1][1:]),
        (204, apply_random_edits(CLEAN_DOCS[2][1], 0, 1), None, None),
    ],
    (205, f"{generate_text(500, 20_000)} {BENCHMARK_TEXT}", "aa", "src3"),
    (None, generate_text(501, 200), None, None),
]


def test_each_stage_drops_only_expected_rows(spark, corpus):
    colliding_columns = dict.fromkeys(
        ["row", "key", "score", "epoch", "n_tokens", "document"], F.lit("own")
    )
    docs = create_df(spark, CLEAN_DOCS + DIRTY_DOCS, DOCUMENT_SCHEMA).withColumns(
        colliding_columns
    )
    corpus_dir = corpus(benchmark=create_df(spark, [(1, BENCHMARK_TEXT)], ITEM_SCHEMA))
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == results["input"].dtypes
        results[name] = docs = checkpoint_and_free_shuffle(
            stage(spark, docs, corpus_dir)
        )
    ids = {name: Counter(values(df, "doc_id")) for name, df in results.items()}

    assert ids["input"] - ids["language_id"] == Counter([200, 201, 202])
    assert ids["language_id"] - ids["near_dedup"] == Counter([0, 203, 204])
    assert ids["near_dedup"] - ids["decontamination"] == Counter([205])
    assert (
        ids["mixing"].keys() < ids["decontamination"].keys()
        and max(ids["mixing"].values()) == 2
    )
    assert ids["sharding"] == ids["mixing"]
    expected_slots = sorted((i % 24, i // 24) for i in range(ids["mixing"].total()))
    assert values(docs, "shard slot") == expected_slots


def test_empty_corpus_produces_empty_shards(spark, corpus):
    corpus_dir = corpus(
        documents=create_df(spark, [], DOCUMENT_SCHEMA),
        benchmark=create_df(spark, [], ITEM_SCHEMA),
    )
    shards_df = corpus_pipeline.run(spark, corpus_dir)
    assert shards_df.isEmpty()
    assert shards_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
