"""Tests for tokenisation, corpus-wide counting and join helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtbook.llm.batches import Words, iter_batch_slices
from courtbook.llm.counting import BlockConfig, BlockCounts, with_corpus_counts
from courtbook.llm.expressions import count_at_most
from courtbook.llm.joins import TILE_COLUMNS, assign_join_tiles
from courtbook.llm.rows import pack_columns, unpack_columns
from courtbook.operators.joins import bloom_semi_join
from tests.llm.support import create_df, generate_text
from tests.support.comparison import values


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab\0é \n\v\xa0", max_size=60), max_size=6),
    st.integers(1, 3),
)
def test_window_fingerprints_match_iff_words_match(texts, size):
    tokenised = [(text or "").encode().split() for text in texts]
    ngrams = [
        tuple(tokens[i : i + size])
        for tokens in tokenised
        for i in range(len(tokens) - size + 1)
    ]
    words = Words.verbatim(pa.array(texts, pa.string()))
    fingerprints = words.windows(size).fingerprints.tolist()
    assert words.counts.tolist() == [len(tokens) for tokens in tokenised]
    pairs = set(zip(ngrams, fingerprints, strict=True))
    assert len(pairs) == len(set(ngrams)) == len(set(fingerprints))


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 3_000_000, None, "", "b" * 700_000, "c" * 700_000, "d"])
    slices = [texts[row_slice] for row_slice in iter_batch_slices(texts)]
    assert len(slices) > 2 and pa.concat_arrays(slices) == texts


@pytest.mark.parametrize(
    "blocking, hops",
    [(BlockConfig(), 0), (BlockConfig(500), 1), (BlockConfig(500, fan_out=3), 3)],
)
def test_counts_are_exact_over_any_number_of_hops(spark, blocking, hops):
    def count_words(block: pa.Table) -> BlockCounts:
        windows = Words.verbatim(block["text"]).windows(1)
        distinct, inverse = np.unique(windows.fingerprints, return_inverse=True)
        counts = np.bincount(inverse, block["copies"].to_numpy()[windows.text]).astype(
            np.int64
        )
        words = pa.array(" ".join(block["text"].to_pylist()).split(), pa.string())
        return BlockCounts(
            distinct,
            counts,
            lambda totals: pa.table({"word": words, "n": totals[inverse]}),
        )

    texts = [f"everywhere {generate_text(seed % 40, 20)}" for seed in range(60)] + [
        "",
        None,
    ]
    corpus_size = sum(len(text or "") for text in texts)
    df = create_df(spark, [(text,) for text in texts], "text string")
    counts_df = with_corpus_counts(
        df, corpus_size, count_words, "word string, n long", blocking
    )
    assert len(blocking.route(corpus_size)) == hops
    assert set(values(counts_df)) == set(
        Counter(" ".join(filter(None, texts)).split()).items()
    )


def test_join_tiles_cover_each_pair_once_with_bounded_size(spark):
    df = spark.range(90).withColumn("key", F.least(F.col("id") % 30, F.lit(10)))
    left, right = assign_join_tiles(df.filter("id % 2 = 0"), df, "key", "id", 8)
    pairs = left.join(
        right.withColumnRenamed("id", "other"), ["key", *TILE_COLUMNS]
    ).collect()
    assert (
        len({(row.id, row.other) for row in pairs}) == len(pairs) == 5 * 3 * 3 + 30 * 60
    )
    assert max(Counter(row[:3] for row in pairs).values()) < 250


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    matched_ids = values(
        bloom_semi_join(spark.range(20_000), spark.range(0, 20_000, 100), "id")
    )
    assert set(matched_ids) >= set(range(0, 20_000, 100)) and len(matched_ids) < 210


def test_binary_search_count_matches_linear_scan(spark):
    arrays = [[], [3], [1, 3, 3, 3, 4], list(range(8))]
    cases = [(array, value) for array in arrays for value in range(-1, 9)]
    df = create_df(spark, cases, "sorted array<int>, value int")
    for row in df.withColumn(
        "found", count_at_most(F.col("sorted"), F.col("value"))
    ).collect():
        assert row.found == sum(element <= row.value for element in row.sorted)


def test_unpack_overwrites_only_columns_matching_output_names(spark):
    df = create_df(
        spark, [(1, "a", "b", "c")], "`a.b` int, row string, Score string, key string"
    )
    result_df = unpack_columns(
        pack_columns(df, key=F.lit(7)), score=F.col("key"), extra=F.lit(8)
    )
    assert result_df.columns == ["a.b", "row", "score", "key", "extra"]
    assert tuple(result_df.first()) == (1, "a", 7, "c", 8)
