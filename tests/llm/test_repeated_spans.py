"""Tests for repeated span removal against brute-force and SQL references."""

import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from courtbook.llm import jobs, repeated_spans
from courtbook.llm.counting import BlockConfig
from courtbook.llm.definitions import REPEATED_SPANS_SQL
from courtbook.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    TEXT_SCHEMA,
    apply_random_edits,
    create_df,
    generate_text,
    run_sql,
)
from tests.support.comparison import values


def generate_branching_texts():
    """Generate texts from a two-word vocabulary, so their graph has many branches and cycles."""
    rng = random.Random(0)
    texts = [" ".join(rng.choices(["a", "é"], k=rng.randrange(60))) for _ in range(40)]
    return [*texts, texts[5], "x " * 30, "one two three " * 9, "", " \n", None]


def assert_matches_brute_force(spark, texts, window, blocking):
    tokenised = [(text or "").split() for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenised
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    docs = create_df(spark, list(enumerate(texts)), TEXT_SCHEMA)
    rows = remove_repeated_spans(docs, window, blocking).collect()
    assert len(rows) == len(texts)
    for row in rows:
        starts = [
            i for i, ngram in enumerate(ngrams_by_doc[row.doc_id]) if counts[ngram] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        expected_words = [
            word
            for pos, word in enumerate(tokenised[row.doc_id])
            if pos not in removed_positions
        ]
        assert {pos for span in row.spans for pos in range(*span)} == removed_positions
        assert (row.text or "").split() == expected_words
        assert (row.n_words, row.n_removed) == (
            len(tokenised[row.doc_id]),
            len(removed_positions),
        )


@pytest.mark.parametrize(
    "window, blocking", [(2, BlockConfig()), (10, BlockConfig(400))]
)
def test_removed_words_match_brute_force(spark, window, blocking):
    assert_matches_brute_force(spark, generate_branching_texts(), window, blocking)


def test_rejects_false_positive_edges_from_hash_collisions(spark):
    original_count_edges = repeated_spans._tally_edges

    def count_edges_with_collisions(block, window):
        block_counts = original_count_edges(block, window)
        return block_counts._replace(
            counts=block_counts.counts + (block_counts.fingerprints % 2 == 0)
        )

    with patch.object(repeated_spans, "_tally_edges", count_edges_with_collisions):
        assert_matches_brute_force(spark, generate_branching_texts(), 10, BlockConfig())


def test_job_matches_reference_sql(spark, corpus):
    passage = generate_text(0, 35)
    long_text = generate_text(1, 8000)
    rows = [
        *[
            (i, f"{generate_text(10 + i, i)}\t{passage}\r\n{generate_text(50 + i, 9)}")
            for i in range(9)
        ],
        *[(20, long_text), (21, apply_random_edits(long_text, 0, 60))],
        *[(22, f"{generate_text(2, 34)} a"), (23, f"{generate_text(2, 34)} b")],
        *[
            (24, generate_text(3, 40)),
            (24, generate_text(3, 40)),
            (None, generate_text(4, 50)),
            (25, None),
            (26, ""),
        ],
        *[(27, passage.replace(" ", "\xa0")), (28, passage.upper())],
        (29, passage.replace(" ", "\v")),
    ]
    docs = create_df(spark, rows, TEXT_SCHEMA)
    expected = run_sql(REPEATED_SPANS_SQL, documents=docs.toArrow())
    result_df = jobs.repeated_spans(spark, corpus(documents=docs))
    assert Counter(values(result_df)) == Counter(expected)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, "Title\n\nx  y z\tLast line\n"), (2, "x y\nz"), (3, None)]
    docs = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"key": F.lit("own"), "n_words": F.lit("old")}
    )
    assert values(remove_repeated_spans(docs, 3), "doc_id text key n_words") == [
        (1, "Title\n\nLast line\n", "own", 6),
        (2, "", "own", 3),
        (3, None, "own", 0),
    ]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_spans(create_df(spark, [], TEXT_SCHEMA)).isEmpty()
