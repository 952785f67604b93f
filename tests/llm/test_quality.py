"""Tests for ordinal regression: parameter recovery and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtbook.llm import jobs
from courtbook.llm.quality import (
    QualityTrainingConfig,
    fit_ordinal,
    fit_quality_model,
    grade_documents,
)
from courtbook.llm.text_features import CsrMatrix
from tests.llm.support import TEXT_SCHEMA, create_df, generate_text
from tests.support.comparison import values

RATING_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3))
    grade_indices = np.searchsorted(
        [-1, 0.5, 2], dense @ [1.5, -0.7, 0] + rng.logistic(size=20_000)
    )
    features = CsrMatrix(
        np.arange(0, 60_001, 3), np.tile([4, 9, 11], 20_000), dense.ravel()
    )
    model = fit_ordinal(
        features, np.array([1.0, 2, 3, 5])[grade_indices], QualityTrainingConfig()
    )
    assert model.grades.tolist() == [1, 2, 3, 5]
    assert model.weights[[4, 9, 11]] == pytest.approx([1.5, -0.7, 0], abs=0.06)
    assert model.thresholds == pytest.approx([-1, 0.5, 2], abs=0.06)
    probabilities = model.probabilities(features)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)


def test_model_generalises_to_unlabelled_documents(spark, corpus):
    # The toxic words are fictional, and the low-quality texts are corrupted on purpose.
    def build_text(doc_id):
        clean_text = generate_text(doc_id, 30 + doc_id % 70)
        toxic_word = ["grobnik", "snarf", "dulp"][doc_id // 5 % 3]
        return [
            f"{clean_text} {toxic_word}",
            clean_text.upper().replace(" ", "!! "),
            clean_text,
        ][min(doc_id % 5, 2)]

    docs = create_df(spark, [(i, build_text(i)) for i in range(900)], TEXT_SCHEMA)
    label_rows = [(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(600)]
    labels = create_df(spark, label_rows, "doc_id long, quality int, toxic int")
    graded_df = jobs.quality_grades(spark, corpus(documents=docs, labels=labels))
    held_out_df = graded_df.filter("doc_id >= 600")
    ids, expected_grade, selected = np.array(
        values(held_out_df, "doc_id expected_grade selected")
    ).T
    assert np.mean(expected_grade.round() == np.minimum(ids % 5, 2)) > 0.95
    assert np.mean(selected == (ids % 5 >= 2)) > 0.98


def test_grades_edge_case_rows_and_ignores_invalid_ratings(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, generate_text(0, 200_000)),
    ]
    docs = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"grade": F.lit("own"), "verdict": F.lit("own")}
    )
    ratings = create_df(
        spark,
        [(1, 0), (3, 4), (3, 4), (3, 2), (2, None), (None, 7), (8, 9)],
        RATING_SCHEMA,
    )
    model = fit_quality_model(docs, ratings)
    graded_rows = values(
        grade_documents(docs, model, 2), "doc_id expected_grade verdict"
    )
    assert model.grades.tolist() == [0, 2, 4] and len(graded_rows) == 6
    assert graded_rows[1][1] == graded_rows[2][1] < graded_rows[-1][1]
    assert all(
        0 <= grade <= 4 and verdict == "own" for _, grade, verdict in graded_rows
    )
    assert grade_documents(docs.limit(0), model, 2).isEmpty()


def test_handles_empty_or_single_grade_training_set(spark):
    docs = create_df(spark, [(1, "a"), (2, "b")], TEXT_SCHEMA)
    for ratings, expected in (([(1, 3)], (3.0, 1.0, True)), ([], (None, None, False))):
        graded_df = grade_documents(
            docs, fit_quality_model(docs, create_df(spark, ratings, RATING_SCHEMA)), 2
        )
        assert (
            values(graded_df, "expected_grade tail_probability selected")
            == [expected] * 2
        )
