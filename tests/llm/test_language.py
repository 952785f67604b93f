"""Tests for the language ID network's gradients and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtbook.llm import jobs
from courtbook.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from courtbook.llm.recurrent import PADDING, ByteTagger
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    TEXT_SCHEMA,
    create_df,
    generate_text,
)
from tests.support.comparison import values

LABELLED_DOCS = [
    (i, generate_text(i, 40, lang), lang, "web")
    for i, lang in enumerate([*SYLLABLES] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_df(spark, LABELLED_DOCS, DOCUMENT_SCHEMA))


@pytest.fixture
def network():
    tagger = ByteTagger.initial(hidden=3, labels=2, random=np.random.default_rng(0))
    return ByteTagger(*[weights.astype(np.float64) for weights in tagger])


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[5, 7, 5, 9], [7, 9, PADDING, PADDING]]).T
    labels = np.array([0, 1])

    def compute_loss():
        true_label_probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(true_label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        perturbation = np.random.default_rng(1).normal(size=weights.shape) * 1e-7
        if weights is network.inputs:
            perturbation[:, PADDING :: PADDING + 1] = 0
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weights -= perturbation


def test_prediction_uses_bidirectional_context_and_ignores_padding(network):
    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert predict_middle(1, 2, 3) == predict_middle(1, 2, 3, PADDING, PADDING)
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


def test_identifies_held_out_documents_without_label_leakage(spark, corpus):
    held_out_ids = {
        row[0] for row in LABELLED_DOCS if zlib.crc32(str(row[0]).encode()) % 5 == 0
    }
    rows = [
        (doc_id, text, "zz" if doc_id in held_out_ids else lang, None)
        for doc_id, text, lang, _ in LABELLED_DOCS
    ]
    predictions_df = jobs.document_languages(
        spark, corpus(documents=create_df(spark, rows, DOCUMENT_SCHEMA))
    )
    # Two of the languages have the same byte frequencies and differ only in how the bytes are ordered.
    expected = [
        (doc_id, doc_id in held_out_ids, lang) for doc_id, _, lang, _ in LABELLED_DOCS
    ]
    assert values(predictions_df, "doc_id held_out lang_pred") == expected


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 60_000, 'bb')}"
    rows = [
        (1, mixed_text),
        *[(None, generate_text(3, 30, "cc"))] * 2,
        (2, None),
        (3, ""),
        (4, "12 ?!"),
    ]
    docs = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"score": F.lit("old"), "guess": F.lit("own")}
    )
    predictions = values(identify_languages(docs, model), "doc_id lang_pred score")
    assert [language for _, language, _ in predictions] == [
        "cc",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [score for *_, score in predictions[2:]] == pytest.approx(
        [0.78, 0, 0, 0], abs=0.04
    )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and values(
        identified_df, "doc_id"
    ) == [None, None, 1]
    assert values(drop_unidentified(docs, model, 0.85), "doc_id") == [None, None]


def test_handles_empty_or_single_language_training_set(spark):
    docs = create_df(spark, LABELLED_DOCS[:1], DOCUMENT_SCHEMA)
    for train_df, expected in ((docs, ("aa", 1.0)), (docs.limit(0), ("und", 0.0))):
        fitted_model = fit_language_model(train_df)
        assert values(identify_languages(docs, fitted_model), "lang_pred score") == [
            expected
        ]
        assert identify_languages(docs.limit(0), fitted_model).isEmpty()
