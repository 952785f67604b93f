"""Document quality grading by ordinal regression with a cumulative link (McCullagh, 1980).

A single weight vector over hashed text features scores each document, and ordered thresholds map
scores to grades: ``P(grade >= g) = logistic(score - threshold[g])``. All grades share the weights,
so a rare grade adds only one parameter and the cumulative probabilities are always monotonic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.llm.batches import counts_to_offsets, iter_batch_slices
from courtbook.llm.optimiser import minimise
from courtbook.llm.rows import pack_columns, unpack_columns
from courtbook.llm.text_features import DIMENSIONS, CsrMatrix, extract_text_features

_EXAMPLE_SCHEMA = "draw long, grade double, columns array<int>, values array<float>"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training sample limit, regularisation penalties and optimiser settings.

    The penalties are added to the summed loss, so their effect decreases as the sample grows.
    """

    max_examples: int = 10_000
    lasso: float = 1.0
    ridge: float = 0.01
    steps: int = 120
    learning_rate: float = 0.3
    seed: int = 0


class OrdinalModel(NamedTuple):
    """A fitted model: ascending grades, thresholds between adjacent grades and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: CsrMatrix) -> np.ndarray:
        """Return the probability of each grade for each row."""
        tail_probs = _sigmoid(
            features.times(self.weights)[:, None] - _pad_thresholds(self.thresholds)
        )
        return -np.diff(tail_probs, axis=1)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> OrdinalModel:
    """Fit a model of the numeric ``grade`` in ``ratings`` from the ``text`` in ``docs``.

    The inputs are joined on ``doc_id``. Training uses a seeded sample of at most ``max_examples``
    ratings, each with its full text. Ratings without an id, a grade or a matching document are
    skipped. Duplicate ratings count once, while conflicting ones all count. If an id has several
    texts, the first in sort order is used.
    """
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    hashed_ratings = valid_ratings.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id", "grade"))
    sampled_ratings = F.broadcast(
        hashed_ratings.orderBy("draw").limit(config.max_examples)
    )
    rated_docs = docs.select("doc_id", "text").join(sampled_ratings, "doc_id")
    texts = rated_docs.groupBy("draw", "grade").agg(F.min("text").alias("text"))
    sample = (
        texts.mapInArrow(_featurize_batches, _EXAMPLE_SCHEMA).toArrow().sort_by("draw")
    )
    features = CsrMatrix(
        counts_to_offsets(pc.list_value_length(sample["columns"]).to_numpy()),
        *(pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")),
    )
    return fit_ordinal(features, sample["grade"].to_numpy(), config)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Score each ``text``, adding ``expected_grade``, ``tail_probability`` and ``selected``.

    A row is selected if its tail probability, ``P(grade >= min_grade)``, is at least
    ``min_probability``. Every row is returned once, and a null text is graded as an empty string.
    A model trained on a single grade always predicts it. One trained on no examples returns nulls
    and selects nothing.
    Empty input gives empty output, and added columns overwrite input columns of the same name.
    """

    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            model.probabilities(extract_text_features(texts[row_slice]))
            for row_slice in iter_batch_slices(texts)
        ]
        probabilities = np.concatenate(chunks)
        tail_probs = np.clip(probabilities @ (model.grades >= min_grade), 0, 1)
        return pa.StructArray.from_arrays(
            [probabilities @ model.grades, tail_probs], ["mean", "tail"]
        )

    schema = "struct<mean: double, tail: double>"
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    predict_udf = F.arrow_udf(predict, schema).asNondeterministic()
    prediction = predict_udf("text") if len(model.grades) else F.lit(None).cast(schema)
    return unpack_columns(
        pack_columns(docs, verdict=prediction),
        expected_grade=F.col("verdict.mean"),
        tail_probability=F.col("verdict.tail"),
        selected=F.coalesce(F.col("verdict.tail") >= min_probability, F.lit(False)),
    )


def fit_ordinal(
    features: CsrMatrix, ratings: np.ndarray, config: QualityTrainingConfig
) -> OrdinalModel:
    """Maximise the penalised likelihood. The gaps between thresholds are learnt in log space."""
    grades, grade_idx = np.unique(ratings, return_inverse=True)
    all_weights = np.zeros(DIMENSIONS, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), all_weights)
    is_used = np.bincount(features.columns, minlength=DIMENSIONS) > 0
    features = features._replace(columns=(np.cumsum(is_used) - 1)[features.columns])
    weights = np.zeros(is_used.sum(), np.float32)
    spacing = np.zeros(len(grades) - 1)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([spacing[0], *np.exp(spacing[1:])])

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        scores = features.times(weights)
        thresholds = _pad_thresholds(compute_thresholds())
        lower = thresholds[grade_idx]
        upper = thresholds[grade_idx + 1]
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = _sigmoid(lower - scores) + gap_term
        grad_upper = -_sigmoid(scores - upper) - gap_term
        grad_thresholds = (
            np.bincount(grade_idx, grad_lower)[1:]
            + np.bincount(grade_idx, grad_upper)[:-1]
        )
        grad_spacing = np.cumsum(grad_thresholds[::-1])[::-1] * np.exp(
            [0, *spacing[1:]]
        )
        grad_scores = -(grad_lower + grad_upper)
        return (
            features.transposed_times(grad_scores) + config.ridge * weights,
            grad_spacing,
        )

    l1_penalties = [config.lasso, 0]
    minimise(
        [weights, spacing],
        compute_gradients,
        config.steps,
        config.learning_rate,
        l1_penalties,
    )
    all_weights[is_used] = weights
    return OrdinalModel(grades, compute_thresholds(), all_weights)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            offsets, columns, values = extract_text_features(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "draw": batch["draw"][row_slice],
                    "grade": batch["grade"][row_slice],
                    "columns": pa.ListArray.from_arrays(
                        offsets, columns.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(offsets, values),
                }
            )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
