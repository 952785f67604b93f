"""Out-of-fold probabilities from MLlib's logistic regression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.runtime.scratch import materialize
from courtbook.runtime.session import run_concurrently


@dataclass(frozen=True)
class CrossValidationResult:
    """Examples with their predicted ``probability``, evaluation metrics and feature importances."""

    predictions: DataFrame
    quality: dict[str, float | None]
    influence: dict[str, float]


@dataclass(frozen=True)
class _LogisticModel:
    intercept: float
    slopes: dict[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = [
            features[name] * coefficient for name, coefficient in self.slopes.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def cross_validate_logistic(
    examples: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    fold_col: str,
    reg_param: float,
) -> CrossValidationResult:
    """Predict the boolean ``label_col`` in each fold with a model fitted on the other folds.

    Expects a small number of folds. Identical examples are first collapsed into one weighted row,
    so the repeated training and evaluation passes scan only the distinct examples.
    """
    example_counts = examples.groupBy(
        fold_col, label_col, F.array(*features.values()).alias("features")
    ).count()
    weighted_examples = materialize(example_counts)
    positive_count = F.when(F.col(label_col), F.col("count")).otherwise(0)
    fold_stats = (
        weighted_examples.groupBy(fold_col)
        .agg(F.sum("count"), F.sum(positive_count))
        .collect()
    )
    total_rows = sum(stats[1] for stats in fold_stats)
    total_positives = sum(stats[2] for stats in fold_stats)
    vectorized = weighted_examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col(label_col).cast("double"),
        }
    )

    def fit_fold(
        holdout_fold: int, holdout_rows: int, holdout_positives: int
    ) -> tuple[int, _LogisticModel]:
        train_positives = total_positives - holdout_positives
        train_negatives = total_rows - holdout_rows - train_positives
        if not (train_positives and train_negatives):
            # Fall back to a smoothed base rate when the training set has fewer than two classes.
            base_odds = (train_positives + 1) / (train_negatives + 1)
            return holdout_fold, _LogisticModel(
                math.log(base_odds), dict.fromkeys(features, 0.0)
            )
        estimator = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
        fitted_model = estimator.fit(vectorized.filter(F.col(fold_col) != holdout_fold))
        coefficients = dict(
            zip(features, fitted_model.coefficients.toArray().tolist(), strict=True)
        )
        return holdout_fold, _LogisticModel(fitted_model.intercept, coefficients)

    models = dict(
        run_concurrently(
            examples.sparkSession, [partial(fit_fold, *stats) for stats in fold_stats]
        )
    )

    def with_probability(
        df: DataFrame, feature_exprs: Mapping[str, Column]
    ) -> DataFrame:
        fold_probabilities = [
            F.when(F.col(fold_col) == holdout_fold, model.probability(feature_exprs))
            for holdout_fold, model in models.items()
        ]
        return df.withColumn(
            "probability", F.coalesce(*fold_probabilities, F.lit(None).cast("double"))
        )

    stored_features = {
        name: F.col("features")[index] for index, name in enumerate(features)
    }
    return CrossValidationResult(
        with_probability(examples, features),
        _evaluate_predictions(
            with_probability(weighted_examples, stored_features),
            label_col,
            0 < total_positives < total_rows,
        ),
        _compute_feature_importance(
            weighted_examples, stored_features, list(models.values())
        ),
    )


def _weighted_mean(value: Column) -> Column:
    """Return the mean of ``value`` weighted by the ``count`` column."""
    return F.sum(value * F.col("count")) / F.sum("count")


def _evaluate_predictions(
    predictions: DataFrame, label_col: str, has_both_classes: bool
) -> dict[str, float | None]:
    scored = predictions.select(
        "probability", F.col(label_col).cast("double").alias("label"), "count"
    )
    calibration = scored.agg(
        F.coalesce(F.sum("count"), F.lit(0.0)).alias("examples"),
        _weighted_mean(F.col("label")).alias("positive_share"),
        _weighted_mean(F.col("probability")).alias("mean_probability"),
        _weighted_mean((F.col("probability") - F.col("label")) ** 2).alias(
            "brier_score"
        ),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(scored) if has_both_classes else None
    return {**calibration.first().asDict(), "area_under_roc": auc}


def _compute_feature_importance(
    weighted_examples: DataFrame,
    features: Mapping[str, Column],
    models: list[_LogisticModel],
) -> dict[str, float]:
    """Return the change in log odds per standard deviation of each feature, averaged over folds."""
    if not models:
        return {}
    variances = weighted_examples.agg(
        *[
            (_weighted_mean(value**2) - _weighted_mean(value) ** 2).alias(name)
            for name, value in features.items()
        ]
    )
    return {
        name: math.sqrt(max(variance, 0))
        * fmean(model.slopes[name] for model in models)
        for name, variance in variances.first().asDict().items()
    }
