"""Ridge regression with two crossed sets of effects whose cardinality grows with the data.

The model is ``outcome = subject effect + context effect``. There are too many coefficients for
MLlib, which keeps them in one vector on one machine, so every vector is stored as a DataFrame.

For given subject effects the optimal context effects have a closed form. Substituting them leaves a
positive definite system over the subjects alone, which is solved by preconditioned conjugate
gradients in the form of Chronopoulos and Gear (1989), with one pass per iteration. The system is
strictly diagonally dominant by a margin of at least the L2 penalty, so the error in each effect is
bounded by the largest absolute residual divided by the penalty (Varah, 1975).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.operators.joins import lookup
from courtbook.runtime.scratch import materialize, materialize_with_metrics, release


def fit_crossed_effects(
    observations: DataFrame,
    penalty: float,
    tolerance: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return each ``subject`` with its ``effect``, guaranteed within ``tolerance`` of the optimum.

    ``observations`` has ``subject``, ``context``, ``outcome`` and a positive ``weight``. The
    effects minimise the weighted squared error plus ``penalty`` times the sum of squared effects.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    cells = materialize(_aggregate_cells(observations, penalty))
    state = previous_state = _initial_state(cells, penalty)
    step_size = rho = None
    for _ in range(max_iterations):
        state, metrics = materialize_with_metrics(
            _with_system_product(state, cells),
            progress=F.sum(F.col("residual") * F.col("trial")),
            curvature=F.sum(F.col("trial_product") * F.col("trial")),
            worst_residual=F.max(F.abs("residual")),
        )
        release(previous_state)
        previous_state = state
        if (metrics["worst_residual"] or 0) <= tolerance * penalty:
            return state.select("subject", "effect")
        beta = metrics["progress"] / rho if rho else 0.0
        rho = metrics["progress"]
        curvature_correction = beta * rho / step_size if step_size else 0.0
        step_size = rho / (metrics["curvature"] - curvature_correction)
        state = _update_state(state, step_size, beta)
    raise RuntimeError(
        f"Effects are not within {tolerance} of the optimum after {max_iterations} steps"
    )


def _aggregate_cells(observations: DataFrame, penalty: float) -> DataFrame:
    """Aggregate by subject and context, with each cell's ``share`` of the penalised context weight."""
    cells = observations.groupBy("subject", "context").agg(
        F.sum("weight").cast("double").alias("weight"),
        F.sum(F.col("weight") * F.col("outcome")).alias("total"),
    )
    contexts = cells.groupBy("context").agg(
        (F.sum("weight") + penalty).alias("context_weight"),
        F.sum("total").alias("context_total"),
    )
    share = F.col("weight") / F.col("context_weight")
    residual = F.col("total") - share * F.col("context_total")
    return lookup(cells, contexts, ["context"], "inner").select(
        "subject",
        "context",
        "weight",
        share.alias("share"),
        residual.alias("unexplained"),
    )


def _initial_state(cells: DataFrame, penalty: float) -> DataFrame:
    subjects = cells.groupBy("subject").agg(
        (F.sum("weight") + penalty).alias("subject_weight"),
        (F.sum(F.col("weight") * (1 - F.col("share"))) + penalty).alias("diagonal"),
        F.sum("unexplained").alias("residual"),
    )
    zeros = dict.fromkeys(["effect", "direction", "direction_product"], F.lit(0.0))
    return subjects.withColumns(zeros)


def _with_system_product(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the preconditioned residual, ``trial``, and its product with the system matrix."""
    state = state.withColumn("trial", F.col("residual") / F.col("diagonal"))
    context_sums = (
        lookup(cells, state.select("subject", "trial"), ["subject"], "inner")
        .groupBy("context")
        .agg(F.sum(F.col("weight") * F.col("trial")).alias("load"))
    )
    subject_corrections = (
        lookup(cells, context_sums, ["context"], "inner")
        .groupBy("subject")
        .agg(F.sum(F.col("share") * F.col("load")).alias("absorbed"))
    )
    product = F.col("subject_weight") * F.col("trial") - F.col("absorbed")
    return (
        state.join(subject_corrections, "subject")
        .withColumn("trial_product", product)
        .drop("absorbed")
    )


def _update_state(state: DataFrame, step_size: float, beta: float) -> DataFrame:
    direction = F.col("trial") + beta * F.col("direction")
    direction_product = F.col("trial_product") + beta * F.col("direction_product")
    return state.withColumns(
        {
            "effect": F.col("effect") + step_size * direction,
            "residual": F.col("residual") - step_size * direction_product,
            "direction": direction,
            "direction_product": direction_product,
        }
    )
