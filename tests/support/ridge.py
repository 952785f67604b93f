"""Closed-form ridge regression, used as a reference for the distributed fit."""

import numpy as np


def solve_exact_effects(observations: list[tuple], penalty: float) -> dict:
    """Return each subject's effect, fitted on (subject, context, outcome, weight) observations."""
    subjects, contexts, outcomes, weights = map(
        np.array, zip(*observations, strict=True)
    )
    design_matrix = np.hstack(
        [keys[:, None] == np.unique(keys) for keys in (subjects, contexts)]
    )
    weighted_transpose = design_matrix.T * weights.astype(float)
    normal_matrix = weighted_transpose @ design_matrix + penalty * np.eye(
        len(weighted_transpose)
    )
    effects = np.linalg.solve(normal_matrix, weighted_transpose @ outcomes)
    return dict(zip(np.unique(subjects).tolist(), effects, strict=False))
