"""The Adam optimiser (Kingma and Ba, 2015), with linear learning rate decay to zero."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
    l1_penalties: Sequence[float] | None = None,
) -> None:
    """Update ``parameters`` in place, applying each one's optional L1 penalty as a proximal step."""
    moments = [np.zeros((2, *param.shape), param.dtype) for param in parameters]
    penalties = l1_penalties or [0.0] * len(parameters)
    for step in range(1, num_steps + 1):
        param_states = zip(parameters, gradient_fn(), moments, penalties, strict=True)
        for param, gradient, (first_moment, second_moment), penalty in param_states:
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _EPSILON
            step_size = learning_rate * (1 - (step - 1) / num_steps) / denominator
            param -= step_size * first_moment / (1 - _MEAN_DECAY**step)
            param -= np.clip(param, -step_size * penalty, step_size * penalty)
