"""Gradient descent for small linear models trained on a bounded sample."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    steps: int,
    rate: float,
    floor: np.ndarray | None = None,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) from zero-initialized weights, with linear learning rate decay.

    If given, ``floor`` is a per-weight lower bound.
    """
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= rate * (1 - step / (steps + 1)) * update
        if floor is not None:
            np.maximum(weights, floor, out=weights)
    return weights
