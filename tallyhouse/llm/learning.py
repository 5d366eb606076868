"""Deterministic sampling and optimization helpers for training the classifiers."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64

_TEMPERATURES = np.geomspace(0.25, 8, 101)


def hash_to_unit_interval(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic value in [0, 1) for reproducible sampling."""
    return pmod(xxhash64(*keys), 2**52) / 2**52


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the element-wise binary cross-entropy of logits against targets in [0, 1]."""
    return np.logaddexp(0, logits) - targets * logits


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits, or 1 if there are none."""
    if not logits.size:
        return 1.0
    return float(min(_TEMPERATURES, key=lambda t: log_loss(logits / t, targets).sum()))


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Minimize a loss with Adam (Kingma and Ba, 2015), updating ``parameters`` in place."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
