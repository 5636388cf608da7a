"""Gradient descent utilities shared by the NumPy classifiers."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, epsilon: float = 1e-8
    ):
        self._parameters = parameters
        self._rate = rate
        self._epsilon = epsilon
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - 0.999**self._steps)) + self._epsilon
            )
            parameter -= (
                self._rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
