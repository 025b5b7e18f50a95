"""Training utilities shared by the small NumPy models in this package."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). The learning rate decays to 0 over ``n_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._n_done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place from their ``gradients``."""
        step_size = self._rate * (1 - self._n_done / self._n_steps)
        self._n_done += 1
        step_size *= (1 - 0.999**self._n_done) ** 0.5 / (1 - 0.9**self._n_done)
        states = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, gradient, first_moment, second_moment in states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
