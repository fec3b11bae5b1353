"""Numerical utilities shared by several models."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


class Adam:
    """Adam optimizer with per-parameter step sizes (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(
        self, parameters: np.ndarray, momentum: float = 0.9, memory: float = 0.99
    ):
        self._parameters = parameters
        self._momentum = momentum
        self._memory = memory
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one descent step, changing each parameter by at most roughly ``learning_rate``."""
        self._steps += 1
        # The epsilon keeps the moment estimates of zero-gradient parameters from decaying into slow subnormal floats.
        gradient = gradient + 1e-15
        self._mean += (1 - self._momentum) * (gradient - self._mean)
        self._square += (1 - self._memory) * (gradient * gradient - self._square)
        bias_corrected_rate = (
            learning_rate
            * (1 - self._memory**self._steps) ** 0.5
            / (1 - self._momentum**self._steps)
        )
        self._parameters -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-8)
        )
