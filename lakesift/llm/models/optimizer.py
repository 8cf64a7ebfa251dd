"""Adam optimizer and shared helpers for the small neural networks."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def minimize(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place using Adam, with gradient norm clipping and linear learning rate decay to zero."""
    first_moments = {name: np.zeros_like(param) for name, param in weights.items()}
    second_moments = {name: np.zeros_like(param) for name, param in weights.items()}
    for step in range(1, steps + 1):
        grads = gradient_fn()
        clip_factor = 1 / max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads.values()) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad * clip_factor - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(grad * clip_factor) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def random_weights(rng: np.random.Generator, *shape: int, scale: float) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
