"""The Adam optimiser (Kingma and Ba, 2015)."""

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates named weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights = weights
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
            )
