"""Utilities for linear classifiers over hashed features."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class SparseMatrix:
    """An examples-by-features matrix in coordinate (COO) format. Duplicate entries are summed."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of features for each example."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def gradient(self, margin_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from the per-example margins to the weights."""
        return np.bincount(
            self.columns, self.values * margin_gradients[self.rows], self.shape[1]
        )
