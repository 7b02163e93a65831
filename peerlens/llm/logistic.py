"""Binary logistic regression on small feature matrices, fitted on the driver."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (features x outputs) for 0/1 ``targets`` (rows x outputs); the last feature should be constant.

    Full-batch gradient descent with Nesterov momentum; the step follows from the
    largest row, so it converges without tuning.
    """
    rate = 4.0 / (np.square(features).sum(1).max() + 4 * penalty)
    weights = np.zeros((features.shape[1], targets.shape[1]))
    ahead = weights
    for step in range(steps):
        error = probability(features @ ahead) - targets
        following = ahead - rate * (features.T @ error / len(features) + penalty * ahead)
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


def probability(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))
