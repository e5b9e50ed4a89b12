"""A small logistic regression over rows of present features, for bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_line(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method. `x` is scaled by its
    spread for the penalty."""
    spread = float(x.std()) or 1.0
    rows, w = np.column_stack([x / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = sigmoid(rows @ w)
        slope = rows.T @ (p - y) + penalty * len(y) * np.array([w[0], 0]) / 10
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2) * (penalty * len(y) / 10 + 1e-9)
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / spread), float(w[1])


def fit_presence(rows: list[np.ndarray], y: np.ndarray, features: int, penalty: float = 0.001, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows given as the numbers of the features they have, by
    gradient steps with momentum."""
    lengths = np.array([len(r) for r in rows])
    flat = np.concatenate(rows).astype("i8") if lengths.sum() else np.empty(0, "i8")
    owner = np.repeat(np.arange(len(rows)), lengths)
    uses = np.bincount(flat, minlength=features) + 1.0
    w, b, pace, pace_b = np.zeros(features), 0.0, np.zeros(features), 0.0
    for _ in range(rounds):
        error = sigmoid(np.bincount(owner, w[flat], len(rows)) + b) - y
        pace = 0.9 * pace - (np.bincount(flat, error[owner], features) / uses + penalty * w)
        pace_b = 0.9 * pace_b - error.mean() * 4
        w, b = w + pace * 0.5, b + pace_b * 0.5
    return w, b
