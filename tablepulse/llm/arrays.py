"""Small NumPy routines that tasks share."""

from __future__ import annotations

import numpy as np


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` slots per entry ``i``: each slot's entry, and its number within that entry."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers one to one, with the shifts and multipliers of SplitMix64."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the classes of each ``left[i]`` and ``right[i]``. ``roots`` maps each index to the least of its class."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probability that goes with each log-odds."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Coefficients of a ridge logistic regression on weighted rows. Targets may be probabilities."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        chances = sigmoid(features @ coefficients)
        slope = features.T @ (weights * (chances - targets)) + ridge * coefficients
        curvature = (
            features.T * (weights * chances * (1 - chances))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(curvature, slope)
        while np.abs(step).max() > 1e-8 and loss(coefficients - step) >= loss(
            coefficients
        ):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            return coefficients
        coefficients -= step
