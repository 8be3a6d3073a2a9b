"""SVM with a subsequence string kernel (Lodhi et al., 2002), approximated with Nystroem landmarks.

The kernel measures word similarity by shared three-character subsequences, whose weights decay with the number of
characters they skip. A word with inserted letters therefore remains similar to the original word.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablepulse.llm.arrays import expand_counts

GAP_DECAY = 0.7

_CODE_POINT_BITS = 21
_SUBSEQUENCES_PER_BATCH = 2**17
_MINING_PASSES = 3
_HARD_NEGATIVES_PER_PASS = 500


@dataclass(frozen=True)
class WordSvm:
    """A kernel SVM whose weighted sum over landmarks is expanded into one weight per landmark subsequence."""

    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def of(
        cls, landmarks: Sequence[str], coefficients: np.ndarray, bias: float
    ) -> WordSvm:
        """Build an SVM with the decision function ``bias + sum(coefficients * kernel(word, landmarks))``."""
        landmark_indices, codes, values = _build_sparse_features(landmarks)
        subsequences, feature_indices = np.unique(codes, return_inverse=True)
        return cls(
            subsequences,
            np.bincount(feature_indices, values * coefficients[landmark_indices]),
            bias,
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's margin: roughly >= 1 for the positive class and <= -1 for the negative class."""
        margins = np.empty(len(words))
        vocabulary = pa.array(self.subsequences)
        weights = np.append(self.weights, 0)
        for rows, codes, decays, norms in _iter_subsequence_batches(words):
            feature_indices = (
                pc.index_in(codes.ravel(), vocabulary)
                .fill_null(len(vocabulary))
                .to_numpy()
            )
            margins[rows] = (
                decays @ weights[feature_indices].reshape(codes.shape) / norms
            )
        return margins + self.bias


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the normalized kernel between each non-empty word and each landmark."""
    rows, codes, values = _build_sparse_features(words)
    order = np.argsort(codes)
    rows = rows[order]
    codes = codes[order]
    values = values[order]
    matrix = np.empty((len(words), len(landmarks)))
    for columns, batch_codes, decays, norms in _iter_subsequence_batches(landmarks):
        for column, landmark_codes, norm in zip(columns, batch_codes.T, norms):
            starts = np.searchsorted(codes, landmark_codes)
            code_indices, offsets = expand_counts(
                np.searchsorted(codes, landmark_codes, side="right") - starts
            )
            matches = starts[code_indices] + offsets
            matrix[:, column] = (
                np.bincount(
                    rows[matches], values[matches] * decays[code_indices], len(words)
                )
                / norm
            )
    return matrix


def fit_word_svm(
    positive_costs: Mapping[str, float],
    negative_costs: Mapping[str, float],
    max_landmarks: int,
) -> WordSvm:
    """Fit an SVM on positive and negative words, each mapped to its misclassification cost.

    Most negatives are far from the decision boundary and cannot be support vectors, so training uses hard negative
    mining: it starts with the highest-cost negatives and adds those that the previous fit scored highest. Landmarks
    are the highest-cost positives and the hardest negatives.
    """
    positives = sorted(positive_costs, key=lambda word: (-positive_costs[word], word))
    negatives = sorted(negative_costs, key=lambda word: (-negative_costs[word], word))
    positive_landmarks = positives[: max(max_landmarks // 2, 1)]
    svm = WordSvm.of(positive_landmarks, np.ones(len(positive_landmarks)), -1.0)
    is_selected = np.arange(len(negatives)) < _HARD_NEGATIVES_PER_PASS
    for _ in range(_MINING_PASSES):
        ranked_indices = np.argsort(-svm.margins(negatives), kind="stable")
        is_selected[
            ranked_indices[~is_selected[ranked_indices]][:_HARD_NEGATIVES_PER_PASS]
        ] = True
        hard_negatives = [
            negatives[index] for index in ranked_indices[is_selected[ranked_indices]]
        ]
        landmarks = [*positive_landmarks, *hard_negatives][:max_landmarks]
        whitening = _matrix_inverse_sqrt(kernel_matrix(landmarks, landmarks))
        features = kernel_matrix([*positives, *hard_negatives], landmarks) @ whitening
        costs = np.array(
            [
                *map(positive_costs.get, positives),
                *map(negative_costs.get, hard_negatives),
            ],
            float,
        )
        *weights, bias = _fit_squared_hinge(
            features, np.repeat([1, -1], [len(positives), len(hard_negatives)]), costs
        )
        svm = WordSvm.of(landmarks, whitening @ weights, bias)
    return svm


def _iter_subsequence_batches(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield indices, subsequence codes (one column per word), decays and norms for batches of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        first, middle, last = np.array(
            [*itertools.combinations(range(length + 2), 3)]
        ).T
        word_indices = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            word_indices,
            math.ceil(len(word_indices) * len(first) / _SUBSEQUENCES_PER_BATCH),
        ):
            encoded = "".join([f"^{words[row]}$" for row in rows.tolist()]).encode(
                "utf-32-le"
            )
            code_points = (
                np.frombuffer(encoded, "<u4")
                .reshape(-1, length + 2)
                .T.astype(np.int64, order="C")
            )
            codes = (code_points << 2 * _CODE_POINT_BITS)[first]
            codes |= (code_points << _CODE_POINT_BITS)[middle]
            codes |= code_points[last]
            yield rows, codes, GAP_DECAY ** (last - first - 2), _compute_kernel_norms(
                code_points
            )


def _compute_kernel_norms(code_points: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(kernel(word, word))`` for each column by dynamic programming over position pairs."""
    size = len(code_points)
    decays = np.tril(
        GAP_DECAY ** (np.arange(size)[:, None] - np.arange(size) - 1.0), -1
    )
    suffix_kernel = matches = (code_points[:, None] == code_points).astype(float)
    for _ in range(2):
        suffix_kernel = matches * (
            decays @ (decays @ suffix_kernel).reshape(size, -1)
        ).reshape(matches.shape)
    return np.sqrt(suffix_kernel.sum(axis=(0, 1)))


def _build_sparse_features(words: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Build unit-norm feature vectors in COO format: word indices, subsequence codes and values."""
    batches = [
        (np.tile(rows, len(decays)), codes.ravel(), np.outer(decays, 1 / norms).ravel())
        for rows, codes, decays, norms in _iter_subsequence_batches(words)
    ]
    return tuple(map(np.concatenate, zip(*batches)))


def _matrix_inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton's method in the primal (Chapelle, 2007). Return the weights followed by the bias."""
    signed_features = (
        np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support = signed_features @ weights < 1
        scaled = 2 * costs[support] * signed_features[support].T
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + scaled @ signed_features[support],
                scaled.sum(axis=1),
            )
            - weights
        )
        while np.abs(step).max() > 1e-4 and loss(weights + step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-4:
            return weights
        weights += step
