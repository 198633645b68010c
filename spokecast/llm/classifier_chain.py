"""A classifier chain of sparse logistic regression models, one per category.

See Read et al., "Classifier chains for multi-label classification" (2011). Each model takes the
text features and the probabilities of the preceding categories. Training uses out-of-fold
probabilities, so later models weight them according to how well they generalise to new text.

Models are overconfident on their training rows, especially with few labels. Their outputs are
therefore calibrated on the same out-of-fold predictions, using Platt scaling (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

FEATURE_BITS = 20

_L2_PENALTY = 0.01
_MAX_FEATURES = 2000
# Critical value of the G-test at a significance level of about 0.01.
_MIN_CHI_SQUARED = 6.63
# Positive-to-negative frequency ratios: the minimum for a feature to be selected, and the ratio
# at which its effective penalty equals _L2_PENALTY.
_MIN_FREQUENCY_RATIO = 4
_STRONG_FEATURE_RATIO = 20
_NO_FEATURES = np.array([], int)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def project(self, features: np.ndarray, dense: np.ndarray) -> SparseRows:
        """Select ``features``, reindexed from 0, and append ``dense`` and an intercept column."""
        index_map = np.full(1 << FEATURE_BITS, -1, np.int16)
        index_map[features] = np.arange(len(features))
        reindexed = index_map[self.columns]
        is_selected = reindexed >= 0
        dense = np.column_stack([dense, np.ones(self.count)])
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            self.count,
            np.concatenate([self.rows[is_selected], rows]),
            np.concatenate([reindexed[is_selected], columns + len(features)]),
            np.concatenate([self.values[is_selected], dense.ravel()]),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(self.columns, self.values * weights[self.rows])


@dataclass(frozen=True)
class Link:
    """One category's model: weights for its ``features``, the preceding categories and a bias."""

    features: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def predict(self, texts: SparseRows, earlier: np.ndarray) -> np.ndarray:
        """Return each row's uncalibrated probability, which later links take as input."""
        return sigmoid(texts.project(self.features, earlier).times(self.weights))

    def calibrated(self, probs: np.ndarray) -> np.ndarray:
        """Apply Platt scaling to the probabilities returned by :meth:`predict`."""
        return sigmoid(self.slope * _log_odds(probs) + self.shift)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log((probs + 1e-15) / (1 - probs + 1e-15))


def predict_chain(links: Sequence[Link], texts: SparseRows) -> np.ndarray:
    """Return calibrated probabilities, with one column per category."""
    chain_probs = np.empty((texts.count, 0))
    for link in links:
        chain_probs = np.column_stack([chain_probs, link.predict(texts, chain_probs)])
    return np.column_stack(
        [
            link.calibrated(probs)
            for link, probs in zip(links, chain_probs.T, strict=True)
        ]
    )


def fit_chain(texts: SparseRows, labels: np.ndarray, folds: np.ndarray) -> list[Link]:
    """Fit one link per column of ``labels``, in column order. ``folds`` gives each row's fold."""
    links = []
    chain_probs = np.empty((texts.count, 0))
    for category_labels in labels.T:
        oof_probs = predict_out_of_fold(texts, chain_probs, category_labels, folds)
        link = _fit_link(
            texts, chain_probs, category_labels, np.ones(texts.count, bool)
        )
        links.append(_calibrate(link, oof_probs, category_labels))
        chain_probs = np.column_stack([chain_probs, oof_probs])
    return links


def candidate_feature_mask(
    texts: SparseRows, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Flag entries whose feature any fit may select. Dropping the rest leaves the chain unchanged.

    ``texts`` may hold any subset of the features, so partitions can be screened in parallel.
    """
    reindexed = replace(texts, columns=np.unique(texts.columns, return_inverse=True)[1])
    train_masks = [
        np.ones(texts.count, bool),
        *(folds != fold for fold in np.unique(folds)),
    ]
    observed_labels = labels.T[labels.any(axis=0)]
    selected = [
        _select_features(reindexed, y, mask)
        for y in observed_labels
        for mask in train_masks
    ]
    return np.isin(reindexed.columns, np.concatenate([_NO_FEATURES, *selected]))


def predict_out_of_fold(
    texts: SparseRows, earlier: np.ndarray, marks: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    oof_probs = np.zeros(texts.count)
    for fold in np.unique(folds):
        link = _fit_link(texts, earlier, marks, folds != fold)
        oof_probs[folds == fold] = link.predict(texts, earlier)[folds == fold]
    return oof_probs


def _fit_link(
    texts: SparseRows, earlier: np.ndarray, marks: np.ndarray, used: np.ndarray
) -> Link:
    """Fit on the ``used`` rows. With fewer than two classes, use their smoothed base rate."""
    if len(np.unique(marks[used])) < 2:
        return _fit_base_rate(earlier.shape[1], marks[used])
    features = _select_features(texts, marks, used)
    inputs = texts.project(features, earlier)
    presence = replace(
        inputs, values=np.where(inputs.columns < len(features), 1, inputs.values)
    )
    scales = _input_scales(presence, marks, used)
    scaled = replace(inputs, values=inputs.values * scales[inputs.columns])
    return Link(features, scales * _fit_logistic_regression(scaled, marks, used))


def _fit_base_rate(num_preceding: int, marks: np.ndarray) -> Link:
    """Fit an intercept-only link that predicts the smoothed positive rate."""
    bias = np.log((marks.sum() + 0.1) / (len(marks) - marks.sum() + 0.9))
    return Link(_NO_FEATURES, np.append(np.zeros(num_preceding), bias))


def _calibrate(link: Link, oof_probs: np.ndarray, marks: np.ndarray) -> Link:
    """Fit Platt scaling, or fall back to the base rate if out-of-fold predictions show no skill."""
    logits = _log_odds(oof_probs)
    is_positive = marks > 0
    if (
        len(set(is_positive)) < 2
        or logits[is_positive].mean() < logits[~is_positive].mean() + 1e-9
    ):
        return _fit_base_rate(len(link.weights) - len(link.features) - 1, marks)
    empty_matrix = SparseRows(len(marks), _NO_FEATURES, _NO_FEATURES, np.array([]))
    inputs = empty_matrix.project(_NO_FEATURES, logits - logits.mean())
    slope, intercept = _fit_logistic_regression(
        inputs, marks, np.ones(len(marks), bool)
    )
    return replace(link, slope=slope, shift=intercept - slope * logits.mean())


def _input_scales(
    presence: SparseRows, marks: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Return scales that reduce the penalty on inputs rare in negative rows; the bias gets 1.

    Based on the log-count ratios of Wang and Manning, "Baselines and bigrams" (2012).
    """

    def smoothed_frequency(row_mask: np.ndarray) -> np.ndarray:
        return (presence.transposed_times(row_mask)[:-1] + 1) / (row_mask.sum() + 2)

    ratios = np.maximum(
        smoothed_frequency(used & (marks > 0))
        / smoothed_frequency(used & (marks == 0)),
        2,
    )
    return np.append((np.log(ratios) / np.log(_STRONG_FEATURE_RATIO)) ** 2, 1)


def _select_features(
    texts: SparseRows, marks: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Select the most significant features by G-test, among those enriched in positive rows."""

    def count_rows_per_feature(row_mask: np.ndarray) -> np.ndarray:
        num_columns = texts.columns.max(initial=0) + 1
        return np.bincount(texts.columns[row_mask[texts.rows]], minlength=num_columns)

    is_positive = used & (marks > 0)
    positives = count_rows_per_feature(is_positive)
    total = count_rows_per_feature(used)
    base_rate = is_positive.sum() / max(used.sum(), 1)
    features = np.flatnonzero(
        positives * (1 - base_rate)
        > _MIN_FREQUENCY_RATIO * (total - positives) * base_rate
    )
    positives = positives[features]
    total = total[features]
    negatives = total - positives
    g_statistic = 2 * positives * np.log(positives / (base_rate * total))
    g_statistic += (
        2 * negatives * np.log(np.maximum(negatives, 1) / ((1 - base_rate) * total))
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:_MAX_FEATURES]
    return features[top_indices[g_statistic[top_indices] >= _MIN_CHI_SQUARED]]


def _fit_logistic_regression(
    inputs: SparseRows, marks: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised log loss with damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs.times(weights)
        return (
            used @ (np.logaddexp(0, logits) - marks * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(inputs.columns.max() + 1)
    while True:
        probs = sigmoid(inputs.times(weights))
        gradient = (
            inputs.transposed_times(used * (probs - marks)) + _L2_PENALTY * weights
        )
        curvature = used * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v, c=curvature: inputs.transposed_times(c * inputs.times(v))
            + _L2_PENALTY * v,
            gradient,
        )
        if gradient @ step < 1e-3:
            return weights
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros_like(target)
    residual = target
    direction = target
    while residual @ residual > 0.01 * (target @ target):
        product = matvec(direction)
        step_size = (residual @ residual) / (direction @ product)
        solution = solution + step_size * direction
        next_residual = residual - step_size * product
        direction = (
            next_residual
            + (next_residual @ next_residual) / (residual @ residual) * direction
        )
        residual = next_residual
    return solution
