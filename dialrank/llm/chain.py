"""Logistic regression classifier chains over sparse features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from dialrank.llm import arrays

# A feature is informative for a category if the category's lift in documents with that feature,
# and the likelihood-ratio statistic of the difference, both reach these thresholds.
_MIN_LIFT = 2.0
MIN_EVIDENCE = 10.0

_STEPS = 250
_REVIEW_EVERY = 25
_STEP_SIZE = 0.4
_LASSO, _RIDGE = 0.1, 0.005


class SparseRows(NamedTuple):
    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.sum_per_row(
            self.values * weights[self.columns], self.bounds, np.float64
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entries, offsets = arrays.take_rows(
            np.arange(len(self.columns)), self.bounds, row_indices
        )
        return SparseRows(self.columns[entries], self.values[entries], offsets)

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return the same rows with only the entries in columns selected by ``column_mask``."""
        entry_mask = column_mask[self.columns]
        offsets = arrays.lengths_to_offsets(entry_mask)[self.bounds]
        return SparseRows(self.columns[entry_mask], self.values[entry_mask], offsets)


class ChainClassifier(NamedTuple):
    """Binary classifier for one category, using features and earlier classifiers' probabilities."""

    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, features: SparseRows, earlier_probs: np.ndarray) -> np.ndarray:
        logits = (
            features.times(self.weights)
            + earlier_probs @ self.earlier_weights
            + self.bias
        )
        return (1 + np.tanh(logits / 2)) / 2


def predict_chain(
    classifiers: Sequence[ChainClassifier], features: SparseRows
) -> np.ndarray:
    """Predict the probability of each category, one column per classifier."""
    probabilities = np.zeros((len(features.bounds) - 1, len(classifiers)))
    for i, classifier in enumerate(classifiers):
        probabilities[:, i] = classifier.predict(features, probabilities[:, :i])
    return probabilities


def fit_chain(
    features: SparseRows, n_features: int, targets: np.ndarray, folds: np.ndarray
) -> list[ChainClassifier]:
    """Fit one classifier per target column, using earlier classifiers' out-of-fold predictions."""
    classifiers = []
    oof_probs = np.zeros(targets.shape)
    for i, labels in enumerate(targets.T):
        earlier_probs = oof_probs[:, :i]
        classifiers.append(fit_classifier(features, n_features, earlier_probs, labels))
        if len(classifiers) < targets.shape[1]:
            oof_probs[:, i] = predict_out_of_fold(
                features, n_features, earlier_probs, labels, folds
            )
    return classifiers


def predict_out_of_fold(
    features: SparseRows,
    n_features: int,
    earlier_probs: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a classifier fitted on the other folds."""
    predictions = np.zeros(len(labels))
    for fold in np.unique(folds):
        test_idx = np.flatnonzero(folds == fold)
        train_idx = np.flatnonzero(folds != fold)
        classifier = fit_classifier(
            features.take(train_idx),
            n_features,
            earlier_probs[train_idx],
            labels[train_idx],
        )
        predictions[test_idx] = classifier.predict(
            features.take(test_idx), earlier_probs[test_idx]
        )
    return predictions


def fit_classifier(
    features: SparseRows, n_features: int, earlier_probs: np.ndarray, labels: np.ndarray
) -> ChainClassifier:
    """Fit elastic-net logistic regression on the informative features using projected Adam.

    Weights are constrained to be non-negative, so benign words cannot offset abusive ones.
    """
    if not labels.any():
        return ChainClassifier(
            np.zeros(n_features), np.zeros(earlier_probs.shape[1]), -np.inf
        )
    features = features.only(_is_informative(features, n_features, labels))
    params, first_moment, second_moment = np.zeros(
        (3, n_features + earlier_probs.shape[1] + 1)
    )
    params[-1] = np.log(labels.sum() / (len(labels) - labels.sum() + 1))

    def compute_gradient(subset: SparseRows) -> np.ndarray:
        errors = (
            ChainClassifier(
                params[:n_features], params[n_features:-1], params[-1]
            ).predict(subset, earlier_probs)
            - labels
        )
        entry_grads = subset.values * np.repeat(errors, np.diff(subset.bounds))
        weight_grads = np.append(
            np.bincount(subset.columns, entry_grads, n_features), errors @ earlier_probs
        )
        return np.append(weight_grads + _LASSO + _RIDGE * params[:-1], errors.sum())

    for step in range(1, _STEPS + 1):
        # Most weights stay at 0, so optimise an active set and refresh it only periodically.
        if step % _REVIEW_EVERY == 1:
            active_features = features.only(
                (params > 0)[:n_features]
                | (compute_gradient(features) < 0)[:n_features]
            )
        gradient = compute_gradient(active_features)
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return ChainClassifier(
        params[:n_features], params[n_features:-1], float(params[-1])
    )


def _is_informative(
    features: SparseRows, n_features: int, labels: np.ndarray
) -> np.ndarray:
    base_rate = labels.sum() / (len(labels) + 1)
    n_docs = np.bincount(features.columns, minlength=n_features)
    n_positive = np.bincount(
        features.columns,
        labels[arrays.offsets_to_row_indices(features.bounds)],
        n_features,
    )
    return compute_evidence(n_positive, n_docs, base_rate, np.log) >= MIN_EVIDENCE


def compute_evidence(n_positive, n_docs, base_rate: float, log_fn):
    """Compute the likelihood-ratio statistic of a feature's positive rate against ``base_rate``.

    Returns 0 unless the feature makes the category much more likely. Accepts NumPy arrays or Spark
    columns, with the matching ``log_fn``.
    """
    rate = (n_positive + 0.01 * base_rate) / (n_docs + 0.01)
    log_ratio = n_positive * log_fn(rate / base_rate) + (n_docs - n_positive) * log_fn(
        (1 - rate) / (1 - base_rate)
    )
    return (
        2
        * log_ratio
        * (rate >= min(_MIN_LIFT * base_rate, (1 + base_rate) / 2)).astype("int")
    )
