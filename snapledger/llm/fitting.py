"""Small linear models, fitted on the classifiers' bounded training samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 100
SVM_EPOCHS = 50


def sigmoid(values):
    return 0.5 + 0.5 * np.tanh(np.asarray(values, float) / 2)


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit logistic regression weights with an L2 (``ridge``) penalty using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + ridge * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-10:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class PlattScaler:
    """Platt scaling, which calibrates a raw score into the probability of label 1."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> PlattScaler:
        """Fit on smoothed targets, so separable scores do not produce probabilities of 0 or 1."""
        num_positive = labels.sum()
        targets = np.where(
            labels,
            (num_positive + 1) / (num_positive + 2),
            1 / (len(labels) - num_positive + 2),
        )
        features = np.column_stack([scores, np.ones(len(scores))])
        return cls(*map(float, fit_logistic(features, targets, ridge=1e-3)))

    def __call__(self, scores):
        return sigmoid(self.slope * scores + self.intercept)


def fit_svm(features: np.ndarray, is_positive: np.ndarray, cost: float) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss and no intercept.

    Class weights are balanced. The solver is dual coordinate descent (Hsieh et al., 2008).
    """
    signs = np.where(is_positive, 1.0, -1.0)
    class_frequencies = np.where(
        is_positive, is_positive.mean(), 1 - is_positive.mean()
    )
    diag_penalty = class_frequencies / cost
    hessian_diag = np.einsum("ij,ij->i", features, features) + diag_penalty
    weights = np.zeros(features.shape[1])
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        max_delta = 0.0
        for row in rng.permutation(len(features)):
            gradient = (
                signs[row] * (features[row] @ weights)
                - 1
                + diag_penalty[row] * duals[row]
            )
            if delta := max(-duals[row], -gradient / hessian_diag[row]):
                duals[row] += delta
                weights += delta * signs[row] * features[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 1e-2:
            break
    return weights
