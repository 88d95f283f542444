"""Probability calibration for a text's mean per-word score."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Minimal L2 regularization to keep the slope and intercept finite when the classes are perfectly separable.
_PENALTIES = np.array([0.1, 1e-3])
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing logistic function of a mean score's deviation from the negative-class median.

    Deviations are measured in standard errors, since a mean over more words has lower variance. Large deviations
    are compressed logarithmically (arcsinh) so that a single outlier cannot flatten the curve.
    """

    intercept: float
    slope: float = 0.0
    centre: float = 0.0
    scale: float = 1.0

    @classmethod
    def fit(
        cls,
        means: np.ndarray,
        word_counts: np.ndarray,
        is_positive: np.ndarray,
        prior_odds: float,
    ) -> Calibration:
        """Fit to a sample, correcting for ``prior_odds``. If either class is missing, all probabilities are 0."""
        if is_positive.all() or not is_positive.any():
            return cls(-np.inf)
        centre = np.median(means[~is_positive])
        deviations = (means - centre) * np.sqrt(word_counts)
        scale = np.abs(deviations).mean() or 1.0
        slope, intercept = _fit_logistic_regression(
            np.arcsinh(deviations / scale), is_positive
        )
        if slope <= 0:
            return cls(np.log(prior_odds))
        return cls(
            intercept + np.log(prior_odds * (~is_positive).sum() / is_positive.sum()),
            slope,
            centre,
            scale,
        )

    def probabilities(self, means: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, or 0 where the word count is 0."""
        deviations = (means - self.centre) * np.sqrt(word_counts)
        return _sigmoid(
            self.slope * np.arcsinh(deviations / self.scale) + self.intercept
        ) * (word_counts > 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    features = np.stack([values, np.ones(len(values))], axis=1)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum()
            + _PENALTIES @ weights**2 / 2
        )

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(_PENALTIES)
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _PENALTIES * weights
        )
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights -= step
    return weights
