"""Calibrate classifier logits into probabilities and select a threshold for a target recall."""

import numpy as np

from traceloom.llm.descent import Adam, sigmoid


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the positive slope and the intercept that map held-out logits to calibrated log-odds.

    Targets are smoothed away from 0 and 1 (Platt, 1999), so separable data gives a finite slope.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    log_slope, intercept = np.zeros(1), np.zeros(1)
    optimizer = Adam([log_slope, intercept], rate=0.03)
    for _ in range(500):
        scaled_logits = np.exp(log_slope) * logits
        errors = sigmoid(scaled_logits + intercept) - targets
        optimizer.step([np.mean(errors * scaled_logits), np.mean(errors)])
    return float(np.exp(log_slope[0])), float(intercept[0])


def recall_threshold(
    positive_scores: np.ndarray, recall: float, confidence: float
) -> float:
    """Return the highest threshold that achieves the target `recall` with the given `confidence`.

    At the target recall, the number of false negatives among the held-out positives is binomial.
    The threshold allows the largest such count whose cumulative probability is at most
    `1 - confidence`. With too few positives for that guarantee, returns the lowest observed score.
    """
    n = len(positive_scores)
    misses = np.arange(n)
    log_binom_coeffs = np.append(0, np.cumsum(np.log((n - misses) / (misses + 1))))[:-1]
    pmf = np.exp(
        log_binom_coeffs + misses * np.log1p(-recall) + (n - misses) * np.log(recall)
    )
    cdf = np.cumsum(pmf)
    max_misses = max(np.searchsorted(cdf, 1 - confidence, side="right") - 1, 0)
    return float(np.sort(positive_scores)[max_misses])
