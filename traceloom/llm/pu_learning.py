"""Positive-unlabelled (PU) learning with the non-negative risk estimator.

Unlabelled examples are a mixture with a positive fraction of `prior`. The negative-class risk is
therefore the loss of predicting negative on the unlabelled examples minus `prior` times that loss
on the positives. A flexible model can overfit and drive this estimate below zero, in which case it
is corrected by gradient ascent (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017). Each side of the decision boundary is corrected separately, so that one cannot
mask the other.
"""

from dataclasses import dataclass

import numpy as np

from traceloom.llm.descent import Adam, sigmoid


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with `values` at (`rows`, `columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def fit_logistic(
    features: SparseRows,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    base_weights: np.ndarray,
    l2_penalty: float = 0.02,
    n_steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit a logistic model and return its non-negative weights and its bias.

    A row may be both positive and unlabelled. The loss is the squared error of the predicted
    probability. Unlike log loss it is bounded, so it is robust to a slightly misspecified prior.
    `l2_penalty` shrinks the weights towards a learned multiple of `base_weights`, which lets rare
    features borrow strength from the others.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = is_unlabelled / is_unlabelled.sum() - pos_weights
    scale = np.zeros(1)
    offsets = np.zeros(features.shape[1])
    bias = np.array([np.log(prior / (1 - prior))])
    optimizer = Adam([scale, offsets, bias], rate=0.1)
    features_t = features.transposed()
    for _ in range(n_steps):
        scores = sigmoid(features.times(scale * base_weights + offsets) + bias)
        predictions = (scores >= 0.5).astype(int)
        is_overfitted = (
            np.bincount(predictions, neg_weights * scores**2)[predictions] < 0
        )
        score_grads = pos_weights * (scores - 1) + neg_weights * scores
        logit_grads = (
            np.where(is_overfitted, -neg_weights * scores, score_grads)
            * scores
            * (1 - scores)
        )
        weight_grads = features_t.times(logit_grads)
        decay = l2_penalty / len(scores) * offsets
        optimizer.step(
            [weight_grads @ base_weights, weight_grads + decay, logit_grads.sum()]
        )
        np.maximum(offsets, -scale * base_weights, out=offsets)
    return scale * base_weights + offsets, float(bias[0])
