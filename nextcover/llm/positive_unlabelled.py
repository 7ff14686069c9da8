"""Train a linear classifier with positive-unlabelled (PU) learning.

The negative-class risk cannot be observed directly. It is estimated as the risk of classifying all unlabelled examples
as negative, minus the contribution of the positives among them, weighted by the class prior. A flexible model can drive
this estimate below zero by overfitting the labelled positives. Following Kiryo et al., "Positive-unlabeled learning
with non-negative risk estimator" (2017), training takes a gradient ascent step on the estimate whenever it is negative.
"""

from typing import NamedTuple

import numpy as np

N_STEPS = 600
LEARNING_RATE = 0.2
L1_PENALTY = 0.0002
"""L1 regularization strength, relative to the positive class's share of the risk."""
MAX_COST_IN_POSITIVES = 0.1
"""Cap on the L1 penalty per unit of weight, measured in positive examples.

A fixed relative penalty would zero out the weights of a large vocabulary regardless of training set size.
"""


class SparseExamples(NamedTuple):
    """Sparse binary features in coordinate (COO) format: example ``rows[n]`` has feature ``features[n]``."""

    rows: np.ndarray
    features: np.ndarray
    is_positive: np.ndarray


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_non_negative_risk(
    examples: SparseExamples, n_features: int, prior: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias fitted with full-batch Adam on the sigmoid loss.

    Weights are constrained to be non-negative, so a feature can only be evidence for the positive class and padding an
    example with other features cannot lower its score.
    """
    rows, features, is_positive = examples
    pos_risk_weights = np.where(is_positive, prior / is_positive.sum(), 0.0)
    neg_risk_weights = (
        np.where(is_positive, 0.0, 1 / (~is_positive).sum()) - pos_risk_weights
    )
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    l1_strength = min(L1_PENALTY, MAX_COST_IN_POSITIVES / is_positive.sum())
    l1_gradient = np.append(np.full(n_features, l1_strength * prior), 0.0)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, N_STEPS + 1):
        scores = sigmoid(
            np.bincount(rows, parameters[features], len(is_positive)) + parameters[-1]
        )
        score_grads = (
            neg_risk_weights - pos_risk_weights
            if neg_risk_weights @ scores >= 0
            else -neg_risk_weights
        )
        margin_grads = score_grads * scores * (1 - scores)
        gradient = (
            np.append(
                np.bincount(features, margin_grads[rows], n_features),
                margin_grads.sum(),
            )
            + l1_gradient
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= LEARNING_RATE * (1 - step / N_STEPS) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
