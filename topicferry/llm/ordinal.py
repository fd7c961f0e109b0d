"""Ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector maps each example to a latent score. The probability that its grade exceeds
the k-th lowest is ``sigmoid(score - threshold[k])``, where the thresholds increase with k.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from topicferry.llm.lbfgs import minimize

# Estimates of per-example curvature and the gap between thresholds. They only affect solver speed.
_TYPICAL_CURVATURE, _TYPICAL_GAP = 0.005, 10


class Examples(NamedTuple):
    """A block of sparse examples, each with ``sizes`` entries (at least one) and a 0-based rank."""

    ranks: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def fit_cumulative_logit(
    blocks: Sequence[Examples], n_features: int, n_ranks: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ``n_ranks`` - 1 thresholds that maximise the penalised likelihood.

    The problem is preconditioned by implicitly centring and scaling the features. This leaves the
    optimum unchanged, but takes far fewer iterations when some features occur in every example.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive.")
    n_examples = sum(len(block.ranks) for block in blocks)
    mean, mean_square = (
        sum(
            np.bincount(block.features, block.values**power, n_features)
            for block in blocks
        )
        / n_examples
        for power in (1, 2)
    )
    variance = np.concatenate(
        [mean_square - mean**2, [1], np.full(n_ranks - 2, _TYPICAL_GAP**2)]
    )
    scale = 1 / np.sqrt(penalty + _TYPICAL_CURVATURE * n_examples * np.abs(variance))

    def unscale(scaled_params: np.ndarray) -> np.ndarray:
        params = scaled_params * scale
        params[n_features] += mean @ params[:n_features]
        return params

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = penalised_loss(
            unscale(scaled_params), blocks, n_features, penalty
        )
        gradient[:n_features] += mean * gradient[n_features]
        return loss, gradient * scale

    best_params = unscale(minimize(objective, np.zeros(len(scale))))
    return best_params[:n_features], _compute_thresholds(best_params[n_features:])


def penalised_loss(
    params: np.ndarray, blocks: Sequence[Examples], n_features: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood plus an L2 penalty on the weights, and its gradient.

    ``params`` holds the weights, the first threshold and the log gaps between consecutive
    thresholds. This parameterisation guarantees that the thresholds stay ordered.
    """
    weights = params[:n_features]
    spacing = params[n_features:]
    edges = np.concatenate([[-np.inf], _compute_thresholds(spacing), [np.inf]])
    loss = penalty / 2 * weights @ weights
    grad_weights = penalty * weights
    grad_edges = 0.0
    for ranks, sizes, features, values in blocks:
        features = features.astype(np.intp)
        scores = np.add.reduceat(weights[features] * values, np.cumsum(sizes) - sizes)
        lower = edges[ranks] - scores
        upper = edges[ranks + 1] - scores
        # Factorise sigmoid(upper) - sigmoid(lower) to avoid cancellation when both are near 1.
        gap_factor = -np.expm1(lower - upper)
        loss += np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - sigmoid(-upper) - 1 / gap_factor
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_scores = np.repeat(-grad_upper - grad_lower, sizes)
        grad_weights += np.bincount(features, grad_scores * values, n_features)
        grad_edges += np.bincount(ranks + 1, grad_upper, len(edges))
        grad_edges += np.bincount(ranks, grad_lower, len(edges))
    grad_spacing = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(spacing[1:])]
    )
    return loss, np.concatenate([grad_weights, grad_spacing])


def _compute_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))
