"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated, and ``is_start`` marks the first token of each. The weights consist of
a per-feature emission score for tag 1 and a 2 x 2 matrix of transition scores. Every sequence
starts from tag 0.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

# Token scores are clipped to this magnitude so that products of their exponentials stay finite.
_MAX_SCORE = 40.0


def _compute_messages(factors: np.ndarray) -> np.ndarray:
    """Compute the normalised incoming message for each matrix in a ``(from, to, step)`` chain.

    Adjacent matrices are multiplied pairwise and the shorter chain is solved recursively. This is
    equivalent to the forward recursion but takes O(log n) array operations.
    """
    count = factors.shape[2]
    messages = np.ones((2, count))
    if count > 1:
        even = factors[:, :, : count - 1 : 2]
        odd = factors[:, :, 1::2]
        pairs = even[:, :1] * odd[:1] + even[:, 1:] * odd[1:]
        pairs /= pairs.sum(axis=(0, 1))
        messages[:, ::2] = _compute_messages(
            np.dstack([pairs, factors[:, :, -1:]]) if count % 2 else pairs
        )
        incoming = messages[:, : count - 1 : 2]
        outgoing = incoming[0] * even[0] + incoming[1] * even[1]
        messages[:, 1::2] = outgoing / (outgoing[0] + outgoing[1])
    return messages


def pair_marginals(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each token's ``(previous tag, tag)`` marginals with the forward-backward algorithm."""
    factors = np.repeat(np.exp(transitions)[:, :, None], len(scores), axis=2)
    factors[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    # Identical rows make a sequence's first token independent of the previous sequence.
    factors[1][:, is_start] = factors[0][:, is_start]
    forward = _compute_messages(factors)
    backward = _compute_messages(factors.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    forward[:, is_start] = [[1.0], [0.0]]
    factors *= forward[:, None]
    factors *= backward
    return factors / factors.sum(axis=(0, 1))


def _minimize(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimise a strictly convex objective to convergence using L-BFGS with backtracking."""
    history: deque = deque(maxlen=10)
    loss, gradient = objective(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1.0)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        new_loss, new_gradient = objective(params + direction)
        while not new_loss <= loss + 1e-4 * (gradient @ direction):
            direction /= 2
            new_loss, new_gradient = objective(params + direction)
        if loss - new_loss <= tolerance * max(loss, 1.0):
            return params + direction
        history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximum likelihood with an L2 ``penalty``.

    ``features`` has one column of feature indices per token, with -1 for missing features.
    """
    tags = tags.astype(np.intp)
    prev_tags = np.where(is_start, 0, np.roll(tags, 1))
    positions = np.arange(len(tags))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.append(params[4:], 0.0)[features].sum(axis=0)
        marginals = pair_marginals(scores, is_start, params[:4].reshape(2, 2))
        # Given the tokens, tags form a Markov chain: the likelihood is a product of conditionals.
        probs = (
            marginals[prev_tags, tags, positions]
            / marginals.sum(axis=1)[prev_tags, positions]
        )
        marginals[prev_tags, tags, positions] -= 1
        residuals = np.tile(marginals[:, 1].sum(axis=0), len(features))
        feature_grad = np.bincount(features.ravel() + 1, residuals, n_features + 1)[1:]
        gradient = (
            np.concatenate([marginals.sum(axis=2).ravel(), feature_grad])
            + penalty * params
        )
        return penalty / 2 * params @ params - np.log(probs).sum(), gradient

    best_params = _minimize(objective, np.zeros(4 + n_features))
    return best_params[4:], best_params[:4].reshape(2, 2)
