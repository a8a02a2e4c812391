"""A small linear-chain conditional random field over windows of hashed features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
# A secret cannot continue where none has begun.
_FORBIDDEN = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])


class TagModel(NamedTuple):
    """Score of each feature for each tag, and of each tag after another."""

    features: np.ndarray
    moves: np.ndarray


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _tag_scores(model: TagModel, inputs: np.ndarray) -> np.ndarray:
    scores = np.zeros((*inputs.shape[:2], 3))
    for slot in range(inputs.shape[2]):
        scores += model.features[inputs[:, :, slot]]
    scores[:, 0, INSIDE] += _FORBIDDEN[0, INSIDE]
    return scores


def fit_tags(inputs: np.ndarray, tags: np.ndarray, n_features: int, steps: int = 150, rate: float = 0.5, ridge: float = 1e-4) -> TagModel:
    """Maximise the conditional likelihood of tagged windows by adaptive gradient steps.

    ``inputs`` holds the feature numbers of each window, token and feature slot, and
    ``tags`` the tag of each window and token.
    """
    n, length, slots = inputs.shape
    model = TagModel(np.zeros((n_features, 3)), np.zeros((3, 3)))
    if not n:
        return model._replace(features=np.tile([0.0, -1.0, -1.0], (n_features, 1)))
    squares = [np.full_like(part, 1e-8) for part in model]
    columns = [np.ascontiguousarray(inputs[:, :, slot]).reshape(-1) for slot in range(slots)]
    actual = np.eye(3)[tags]
    seen_moves = np.einsum("nla,nlb->ab", actual[:, :-1], actual[:, 1:])
    for _ in range(steps):
        scores = _tag_scores(model, inputs)
        moves = model.moves + _FORBIDDEN
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for k in range(1, length):
            ahead[:, k] = scores[:, k] + _log_sum(ahead[:, k - 1, :, None] + moves, 1)
        for k in range(length - 2, -1, -1):
            behind[:, k] = _log_sum(moves + (scores[:, k + 1] + behind[:, k + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]).sum(axis=(0, 1))
        error = (actual - expected).reshape(-1, 3)
        slope = np.stack([sum(np.bincount(column, weights=error[:, tag], minlength=n_features) for column in columns) for tag in range(3)], axis=1) / n
        for part, change, square in zip(model, (slope - ridge * model.features, (seen_moves - pairs) / n - ridge * model.moves), squares):
            square += change ** 2
            part += rate * change / np.sqrt(square)
    return model


def best_tags(model: TagModel, inputs: np.ndarray) -> np.ndarray:
    """The most likely tags of each window of features."""
    return decode(model, _tag_scores(model, inputs))


def decode(model: TagModel, scores: np.ndarray) -> np.ndarray:
    """The most likely tags of each window, by Viterbi decoding of the scores of its tokens."""
    n, length, _ = scores.shape
    came_from = np.zeros((n, length, 3), dtype=np.int8)
    best = scores[:, 0]
    for k in range(1, length):
        reached = best[:, :, None] + model.moves + _FORBIDDEN
        came_from[:, k] = reached.argmax(axis=1)
        best = reached.max(axis=1) + scores[:, k]
    tags = np.zeros((n, length), dtype=np.int64)
    tags[:, -1] = best.argmax(axis=1)
    for k in range(length - 1, 0, -1):
        tags[:, k - 1] = came_from[np.arange(n), k, tags[:, k]]
    return tags
