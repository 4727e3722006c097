"""A linear-chain conditional random field over rows of dense features.

Sequences lie one after another in one feature matrix; ``offsets`` says where
each begins, and ends with the number of rows. Training, marginals and decoding
step through all sequences at once, the first rows of all, then the second ones,
and so on, so their cost in Python calls is that of the longest sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Steps:
    """For each place in a sequence, the rows of all sequences that reach it."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = np.asarray(offsets)[:-1][order], lengths[order]
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(longest), side="left")
        self.rows = [starts[:n] + t for t, n in enumerate(active)]


@dataclass
class Chain:
    """Weights of the features (rows x labels) and of the steps from label to label."""

    weights: np.ndarray
    steps: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each label in each row, given the whole sequence."""
        return _forward_backward(self._scores(features), Steps(offsets), self.steps)[0]

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The labels of the likeliest path through each sequence (Viterbi)."""
        scores, rows = self._scores(features), Steps(offsets).rows
        origin = np.zeros(scores.shape, dtype=np.int64)
        for before, now in zip(rows, rows[1:]):
            paths = scores[before[: len(now)]][:, :, None] + self.steps
            origin[now] = paths.argmax(axis=1)
            scores[now] += paths.max(axis=1)
        labels = scores.argmax(axis=1)  # holds for the last row of each sequence
        for before, now in zip(rows[-2::-1], rows[:0:-1]):
            labels[before[: len(now)]] = origin[now, labels[now]]
        return labels


def _forward_backward(scores: np.ndarray, steps: Steps, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of each row, and the expected number of each step between labels."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if len(scores) else scores
    move, rows = np.exp(transitions), steps.rows
    ahead, size = np.empty_like(local), np.ones((len(local), 1))
    for t, now in enumerate(rows):
        value = local[now] if t == 0 else (ahead[rows[t - 1][: len(now)]] @ move) * local[now]
        size[now] = value.sum(axis=1, keepdims=True)
        ahead[now] = value / size[now]
    behind, taken = np.ones_like(local), np.zeros_like(move)
    for before, now in zip(rows[-2::-1], rows[:0:-1]):
        rest = local[now] * behind[now] / size[now]
        behind[before[: len(now)]] = rest @ move.T
        taken += ahead[before[: len(now)]].T @ rest * move
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True) if len(both) else both, taken


def train(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, weights: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> Chain:
    """Fit a chain by maximum likelihood with a squared penalty (Adam, all rows each round).

    ``weights`` says how much each row counts. No rows give a chain of zeros,
    for which all labels are as likely.
    """
    kinds = int(labels.max()) + 1 if len(labels) else 2
    n = features.shape[1]
    if not len(features):
        return Chain(np.zeros((n + 1, 2)), np.zeros((2, 2)), np.zeros(n), np.ones(n))
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
    steps, truth = Steps(offsets), np.eye(kinds)[labels]
    inner = np.setdiff1d(np.arange(1, len(labels)), offsets)
    seen = truth[inner - 1].T @ truth[inner]
    theta = np.zeros((n + 1 + kinds, kinds))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        found, taken = _forward_backward(x @ theta[: n + 1], steps, theta[n + 1 :])
        slope = np.vstack([x.T @ ((truth - found) * weights[:, None]) / weights.sum(), (seen - taken) / len(x)]) - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return Chain(theta[: n + 1], theta[n + 1 :], mean, scale)
