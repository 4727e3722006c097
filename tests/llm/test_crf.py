"""The chain's marginals and best paths against a sum over all labellings."""

from __future__ import annotations

import itertools

import numpy as np

from paddock.llm import crf


def test_marginals_and_best_path_equal_enumeration():
    random = np.random.default_rng(0)
    for _ in range(20):
        kinds, lengths = int(random.integers(2, 4)), random.integers(0, 5, size=4)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        chain = crf.Chain(random.normal(size=(4, kinds)), random.normal(size=(kinds, kinds)), np.zeros(3), np.ones(3))
        features = random.normal(size=(offsets[-1], 3))
        scores = features @ chain.weights[:3] + chain.weights[3]
        marginals, best = chain.marginals(features, offsets), chain.decode(features, offsets)
        for a, b in zip(offsets, offsets[1:]):
            paths = list(itertools.product(range(kinds), repeat=int(b - a))) if b > a else []
            weigh = lambda y: np.exp(sum(scores[a + i, k] for i, k in enumerate(y)) + sum(chain.steps[u, v] for u, v in zip(y, y[1:])))
            total = sum(map(weigh, paths))
            assert not paths or tuple(best[a:b]) == max(paths, key=weigh)
            for i, k in itertools.product(range(int(b - a)), range(kinds)):
                assert abs(marginals[a + i, k] - sum(weigh(y) for y in paths if y[i] == k) / total) < 1e-9


def test_training_learns_from_neighbours():
    random = np.random.default_rng(1)
    # The label persists along a sequence while its feature is mostly noise.
    labels = np.repeat(random.integers(0, 2, size=200), 10)
    features = labels[:, None] + random.normal(size=(2000, 1))
    offsets = np.arange(0, 2001, 10)
    chain = crf.train(features, labels, offsets, np.ones(2000))
    assert (chain.decode(features, offsets) == labels).mean() > 0.9
    assert ((features[:, 0] > 0.5) == labels).mean() < 0.75


def test_training_without_rows_prefers_no_label():
    chain = crf.train(np.zeros((0, 3)), np.zeros(0, int), np.zeros(1, int), np.zeros(0))
    assert np.allclose(chain.marginals(np.ones((2, 3)), np.array([0, 2])), 0.5)
