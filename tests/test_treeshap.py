"""TreeSHAP against brute-force Shapley values on small hand-made trees."""

from __future__ import annotations

import itertools
import math

import numpy as np

from lendscope.operators.treeshap import Tree, explain_batch


def _tree(rng: np.random.Generator, depth: int, n_features: int, weight: float) -> Tree:
    left, right, feature, threshold, value, cover = [], [], [], [], [], []

    def build(level: int, size: float) -> int:
        i = len(left)
        for lst in (left, right, feature, threshold, value, cover):
            lst.append(0)
        cover[i] = size
        if level == depth:
            left[i] = right[i] = -1
            feature[i] = -1
            value[i] = float(rng.normal())
            return i
        feature[i] = int(rng.integers(n_features))
        threshold[i] = float(rng.normal())
        share = float(rng.uniform(0.2, 0.8))
        left[i] = build(level + 1, size * share)
        right[i] = build(level + 1, size * (1 - share))
        return i

    build(0, 100.0)
    return Tree(np.array(left), np.array(right), np.array(feature), np.array(threshold), np.array(value),
                np.array(cover), weight)


def _conditional(tree: Tree, x: np.ndarray, known: set[int], node: int = 0) -> float:
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    lc, rc = tree.left[node], tree.right[node]
    if f in known:
        return _conditional(tree, x, known, lc if x[f] <= tree.threshold[node] else rc)
    c = tree.cover[node]
    return (tree.cover[lc] * _conditional(tree, x, known, lc) + tree.cover[rc] * _conditional(tree, x, known, rc)) / c


def _brute_force(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    m = len(x)
    phi = np.zeros(m)
    for t in trees:
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for r in range(m):
                for s in itertools.combinations(others, r):
                    weight = math.factorial(r) * math.factorial(m - r - 1) / math.factorial(m)
                    gain = _conditional(t, x, set(s) | {i}) - _conditional(t, x, set(s))
                    phi[i] += t.weight * weight * gain
    return phi


def test_treeshap_matches_brute_force_and_sums_to_margin():
    rng = np.random.default_rng(7)
    trees = [_tree(rng, 3, 4, 1.0), _tree(rng, 4, 4, 0.1), _tree(rng, 2, 4, 0.1)]
    x = rng.normal(size=(6, 4))
    phi, margin, base = explain_batch(trees, x)
    for row in range(x.shape[0]):
        np.testing.assert_allclose(phi[row], _brute_force(trees, x[row]), atol=1e-9)
    np.testing.assert_allclose(phi.sum(axis=1) + base, margin, atol=1e-9)


def test_treeshap_handles_repeated_features_on_a_path():
    rng = np.random.default_rng(11)
    trees = [_tree(rng, 5, 2, 0.5)]  # five levels over two features: every path repeats a feature
    x = rng.normal(size=(5, 2))
    phi, margin, base = explain_batch(trees, x)
    for row in range(x.shape[0]):
        np.testing.assert_allclose(phi[row], _brute_force(trees, x[row]), atol=1e-9)
    np.testing.assert_allclose(phi.sum(axis=1) + base, margin, atol=1e-9)
