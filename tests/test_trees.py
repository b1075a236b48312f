"""Tree export, per-tree predictions and exact SHAP against brute force."""

import itertools
import math
import tracemalloc

import numpy as np
import pytest

from drylands.operators.trees import (Ensemble, LeafPaths, _depth, ensemble_predict, expected_value,
                                      interpolated_quantile, leaf_paths, shap_values)


def _toy_forest():
    # A made-up two-tree forest over three features with uneven covers;
    # feature 0 is split twice on one path.
    feature = np.array([0, 1, -1, -1, 0, -1, -1, 2, -1, 0, -1, -1])
    thr = np.array([0.5, 0.3, 0, 0, 0.8, 0, 0, 0.4, 0, 0.2, 0, 0])
    left = np.array([1, 2, -1, -1, 5, -1, -1, 8, -1, 10, -1, -1])
    right = np.array([4, 3, -1, -1, 6, -1, -1, 9, -1, 11, -1, -1])
    value = np.array([0, 0, 1.0, 2.0, 0, 3.0, 5.0, 0, -1.0, 0, 4.0, 7.0])
    cover = np.array([10, 6, 2, 4, 4, 3, 1, 10, 7, 3, 1, 2], dtype=float)
    ens = Ensemble(feature, thr, left, right, value, cover, np.array([0, 7]), np.array([1.0, 1.0]),
                   True, 0, 3)
    ens.max_depth = _depth(ens)
    return ens


def _game_value(ens, x, coalition):
    def rec(n):
        f = ens.feature[n]
        if f < 0:
            return ens.value[n]
        if f in coalition:
            return rec(ens.left[n] if x[f] <= ens.threshold[n] else ens.right[n])
        l, r = ens.left[n], ens.right[n]
        return (ens.cover[l] * rec(l) + ens.cover[r] * rec(r)) / ens.cover[n]
    return np.mean([rec(root) for root in ens.roots])


def _brute_shap(ens, x, n_features):
    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for k in range(n_features):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (_game_value(ens, x, set(s) | {i}) - _game_value(ens, x, set(s)))
    return phi


def test_shap_matches_enumeration():
    ens = _toy_forest()
    x = np.random.default_rng(0).random((25, 3))
    # Rows exactly on a threshold follow the left branch.
    x[0] = [0.5, 0.3, 0.4]
    got = shap_values(leaf_paths(ens), x, 3)
    for row, phi in zip(x, got):
        assert np.allclose(phi, _brute_shap(ens, row, 3), atol=1e-12)


def test_shap_is_additive_and_base_is_expectation():
    ens = _toy_forest()
    paths = leaf_paths(ens)
    x = np.random.default_rng(1).random((50, 3))
    phi = shap_values(paths, x, 3)
    assert expected_value(paths) == pytest.approx(_game_value(ens, x[0], set()))
    assert np.allclose(phi.sum(axis=1) + expected_value(paths), ensemble_predict(ens, x), atol=1e-12)


def test_unused_feature_gets_zero():
    ens = _toy_forest()
    phi = shap_values(leaf_paths(ens), np.random.default_rng(2).random((10, 4)), 4)
    assert np.all(phi[:, 3] == 0)


def test_interpolated_quantile():
    v = np.arange(1.0, 49.0)[None, :]
    assert interpolated_quantile(v, 0.9375)[0] == pytest.approx(45.0625)
    assert interpolated_quantile(v, 0.0)[0] == 1.0 and interpolated_quantile(v, 1.0)[0] == 48.0


def test_shap_tables_of_many_long_paths_stay_small():
    # Made-up leaves whose paths ask for nine of fifteen features each.
    rng = np.random.default_rng(1)
    feature = rng.random((1000, 15)).argsort(axis=1)[:, :9]
    paths = LeafPaths(feature, np.zeros(feature.shape), np.full(feature.shape, np.inf), rng.random(feature.shape), rng.random(1000), 9)
    tracemalloc.start()
    shap_values(paths, rng.normal(size=(50, 15)), 15)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
