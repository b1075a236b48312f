"""The zone forest on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from drylands.operators import class_forests, forests
from drylands.operators.boosting import Chunk
from drylands.operators.trees import class_shares, reached_leaves


def table(spark, seed, n):
    """Rows of three classes, told apart by the first number, except where the code (the last one) is 2."""
    rng = np.random.default_rng(seed)
    x = np.column_stack((rng.normal(size=(n, 3)), rng.integers(0, 4, n))).round(2)
    y = np.where(x[:, 3] == 2, "odd", np.where(x[:, 0] > 1, "high", "low"))
    return x, y, spark.createDataFrame([(a.tolist(), str(b)) for a, b in zip(x, y)], "x array<double>, y string").coalesce(1)


def indicators(x):
    return np.column_stack((x[:, :3], x[:, 3:] == np.arange(4)))


def fitted(rows, trees, depth, weights=(3.0, 1.0, 1.5)):
    return class_forests.fit(rows, F.col("x"), F.col("y"), 3, 4, ["high", "low", "odd"], list(weights), trees, depth, 42)


def test_leaves_hold_the_weighted_classes_of_the_rows_drawn(spark):
    x, y, rows = table(spark, 1, 600)
    forest = fitted(rows, 3, 4)
    leaf = reached_leaves(forest, indicators(x))
    for tree in range(3):
        times = forests.drawn(Chunk(0, x.T, x[:, 0], y, y), tree, 42)
        for node in np.unique(leaf[:, tree]):
            at = leaf[:, tree] == node
            held = np.array([times[at & (y == c)].sum() for c in ("high", "low", "odd")]) * (3.0, 1.0, 1.5)
            if held.sum():
                assert np.allclose(forest.value[node], held / held.sum())
                assert np.isclose(forest.cover[node], held.sum())


def test_forest_tells_classes_apart_in_several_groups_and_passes(spark, monkeypatch):
    x, y, rows = table(spark, 2, 3000)
    whole = fitted(rows, 40, 12)
    monkeypatch.setattr(class_forests, "PASS_NODES", 16)
    again = fitted(rows, 40, 12)
    assert np.array_equal(whole.feature, again.feature) and np.allclose(whole.value, again.value)
    fresh, truth, _ = table(spark, 3, 1000)
    shares = class_shares(whole, indicators(fresh))
    assert np.allclose(shares.sum(axis=1), 1.0)
    assert np.mean(np.array(["high", "low", "odd"])[shares.argmax(axis=1)] == truth) > 0.97


def test_best_split_is_the_purest(spark):
    # One feature of size and one code, one node, two classes.
    found = np.zeros((2, 1, forests.BINS, 2))
    found[0, 0, :4] = [[5, 0], [4, 1], [1, 6], [0, 3]]
    found[1, 0, :3] = [[5, 5], [5, 1], [0, 4]]
    weights = np.array([1.0, 2.0])

    def purity(rows):
        return ((rows * weights) ** 2).sum() / (rows * weights).sum()

    total = found[0, 0].sum(axis=0)
    best = max((purity(r) + purity(total - r), f, b) for f in (0, 1) for b in range(3)
               for r in [found[f, 0, b] if f else total - found[0, 0, :b + 1].sum(axis=0)])
    gain, place, cut, left, right = class_forests.best_splits(found, np.array([[False], [True]]), weights)
    assert (place[0], cut[0]) == best[1:]
    assert np.isclose(gain[0], (best[0] - purity(total)) / (total * weights).sum())
    assert np.allclose(left[0] + right[0], total)
