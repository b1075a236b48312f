"""The pooled forest against splits tried one by one.  All rows are made up."""

import numpy as np
from pyspark.sql import functions as F

from drylands.operators import forests
from drylands.operators.boosting import Chunk
from drylands.operators.trees import ensemble_predict, tree_predictions


def table(spark, x, y):
    return spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y, strict=True)],
                                 "x array<double>, y double")


def plain_tree(x, y, depth, min_leaf):
    """Mean of each row's leaf after the best splits by squared error."""
    out, best, chosen = np.full(len(x), y.mean()), 1e-9, None
    if depth == 0:
        return out
    for f in range(x.shape[1]):
        for v in np.unique(x[:, f]):
            left = x[:, f] <= v
            if min(left.sum(), (~left).sum()) < min_leaf:
                continue
            gain = ((y - y.mean()) ** 2).sum() - sum(((y[s] - y[s].mean()) ** 2).sum() for s in (left, ~left))
            if gain > best + 1e-7:
                best, chosen = gain, left
    if chosen is not None:
        for own in (chosen, ~chosen):
            out[own] = plain_tree(x[own], y[own], depth - 1, min_leaf)
    return out


def test_trees_match_plain_fits(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (400, 3))
    y = x[:, 0] * 2.0 + (x[:, 1] > 5) * 7 + rng.normal(size=400)
    fitted = forests.fit(table(spark, x, y).coalesce(1), F.col("x"), F.col("y"), 2, 4, 5, 42)
    found = tree_predictions(fitted, x.astype(float))
    for tree in range(2):
        times = forests.drawn(Chunk(0, x.T, y, y, y), tree, 42)
        own = np.repeat(np.arange(400), times)
        assert np.allclose(found[own, tree], plain_tree(x[own], y[own], 4, 5))


def test_trees_differ_and_every_group_is_grown(spark, monkeypatch):
    monkeypatch.setattr(forests, "GROUP", 3)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 4))
    y = np.sin(2 * x[:, 0]) * 5 + x[:, 1]
    fitted = forests.fit(table(spark, x, y), F.col("x"), F.col("y"), 8, 8, 4, 42)
    assert fitted.n_trees == 8 and fitted.max_depth == 8
    assert len({tuple(t) for t in tree_predictions(fitted, x).T}) == 8
    leaves = fitted.feature < 0
    assert fitted.cover[leaves].min() >= 4
    assert 800 * 8 < fitted.cover[leaves].sum() < 1000 * 8
    assert np.mean((ensemble_predict(fitted, x) - y) ** 2) < 0.1 * y.var()
