"""Boosting against a plain fit that tries every split of every value.  All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from drylands.operators import boosting
from drylands.operators.boosting import Growth, fit

ORDERED = 3


def plain_tree(x, first, second, growth, depth):
    """Leaf value of every row after the best splits by gain."""
    soft = lambda g: np.sign(g) * max(abs(g) - growth.l1, 0)
    score = lambda own: soft(first[own].sum()) ** 2 / (second[own].sum() + growth.l2)
    out = np.full(len(x), -growth.rate * soft(first.sum()) / (second.sum() + growth.l2))
    if depth == 0:
        return out
    best, chosen = 1e-6, None
    for f in range(x.shape[1]):
        for v in np.unique(x[:, f]):
            right = x[:, f] > v if f < ORDERED else x[:, f] == v
            if min(second[right].sum(), second[~right].sum()) < growth.min_weight:
                continue
            gain = score(right) + score(~right) - score(np.full(len(x), True))
            if gain > best + 1e-9:
                best, chosen = gain, right
    if chosen is not None:
        for own in (chosen, ~chosen):
            out[own] = plain_tree(x[own], first[own], second[own], growth, depth - 1)
    return out


def plain_margins(x, y, growth, classes, fitted):
    """Margins after each round, learned from the ``fitted`` rows; held-out rows get the value of an equal row."""
    margin = np.zeros((len(x), classes)) if classes > 1 else np.full((len(x), 1), y[fitted].mean())
    for _ in range(growth.rounds):
        p = boosting.softmax(margin)
        change = np.zeros_like(margin)
        for c in range(classes):
            first, second = (p[:, c] - (y == c), 2 * p[:, c] * (1 - p[:, c])) if classes > 1 else (margin[:, 0] - y, np.ones(len(x)))
            change[fitted, c] = plain_tree(x[fitted], first[fitted], second[fitted], growth, growth.depth)
        for i in np.flatnonzero(~fitted):
            change[i] = change[fitted][(x[fitted] == x[i]).all(axis=1)][0]
        margin = margin + change
        yield margin


def table(spark, x, y, held):
    rows = [(list(map(float, a)), float(b), bool(h)) for a, b, h in zip(x, y, held, strict=True)]
    return spark.createDataFrame(rows, "x array<double>, y double, held boolean")


@pytest.mark.parametrize("task_rows", [1 << 16, 100])  # inside one task, and over the cluster
def test_numbers_match_a_plain_fit(spark, monkeypatch, task_rows):
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    rng = np.random.default_rng(1)
    x = np.column_stack((rng.integers(0, 9, (300, ORDERED)), rng.integers(0, 5, 300)))
    y = x[:, 0] * 2.0 + (x[:, 3] == 2) * 7 + rng.normal(size=300)
    growth = Growth(6, 3, rate=0.3, sampling=1.0, l1=0.7, l2=2.0, min_weight=5)
    model = fit(table(spark, x, y, np.zeros(300)), F.col("x"), F.col("y"), growth, ORDERED)
    *_, want = plain_margins(x, y, growth, 1, np.full(300, True))
    assert np.allclose(model.predictions(x.astype(float)), want[:, 0])


def test_classes_match_a_plain_fit(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = np.column_stack((rng.integers(0, 9, (240, ORDERED)), rng.integers(0, 5, 240)))
    y = np.where(x[:, 3] == 1, 2, x[:, 1] > 4)
    growth = Growth(4, 2, rate=0.5, sampling=1.0, l2=1.0)
    df = table(spark, x, y, np.zeros(240)).withColumn("zone", F.element_at(F.array(*map(F.lit, "abc")), F.col("y").cast("int") + 1))
    *_, want = plain_margins(x, y, growth, 3, np.full(240, True))
    for task_rows in (1 << 16, 80):
        monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
        model = fit(df, F.col("x"), F.col("zone"), growth, ORDERED, labels=["a", "b", "c"])
        assert np.allclose(model.margins(x.astype(float)), want)
        assert np.allclose(model.probabilities(x.astype(float)).sum(axis=1), 1)


@pytest.mark.parametrize("task_rows", [1 << 16, 150])
def test_patience_keeps_the_best_round(spark, monkeypatch, task_rows):
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    rng = np.random.default_rng(3)
    x = np.column_stack((rng.integers(0, 4, (400, ORDERED)), np.zeros(400)))
    x[300:] = x[:100]  # so that the plain fit knows the rows held out
    y, held = x[:, 0] + rng.normal(0, 3, 400), np.arange(400) >= 300
    growth = Growth(60, 3, rate=0.3, sampling=1.0, patience=5)
    model = fit(table(spark, x, y, held), F.col("x"), F.col("y"), growth, ORDERED, held=F.col("held"))
    losses = [((m[held, 0] - y[held]) ** 2).mean() for m in plain_margins(x, y, growth, 1, ~held)]
    stop = next(i for i in range(60) if i - int(np.argmin(losses[:i + 1])) == 5)
    assert len(model.feature) == int(np.argmin(losses[:stop + 1])) + 1


def test_learns_from_shares_of_rows_and_features(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack((rng.normal(0, 1, (1500, 3)), np.arange(1500) % 3))
    zone = np.where(x[:, 3] == 1, 1, np.where(x[:, 1] > 0.3, 0, 2))
    df = table(spark, x[:1000], zone[:1000], np.zeros(1000)).withColumn("y", F.col("y").cast("string"))
    model = fit(df, F.col("x"), F.col("y"), Growth(40, 3, rate=0.2), 3, labels=["0.0", "1.0", "2.0"])
    assert (model.probabilities(x[1000:]).argmax(axis=1) == zone[1000:]).mean() > 0.97


def test_one_class_and_no_rows(spark):
    df = table(spark, np.zeros((10, 4)), np.zeros(10), np.zeros(10))
    model = fit(df.withColumn("y", F.lit("dry")), F.col("x"), F.col("y"), Growth(3, 3), 3, labels=["dry"])
    assert model.probabilities(np.full((1, 4), 9.0)).tolist() == [[1.0]]
    with pytest.raises(ValueError, match="no rows"):
        fit(df.limit(0), F.col("x"), F.col("y"), Growth(3, 3), 3)


def test_sums_by_pairs_of_features_are_those_of_each_feature():
    rng = np.random.default_rng(4)
    chunk = boosting.Chunk(0, rng.integers(0, boosting.BINS, (5, 3000)).astype(np.uint8), rng.integers(0, 3, 3000).astype(float),
                           np.zeros(3000, bool), rng.normal(size=(3, 3000)))
    # Class 1 splits by size, then its right child by a code; class 2 is not split yet.
    feature, cut = np.full((3, 7), -1), np.zeros((3, 7), int)
    feature[1, [0, 2]], cut[1, [0, 2]] = [3, 4], [20, 7]
    grown = boosting.Trees(feature, cut, np.zeros((3, 7)), ordered=4)
    first, second = boosting.derivatives(chunk, boosting.Growth(1, 2), 0)
    reached = [boosting.descend_bins(feature[c], cut[c], chunk.bins, 4) for c in range(3)]
    for c in range(3):
        assert (reached[c] == boosting.descend(feature[c], cut[c], chunk.bins, 4)).all()
    output, node, use = np.array([1, 1, 2]), np.array([1, 6, 0]), np.array([0, 2, 4])
    found = boosting.sums(chunk, first, second, grown, output, node, use)
    for i, (c, n) in enumerate(zip(output, node)):
        for j, f in enumerate(use):
            for k, values in enumerate((first, second)):
                here = np.where(reached[c] == n, values[c], 0.0)
                assert np.allclose(found[k, i, j], np.bincount(chunk.bins[f], here, boosting.BINS), atol=1e-9)
