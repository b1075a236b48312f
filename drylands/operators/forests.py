"""Random forests whose rows stay on the cluster.

Rows are binned once and kept in chunks.  The trees of a group grow together, a level
at a time: tasks sum the rows per tree, node, feature and bin, and Spark's driver picks the
splits from the merged sums.  What a task holds besides its rows depends on the
trees of one group, not on the size of the table or of the forest.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drylands.operators.boosting import Chunk, cut_points, into_chunks
from drylands.operators.trees import Ensemble, ensemble_predict, flat_ensemble
from drylands.session import checkpoint_dir

#: Trees that grow together; bins per feature.
GROUP, BINS = 32, 32
#: How often a bootstrap draws a row, by a random number of 16 bits: a Poisson variable of mean 1.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1.0) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7])),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Forest:
    """A fitted forest and the array column that it reads."""

    ensemble: Ensemble
    inputs: str

    def transform(self, rows: DataFrame) -> DataFrame:
        """The rows with their ``prediction``."""
        shared = rows.sparkSession.sparkContext.broadcast(self.ensemble)

        @F.pandas_udf("double")
        def predicted(vectors: pd.Series) -> pd.Series:
            width = shared.value.n_features
            return pd.Series(ensemble_predict(shared.value, np.array(vectors.tolist(), dtype=float).reshape(-1, width)))

        return rows.withColumn("prediction", predicted(self.inputs))


@dataclass
class Bag(Chunk):
    """A chunk and the node (tree, row) that each row has reached in each tree of a group."""

    node: np.ndarray | None = None


@dataclass
class Level:
    """One level of a group's trees (tree, node): splits in bins, -1 at leaves, and the children to sum."""

    feature: np.ndarray
    cut: np.ndarray
    slot: np.ndarray      # (tree, child): place among the tree's summed children, or -1
    sizes: np.ndarray     # summed children per tree


def drawn(chunk: Chunk, tree: int, seed: int) -> np.ndarray:
    """How often the tree's bootstrap sample holds each row."""
    rng = np.random.default_rng([seed, tree, chunk.number])
    return DRAWS[rng.integers(0, 1 << 16, len(chunk.target), np.uint16)]


def moved(bag: Bag, level: Level) -> Bag:
    """The rows one level further down; those at leaves go to no node, the last number."""
    rows, width = np.arange(len(bag.target)), level.feature.shape[1]
    node, flat = np.empty_like(bag.node), bag.bins.ravel()
    for t, at in enumerate(bag.node):
        inner = np.append(level.feature[t] >= 0, False)
        start = np.where(inner, np.append(level.feature[t], 0), 0) * len(rows)
        cut = np.where(inner, np.append(level.cut[t], 0), BINS).astype(np.uint8)
        child = np.where(inner, 2 * np.arange(width + 1), 2 * width).astype(np.uint16)
        node[t] = child.take(at) + (flat.take(start.take(at) + rows) > cut.take(at))
    return replace(bag, node=node)


def sums(bag: Bag, level: Level, first: int, seed: int) -> np.ndarray:
    """Rows drawn and their summed targets (2, summed child of any tree, feature, bin)."""
    ends = np.cumsum(level.sizes)
    out = np.zeros((2, ends[-1], len(bag.bins), BINS))
    for t, at in enumerate(bag.node):
        size = level.sizes[t]
        if not size:
            continue
        times, place = drawn(bag, first + t, seed), np.append(level.slot[t], -1)[at]
        rows = np.flatnonzero((place >= 0) & (times > 0))
        base, count = place[rows] * BINS, times[rows].astype(float)
        total = count * bag.target[rows]
        for f, column in enumerate(bag.bins):
            index = base + column[rows]
            for k, weights in enumerate((count, total)):
                out[k, ends[t] - size:ends[t], f] = np.bincount(index, weights, size * BINS).reshape(size, BINS)
    return out


def best_splits(found: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """Per node the gain in explained variance, the feature, the bin, and the sums (2, node) left and right of the best split."""
    total = found[:, :, :1].sum(axis=3, keepdims=True)  # the same for every feature
    left = found.cumsum(axis=3)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - total[1] ** 2 / total[0]
    gain[(left[0] < min_leaf) | (right[0] < min_leaf)] = 0.0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    pick = lambda d: d.reshape(2, len(flat), -1)[:, np.arange(len(flat)), best]
    scale = np.maximum(total[1, :, 0, 0] ** 2 / np.maximum(total[0, :, 0, 0], 1), 1.0)
    return flat[np.arange(len(flat)), best] / scale, best // BINS, best % BINS, pick(left), pick(right)


def grow(chunks: RDD, trees: int, first: int, depth: int, min_leaf: int, seed: int) -> tuple[np.ndarray, ...]:
    """A group's trees (tree, node) as feature, bin, mean and rows; node i has the children 2i + 1 and 2i + 2.

    Of two sister nodes only the smaller one is summed; the other is what remains of their parent.
    """
    size = 2 ** (depth + 1) - 1
    feature, cut = np.full((trees, size), -1), np.zeros((trees, size), np.int64)
    value, cover = np.zeros((trees, size)), np.zeros((trees, size))
    level = Level(np.zeros((trees, 0), int), np.zeros((trees, 0), int), np.zeros((trees, 1), int), np.ones(trees, int))
    bags = chunks.map(lambda c: Bag(**vars(c), node=np.zeros((trees, len(c.target)), np.uint16)))
    measure = lambda bags, level: bags.map(lambda bag: sums(bag, level, first, seed)).treeReduce(lambda a, b: a + b)
    found = measure(bags, level)
    tree, node = np.arange(trees), np.zeros(trees, int)  # the level's nodes that may be split
    cover[:, 0], total = found[:, :, 0].sum(axis=2)
    value[:, 0] = total / np.maximum(cover[:, 0], 1)
    held = None
    for d in range(depth):
        gain, best, at, left, right = best_splits(found, min_leaf)
        split = gain > 1e-12
        tree, node, left, right = tree[split], node[split], left[:, split], right[:, split]
        here = 2 ** d - 1 + node
        feature[tree, here], cut[tree, here] = best[split], at[split]
        for side, part in ((1, left), (2, right)):
            cover[tree, 2 * here + side], value[tree, 2 * here + side] = part[0], part[1] / part[0]
        large = np.maximum(left[0], right[0]) >= 2 * min_leaf  # others have no child that can be split
        if d == depth - 1 or not large.any():
            break
        parents, tree, node = found[:, split][:, large], tree[large], node[large]
        by_left = (left[0] <= right[0])[large]
        smaller, larger = 2 * node + 1 - by_left, 2 * node + by_left
        slot, sizes = np.full((trees, 2 ** (d + 1)), -1), np.bincount(tree, minlength=trees)
        slot[tree, smaller] = np.arange(len(tree)) - (np.cumsum(sizes) - sizes)[tree]
        now = slice(2 ** d - 1, 2 ** (d + 1) - 1)
        level = Level(feature[:, now], cut[:, now], slot, sizes)
        bags = bags.map(lambda bag, level=level: moved(bag, level)).persist(StorageLevel.MEMORY_AND_DISK)
        counted = measure(bags, level)
        if held:
            held.unpersist()
        held = bags
        found = np.concatenate((counted, parents - counted), axis=1)
        tree, node = np.tile(tree, 2), np.concatenate((smaller, larger))
        order = np.argsort(tree, kind="stable")
        found, tree, node = found[:, order], tree[order], node[order]
    if held:
        held.unpersist()
    return feature, cut, value, cover


def fit(rows: DataFrame, x: Column, y: Column, trees: int, depth: int, min_leaf: int, seed: int) -> Ensemble:
    """Trees that each learn from a bootstrap sample of all rows and may split by every feature.

    ``x`` is an array of numbers without nulls, ``y`` a number.
    """
    table = rows.select(x.alias("x"), y.cast("double").alias("y"), F.lit(False).alias("held"))
    checkpoint_dir(rows.sparkSession)
    width = table.select(F.size("x")).first()[0]
    cuts = cut_points(table, width, BINS)
    # Stored, since a row's place in its chunk decides which trees draw it.
    chunks = into_chunks(table, cuts, 0, 0.0).persist(StorageLevel.MEMORY_AND_DISK)
    chunks.checkpoint()
    groups = [grow(chunks, min(GROUP, trees - first), first, depth, min_leaf, seed)
              for first in range(0, trees, GROUP)]
    chunks.unpersist()
    feature, cut, value, cover = (np.concatenate(parts) for parts in zip(*groups))
    threshold = np.zeros(feature.shape)
    for f, points in enumerate(cuts):
        threshold[feature == f] = np.append(points, np.inf)[np.minimum(cut[feature == f], len(points))]
    return flat_ensemble(feature, threshold, value, cover, width)
