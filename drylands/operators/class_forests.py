"""Random forests for classes, whose rows stay on the cluster.

Rows are binned once and kept in chunks.  The trees of a group grow together, a level at
a time: tasks count the classes per node, drawn feature and bin, and the counts of a tree meet
in the task that picks its splits.  Spark's driver only collects the splits.  What a task holds
besides its rows depends on the trees of one group, not on the size of the table or of the forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drylands.operators.boosting import into_chunks
from drylands.operators.forests import BINS, GROUP, Bag, Forest, drawn
from drylands.operators.trees import Ensemble, class_shares
from drylands.session import checkpoint_dir

#: Nodes whose classes a task counts at a time, which bounds its memory.
PASS_NODES = 1 << 14


class ClassForest(Forest):
    """A fitted forest whose leaves hold the share of each class."""

    def probabilities(self, rows: DataFrame) -> Column:
        """Each row's class probabilities, in the order of the labels."""
        shared = rows.sparkSession.sparkContext.broadcast(self.ensemble)

        @F.pandas_udf("array<double>")
        def shares(vectors: pd.Series) -> pd.Series:
            if not len(vectors):
                return pd.Series([], dtype=object)
            return pd.Series(list(class_shares(shared.value, np.array(vectors.tolist(), dtype=float))))

        return shares(self.inputs)


@dataclass
class Splits:
    """How a tree's open nodes are split: rows go right if their bin lies in the ``span`` bins from ``low`` on.

    ``child`` is the place of each node's left and right child among the next level's open nodes, or their number.
    """

    feature: np.ndarray
    low: np.ndarray
    span: np.ndarray
    child: np.ndarray


def begun(bag: Bag, first: int, seed: int) -> Bag:
    """All rows that a tree draws at its root, node 0; the others are in no open node."""
    return replace(bag, node=np.stack([drawn(bag, first + t, seed) == 0 for t in range(len(bag.node))]).astype(np.uint16))


def moved(bag: Bag, splits: list[Splits], sizes: list[int]) -> Bag:
    """The rows one level further down; ``sizes`` are the next level's open nodes per tree."""
    flat, n, node = bag.bins.ravel(), len(bag.target), np.empty_like(bag.node)
    for t, (at, split) in enumerate(zip(bag.node, splits, strict=True)):
        rows = np.flatnonzero(at < len(split.feature))
        place = at[rows].astype(np.int64)
        # Bytes wrap around, so that one comparison asks for both ends.
        right = flat.take(split.feature.take(place) * n + rows) - split.low.take(place) < split.span.take(place)
        node[t] = sizes[t]
        node[t, rows] = split.child.take(2 * place + right)
    return replace(bag, node=node)


def counts(bag: Bag, t: int, use: np.ndarray, classes: int, tree: int, seed: int) -> np.ndarray:
    """Rows drawn per drawn feature, open node, bin and class, as one row of numbers; ``use`` holds each node's features."""
    at = bag.node[t]
    rows = np.flatnonzero(at < len(use))
    place, times = at[rows].astype(np.int64), drawn(bag, tree, seed)[rows]
    base, flat, cells = place * (BINS * classes) + bag.target[rows].astype(np.int64), bag.bins.ravel(), len(use) * BINS * classes
    return np.concatenate([
        np.bincount(base + flat.take(f.take(place) * len(at) + rows).astype(np.int64) * classes, times, cells)
        for f in use.T]).astype(np.int64)


def best_splits(found: np.ndarray, coded: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node the gain in purity, the place of its feature, its bin, and the classes (node, class) left and right.

    ``found`` counts classes (feature, node, bin, class), ``coded`` tells which of the features (feature, node) are codes.
    """
    total = found[:1].sum(axis=2, keepdims=True)  # the same for every feature
    right = np.where(coded[:, :, None, None], found, total - found.cumsum(axis=2))

    def purity(rows: np.ndarray) -> np.ndarray:
        weighted = rows * weights
        return (weighted ** 2).sum(axis=3) / np.maximum(weighted.sum(axis=3), 1e-300)

    gain = purity(right) + purity(total - right) - purity(total)
    node = np.arange(found.shape[1])
    flat = gain.transpose(1, 0, 2).reshape(len(node), -1)
    best = flat.argmax(axis=1)
    place, cut = best // BINS, best % BINS
    chosen = right[place, node, cut]
    scale = np.maximum((total[0, :, 0] * weights).sum(axis=1), 1e-300)
    return flat[node, best] / scale, place, cut, total[0, :, 0] - chosen, chosen


def level_splits(bags: RDD, use: list[np.ndarray], ordered: int, weights: np.ndarray, first: int, seed: int) -> dict[int, tuple]:
    """The best splits of the open nodes of every tree that has some."""
    classes, found = len(weights), {}
    ends = np.cumsum([len(u) for u in use])
    for number in range(ends[-1] // PASS_NODES + 1):
        own = [t for t in range(len(use)) if len(use[t]) and ends[t] // PASS_NODES == number]
        if not own:
            continue

        def count(part: Iterable[Bag], own: list[int] = own) -> Iterator[tuple[int, tuple]]:
            total = dict.fromkeys(own, 0)
            for bag in part:
                for t in own:
                    total[t] = total[t] + counts(bag, t, use[t], classes, first + t, seed)
            for t in own:
                if np.ndim(total[t]):
                    some = np.flatnonzero(total[t])
                    yield t, (some.astype(np.int32), total[t][some])

        def pick(t: int, parts: Iterable[tuple]) -> tuple[int, tuple]:
            cells = np.zeros(use[t].size * BINS * classes)
            for some, rows in parts:
                cells[some] += rows
            return t, best_splits(cells.reshape(use[t].shape[1], len(use[t]), BINS, classes), use[t].T >= ordered, weights)

        found |= dict(bags.mapPartitions(count).groupByKey(min(len(own), bags.getNumPartitions()))
                      .map(lambda tree: pick(*tree)).collect())
    return found


def cut_points(rows: DataFrame, ordered: int, classes: int) -> list[np.ndarray]:
    """Per ordered feature up to ``BINS`` - 1 of its values: as many from each of the few classes, evenly spread over its rows.

    A class's largest value is one of them, so a feature that sets classes apart does so in bins as well.
    """
    each = (BINS - 1) // classes
    spread = F.array(*[F.lit(i / each) for i in range(1, each + 1)])
    found = rows.groupBy("y").agg(*[F.percentile_approx(F.col("x")[i], spread, 10_000) for i in range(ordered)]).collect()
    return [np.unique(np.concatenate(values)) for values in list(zip(*found))[1:]]


class Tree:
    """A tree's nodes while it grows; leaves keep feature -1."""

    def __init__(self, classes: int) -> None:
        self.feature, self.cut, self.left = (np.full(1, -1) for _ in range(3))
        self.rows, self.open = np.zeros((1, classes)), np.zeros(1, np.int64)

    def split(self, use: np.ndarray, ordered: int, last: bool, gain: np.ndarray, place: np.ndarray, cut: np.ndarray,
              left: np.ndarray, right: np.ndarray) -> Splits:
        """Split the open nodes that gain from it; their mixed children are open next, unless the level is the ``last``."""
        if self.open[0] == 0:
            self.rows[0] = left[0] + right[0]
        chosen, split = use[np.arange(len(use)), place], gain > 1e-12
        nodes = self.open[split]
        self.feature[nodes], self.cut[nodes] = chosen[split], cut[split]
        self.left[nodes] = len(self.feature) + 2 * np.arange(len(nodes))
        made = np.stack((left[split], right[split]), axis=1).reshape(-1, left.shape[1])
        mixed = ((made > 0).sum(axis=1) > 1) & (not last)
        self.open = len(self.feature) + np.flatnonzero(mixed)
        self.feature, self.cut, self.left = (np.append(a, np.full(len(made), -1)) for a in (self.feature, self.cut, self.left))
        self.rows = np.concatenate((self.rows, made))
        child = np.full((len(use), 2), len(self.open))
        child[split] = np.where(mixed, np.cumsum(mixed) - 1, len(self.open)).reshape(-1, 2)
        coded = chosen >= ordered
        return Splits(chosen, np.where(coded, cut, cut + 1).astype(np.uint8), np.where(coded, 1, 255 - cut).astype(np.uint8),
                      child.ravel().astype(np.uint16))


def grow(chunks: RDD, trees: int, first: int, depth: int, width: int, ordered: int, weights: np.ndarray, seed: int) -> list[Tree]:
    """A group of trees.  Every node may be split by features of its own, as many as the root of their number."""
    rng, some = np.random.default_rng([seed, first]), math.ceil(math.sqrt(width))
    grown = [Tree(len(weights)) for _ in range(trees)]
    bags = chunks.map(lambda c: begun(Bag(**vars(c), node=np.zeros((trees, 0))), first, seed)).persist(StorageLevel.MEMORY_AND_DISK)
    for level in range(depth):
        use = [rng.random((len(tree.open), width)).argsort(axis=1)[:, :some] for tree in grown]
        found = level_splits(bags, use, ordered, weights, first, seed)
        none = Splits(*(np.zeros(0, np.int64) for _ in range(4)))
        splits = [tree.split(use[t], ordered, level == depth - 1, *found[t]) if t in found else none
                  for t, tree in enumerate(grown)]
        sizes = [len(tree.open) for tree in grown]
        if not any(sizes):
            break
        last, bags = bags, bags.map(lambda bag, s=splits, n=sizes: moved(bag, s, n)).persist(StorageLevel.MEMORY_AND_DISK)
        bags.foreach(lambda bag: None)
        last.unpersist()
    bags.unpersist()
    return grown


def fit(rows: DataFrame, x: Column, y: Column, ordered: int, codes: int, labels: list[str], weights: list[float],
        trees: int, depth: int, seed: int) -> Ensemble:
    """Trees that each learn from a bootstrap sample of all rows, in which a class's rows have its weight.

    ``x`` is an array of numbers without nulls, the first ``ordered`` of them split by size and the others codes
    below ``codes``, and ``y`` one of the labels.  The trees read one 0/1 input per code and value instead of the codes.
    """
    target = F.array_position(F.array(*map(F.lit, labels)), y) - 1
    table = rows.select(x.alias("x"), target.cast("double").alias("y"), F.lit(False).alias("held"))
    checkpoint_dir(rows.sparkSession)
    width = table.select(F.size("x")).first()[0]
    cuts = cut_points(table, ordered, len(labels))
    # Stored, since a row's place in its chunk decides which trees draw it.
    chunks = into_chunks(table, cuts, 0, 0.0).persist(StorageLevel.MEMORY_AND_DISK)
    chunks.checkpoint()
    grown = [tree for first in range(0, trees, GROUP)
             for tree in grow(chunks, min(GROUP, trees - first), first, depth, width, ordered, np.array(weights), seed)]
    chunks.unpersist()
    sizes = np.array([len(tree.feature) for tree in grown])
    roots = np.cumsum(sizes) - sizes
    feature, cut = (np.concatenate([getattr(tree, name) for tree in grown]) for name in ("feature", "cut"))
    left = np.concatenate([np.where(tree.left < 0, -1, tree.left + root) for tree, root in zip(grown, roots, strict=True)])
    threshold = np.full(len(feature), 0.5)
    for f, points in enumerate(cuts):
        threshold[feature == f] = np.append(points, np.inf)[np.minimum(cut[feature == f], len(points))]
    counted = np.concatenate([tree.rows for tree in grown]) * weights
    cover = counted.sum(axis=1)
    return Ensemble(np.where(feature < ordered, feature, ordered + (feature - ordered) * codes + cut), threshold, left,
                    np.where(left < 0, -1, left + 1), counted / np.maximum(cover, 1e-300)[:, None], cover, roots,
                    np.ones(len(grown)), average=True, max_depth=depth, n_features=ordered + (width - ordered) * codes)
