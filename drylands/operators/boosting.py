"""Gradient boosting of trees whose rows stay on the cluster.

Rows are binned once and kept in chunks with their gradients.  For every level
of a tree, tasks sum gradients per node, feature and bin; the sums are merged
on the way to Spark's driver, which only picks the splits.  What it holds
depends on the trees, not on the rows.  Rows that one task holds anyway are
boosted inside it by the same steps, which spares a Spark job per level.  Classes are
boosted with the softmax loss, one tree per class and round, numbers with the squared loss.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drylands.session import checkpoint_dir

#: Bins per feature; rows that one task boosts alone, at most; rows of a chunk; rounds between two checkpoints of the rows.
BINS, TASK_ROWS, CHUNK_ROWS, CHECKPOINT_ROUNDS = 64, 1 << 16, 1 << 17, 25
MIN_GAIN = 1e-6
#: Tasks whose sums go straight to Spark's driver, at most.
DIRECT_SUMS = 16


@dataclass(frozen=True)
class Growth:
    """How trees are grown.

    ``sampling`` is the share of rows and of features each round sees, ``l1`` and
    ``l2`` penalise leaf values, and a leaf needs ``min_weight`` in second
    derivatives.  With ``patience``, boosting ends after so many rounds without a
    lower loss on the rows held out, and the best round is the last one kept.
    """

    rounds: int
    depth: int
    rate: float = 0.05
    sampling: float = 0.85
    l1: float = 0.0
    l2: float = 1.0
    min_weight: float = 1.0
    patience: int | None = None
    seed: int = 42


@dataclass
class BoostedTrees:
    """Trees as arrays (tree, node): node i has the children 2i + 1 and 2i + 2.

    ``feature`` is -1 at a leaf.  The first ``ordered`` features split by size; the
    others are codes, whose splits ask for equality.  Tree t belongs to class t
    modulo the number of classes; without ``labels`` all trees add up to one number.
    """

    labels: list[str]
    start: float
    ordered: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The summed leaf values of each row, by class."""
        outputs = max(1, len(self.labels))
        out = np.full((len(x), outputs), self.start)
        for t in range(len(self.feature)):
            node = descend(self.feature[t], self.threshold[t], x.T, self.ordered)
            out[:, t % outputs] += self.value[t][node]
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.margins(x))

    def predictions(self, x: np.ndarray) -> np.ndarray:
        return self.margins(x)[:, 0]


def softmax(margin: np.ndarray) -> np.ndarray:
    e = np.exp(margin - margin.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def descend(feature: np.ndarray, cut: np.ndarray, columns: np.ndarray, ordered: int) -> np.ndarray:
    """The node that each row reaches; ``columns`` holds features by row, or their bins if ``cut`` does."""
    node, rows = np.zeros(columns.shape[1], np.int64), np.arange(columns.shape[1])
    while True:
        f = feature[node[rows]]
        rows, f = rows[f >= 0], f[f >= 0]
        if not len(rows):
            return node
        v, at = columns[f, rows], cut[node[rows]]
        node[rows] = 2 * node[rows] + 1 + np.where(f < ordered, v > at, v == at)


def descend_bins(feature: np.ndarray, cut: np.ndarray, bins: np.ndarray, ordered: int) -> np.ndarray:
    """``descend`` for many rows of bins: bytes are compared with every split faster than each row's split is looked up."""
    node = np.zeros(bins.shape[1], np.min_scalar_type(len(feature)))
    for i in np.flatnonzero(feature >= 0).tolist():  # parents come before their children
        column, at = bins[feature[i]], int(cut[i])
        here = node == i
        right = here & (column > at if feature[i] < ordered else column == at)
        node += here * node.dtype.type(i + 1)
        node += right
    return node


# ------------------------------------------------------------ rows on the cluster

@dataclass
class Chunk:
    """Some rows: their bins (feature, row), targets, whether they are held out, and their margins (output, row)."""

    number: int
    bins: np.ndarray
    target: np.ndarray
    held: np.ndarray
    margin: np.ndarray


@dataclass
class Trees:
    """The trees of one round while they grow, one per output, with splits in bins."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    ordered: int


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches joined to about ``CHUNK_ROWS`` rows each; none is empty."""
    kept, rows = [], 0
    for batch in batches:
        kept, rows = [*kept, batch], rows + batch.num_rows
        if rows >= CHUNK_ROWS:
            yield pa.concat_batches(kept)
            kept, rows = [], 0
    if rows:
        yield pa.concat_batches(kept)


def into_chunks(rows: DataFrame, cuts: list[np.ndarray], outputs: int, start: float) -> RDD:
    """Rows (x, y, held) as an RDD of chunks; features without ``cuts`` are codes already."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(together(batches)):
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T
            bins = np.empty(x.shape, np.uint8)
            for f, column in enumerate(x):
                bins[f] = np.searchsorted(cuts[f], column) if f < len(cuts) else column
            chunk = Chunk((part << 20) + i, bins, batch.column(1).to_numpy(zero_copy_only=False),
                          batch.column(2).to_numpy(zero_copy_only=False), np.full((outputs, batch.num_rows), start))
            yield pa.record_batch([pa.array([pickle.dumps(chunk)], pa.binary())], ["chunk"])

    return rows.mapInArrow(pack, "chunk binary").rdd.map(lambda r: pickle.loads(r.chunk))


class ClusterRows:
    """Chunks spread over the cluster.  Each round's are kept in memory and checkpointed now and then."""

    def __init__(self, chunks: RDD) -> None:
        # Drawn rows depend on their place in a chunk, so chunks must not be made anew with other rows: they are stored.
        self.chunks, self.rounds, self.last = chunks.persist(StorageLevel.MEMORY_AND_DISK), 0, None
        chunks.checkpoint()

    def advance(self, change: Callable[[Chunk], Chunk]) -> None:
        self.last, self.chunks = self.chunks, self.chunks.map(change).persist(StorageLevel.MEMORY_AND_DISK)
        self.rounds += 1
        if self.rounds % CHECKPOINT_ROUNDS == 0:
            self.chunks.checkpoint()

    def total(self, measure: Callable[[Chunk], np.ndarray]) -> np.ndarray:
        # A shuffle in between pays off only if many tasks send their sums.
        found = self.chunks.map(measure).treeReduce(lambda a, b: a + b, 1 if self.chunks.getNumPartitions() <= DIRECT_SUMS else 2)
        if self.last:
            self.last.unpersist()
            self.last = None
        return found


class TaskRows:
    """Chunks in one task's memory."""

    def __init__(self, chunks: Iterator[Chunk]) -> None:
        self.chunks = list(chunks)

    def advance(self, change: Callable[[Chunk], Chunk]) -> None:
        self.chunks = [change(c) for c in self.chunks]

    def total(self, measure: Callable[[Chunk], np.ndarray]) -> np.ndarray:
        return sum(measure(c) for c in self.chunks)


def with_trees(chunk: Chunk, grown: Trees) -> Chunk:
    """The chunk with a round's trees added to its margins."""
    return replace(chunk, margin=chunk.margin + np.stack([
        value[descend_bins(feature, cut, chunk.bins, grown.ordered)]
        for feature, cut, value in zip(grown.feature, grown.cut, grown.value, strict=True)]))


def derivatives(chunk: Chunk, growth: Growth, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives (output, row) of the loss; 0 for rows that the round doesn't see."""
    rng = np.random.default_rng([growth.seed, turn, chunk.number])
    drawn = (rng.random(len(chunk.target)) < growth.sampling) & ~chunk.held
    if len(chunk.margin) == 1:
        return (chunk.margin - chunk.target) * drawn, drawn[None].astype(float)
    # Single precision is several times faster here; the sums are doubles.
    p, seen = (chunk.margin - chunk.margin.max(axis=0)).astype(np.float32), drawn.astype(np.float32)
    np.exp(p, out=p)
    p /= p.sum(axis=0)
    second = np.maximum(2.0 * p * (1.0 - p), np.float32(1e-16)) * seen
    for number, own in enumerate(p):
        own -= chunk.target == number
    return p * seen, second


def sums(chunk: Chunk, first: np.ndarray, second: np.ndarray, grown: Trees, output: np.ndarray, node: np.ndarray,
         use: np.ndarray) -> np.ndarray:
    """Summed derivatives (2, node, feature, bin) of some nodes, given in order of their outputs.

    For classes, rows are summed by the bins of two features at once, which gives the sums of both.  For numbers
    each feature is summed by itself: the rounding of these sums decides between splits of equal gain.
    """
    out = np.empty((2, len(node), len(use) + len(use) % 2, BINS))
    both = [chunk.bins[f].astype(np.uint16) * BINS + chunk.bins[g] for f, g in np.resize(use, (out.shape[2] // 2, 2))]
    for c in np.unique(output):
        at = np.flatnonzero(output == c)
        own = slice(at[0], at[-1] + 1)
        slot = np.full(grown.feature.shape[1], -1)
        slot[node[at]] = np.arange(len(at))
        place = slot.take(descend_bins(grown.feature[c], grown.cut[c], chunk.bins, grown.ordered))
        rows = np.flatnonzero((place >= 0) & (second[c] > 0))
        place, weights = place.take(rows), (first[c].take(rows), second[c].take(rows))
        if len(first) == 1:
            for i, f in enumerate(use):
                index = place * BINS + chunk.bins[f].take(rows)
                for k in (0, 1):
                    out[k, own, i] = np.bincount(index, weights[k], len(at) * BINS).reshape(-1, BINS)
            continue
        base = place * BINS ** 2
        for i, cells in enumerate(both):
            index = base + cells.take(rows)
            for k in (0, 1):
                summed = np.bincount(index, weights[k], len(at) * BINS ** 2).reshape(-1, BINS, BINS)
                out[k, own, 2 * i], out[k, own, 2 * i + 1] = summed.sum(axis=2), summed.sum(axis=1)
    return out[:, :, :len(use)]


def held_loss(chunk: Chunk) -> np.ndarray:
    """Summed loss of the rows held out, and their number."""
    margin, target = chunk.margin[:, chunk.held], chunk.target[chunk.held]
    if len(margin) == 1:
        return np.array([((margin[0] - target) ** 2).sum(), len(target)])
    p = softmax(margin.T)[np.arange(len(target)), target.astype(int)]
    return np.array([-np.log(np.maximum(p, 1e-300)).sum(), len(target)])


# ------------------------------------------------------------ splits

def shrunk(first: np.ndarray, growth: Growth) -> np.ndarray:
    return np.sign(first) * np.maximum(np.abs(first) - growth.l1, 0.0)


def leaf_value(first: np.ndarray, second: np.ndarray, growth: Growth) -> np.ndarray:
    return -growth.rate * shrunk(first, growth) / (second + growth.l2)


def best_splits(found: np.ndarray, coded: np.ndarray, growth: Growth) -> tuple[np.ndarray, ...]:
    """Per node the best gain, its feature's place, its bin, and the derivatives (2, node) that go left and right."""
    total = found[:, :, :1].sum(axis=3, keepdims=True)  # the same for every feature
    right = np.where(coded[:, None], found, total - found.cumsum(axis=3))
    left = total - right
    score = lambda d: shrunk(d[0], growth) ** 2 / (d[1] + growth.l2)
    gain = score(left) + score(right) - score(total)
    gain[(left[1] < growth.min_weight) | (right[1] < growth.min_weight)] = 0.0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    pick = lambda d: d.reshape(2, len(flat), -1)[:, np.arange(len(flat)), best]
    return flat[np.arange(len(flat)), best], best // BINS, best % BINS, pick(left), pick(right)


def grow(rows: ClusterRows | TaskRows, outputs: int, use: np.ndarray, ordered: int, growth: Growth, number: int) -> Trees:
    """One tree per output, a level at a time.

    Of two sister nodes only the smaller one is summed; the other is what remains of their parent.
    """
    size = 2 ** (growth.depth + 1) - 1
    grown = Trees(np.full((outputs, size), -1), np.zeros((outputs, size), np.int64), np.zeros((outputs, size)), ordered)
    output, node = np.arange(outputs), np.zeros(outputs, np.int64)
    measure = lambda output, node: rows.total(
        lambda chunk: sums(chunk, *derivatives(chunk, growth, number), grown, output, node, use))
    found = measure(output, node)
    grown.value[:, 0] = leaf_value(*found[:, :, 0].sum(axis=2), growth)
    for level in range(growth.depth):
        gain, place, cut, left, right = best_splits(found, use >= ordered, growth)
        split = gain > MIN_GAIN
        output, node, left, right = output[split], node[split], left[:, split], right[:, split]
        grown.feature[output, node], grown.cut[output, node] = use[place[split]], cut[split]
        grown.value[output, 2 * node + 1] = leaf_value(*left, growth)
        grown.value[output, 2 * node + 2] = leaf_value(*right, growth)
        large = np.maximum(left[1], right[1]) >= 2 * growth.min_weight  # others have no child that can be split
        if level == growth.depth - 1 or not large.any():
            break
        parents, output, node, by_left = found[:, split][:, large], output[large], node[large], (left[1] <= right[1])[large]
        smaller = measure(output, 2 * node + 2 - by_left)
        found = np.concatenate((smaller, parents - smaller), axis=1)
        output, node = np.tile(output, 2), np.concatenate((2 * node + 2 - by_left, 2 * node + 1 + by_left))
        order = np.argsort(output, kind="stable")
        found, output, node = found[:, order], output[order], node[order]
    return grown


def boost(rows: ClusterRows | TaskRows, outputs: int, width: int, ordered: int, growth: Growth) -> list[Trees]:
    """The rounds' trees, up to the best one if ``growth`` has patience and rows are held out."""
    rng, trees, losses = np.random.default_rng(growth.seed), [], []
    for number in range(growth.rounds):
        use = np.sort(rng.choice(width, max(1, int(growth.sampling * width)), replace=False))
        trees.append(grow(rows, outputs, use, ordered, growth, number))
        rows.advance(lambda chunk, grown=trees[-1]: with_trees(chunk, grown))
        if growth.patience is not None:
            lost, held = rows.total(held_loss)
            losses.append(lost / held if held else -number)
            if len(losses) - 1 - int(np.argmin(losses)) >= growth.patience:
                break
    return trees[:int(np.argmin(losses)) + 1] if losses else trees


def cut_points(rows: DataFrame, ordered: int, bins: int = BINS) -> list[np.ndarray]:
    """Per ordered feature up to ``bins`` - 1 of its values, evenly spread over the rows."""
    spread = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    found = rows.agg(*[F.percentile_approx(F.col("x")[i], spread, 10_000).alias(f"f{i}") for i in range(ordered)]).first()
    return [np.unique(values or []) for values in found]


def fit(rows: DataFrame, x: Column, y: Column, growth: Growth, ordered: int, labels: list[str] | None = None,
        held: Column | None = None) -> BoostedTrees:
    """Boost trees on all rows but those ``held`` out.

    ``x`` is an array of numbers without nulls, the first ``ordered`` of them split by size and the others
    codes below ``BINS``.  ``y`` is a number, or with ``labels`` one of these.
    """
    target = F.array_position(F.array(*map(F.lit, labels)), y) - 1 if labels else y
    table = rows.select(x.alias("x"), target.cast("double").alias("y"),
                        (F.lit(False) if held is None else held).alias("held"))
    spark = rows.sparkSession
    checkpoint_dir(spark)
    fitted = table.where(~F.col("held"))
    about = fitted.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.max(F.size("x")).alias("width")).first()
    if not about["n"]:
        raise ValueError("there are no rows to learn from")
    outputs, start = (len(labels), 0.0) if labels else (1, about["mean"])
    cuts, width = cut_points(fitted, ordered), about["width"]
    tasks = -(-table.count() // TASK_ROWS)
    # A level takes a job, so there are no more tasks than cores; each goes through its chunks one by one.
    parts = min(tasks, max(spark.sparkContext.defaultParallelism, 2))
    chunks = into_chunks(table.repartition(parts), cuts, outputs, start)
    if tasks == 1:
        kept = chunks.mapPartitions(lambda own: [boost(TaskRows(own), outputs, width, ordered, growth)]).first()
    else:
        kept = boost(ClusterRows(chunks), outputs, width, ordered, growth)
    feature, cut, value = (np.concatenate([getattr(t, name) for t in kept]) for name in ("feature", "cut", "value"))
    sizes = [*cuts, *[np.arange(BINS)] * (width - ordered)]
    threshold = np.zeros(feature.shape)
    for f, points in enumerate(sizes):
        threshold[feature == f] = np.append(points, np.inf)[np.minimum(cut[feature == f], len(points))]
    return BoostedTrees(labels or [], start, ordered, feature, threshold, value)
