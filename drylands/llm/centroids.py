"""Cluster vectors of whole numbers around centroids, exactly, with few distances computed.

The starting centroids stay behind as pivots, and every vector's distances to
them are stored once.  By the triangle inequality a vector is at least as far
from a centroid as their distances to any pivot differ, so most centroids are
ruled out in each round without a look at the vector; only the rest get exact
distances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drylands.llm.common import materialise, read_table
from drylands.llm.vectors import matrix

#: Pivots kept at most; vectors compared at a time.
PIVOTS, ROWS = 16, 4096


def squared(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((rows - centre) ** 2).sum(1)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid, the smaller number on ties, its squared distance, and how many distances it took."""
    between = np.sqrt([squared(pivots, c) for c in centroids])
    least = np.zeros((len(rows), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - between[:, p]), out=least)
    least = least * (1 - 1e-9) - 1e-6  # roots are rounded
    label = least.argmin(1)
    best = ((rows - centroids[label]) ** 2).sum(1)
    taken, tried = len(rows), label.copy()
    for j, centre in enumerate(centroids):
        left = np.flatnonzero((least[:, j] <= np.sqrt(best)) & (tried != j))
        distance = squared(rows[left], centre)
        closer = (distance < best[left]) | ((distance == best[left]) & (j < label[left]))
        label[left[closer]], best[left[closer]] = j, distance[closer]
        taken += len(left)
    return label, best, taken


def parts(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    """(keys, rows, nearest centroids, squared distances) for some rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            rows = matrix(part.column(1))
            yield part.column(0), rows, *nearest(rows, matrix(part.column(2)), centroids, pivots)[:2]


def whole_vectors(table: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """Rows (key, vector) with floor(scale * component), of vectors with ``size`` finite components."""
    large = (1 << 62 - size.bit_length()) ** 0.5 / 2  # beyond it a squared distance may not fit in 64 bits
    rows = table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(
        (F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.when(
        F.abs(x * scale) < large, F.floor(x * scale)).otherwise(F.raise_error(F.lit("a component is too large")).cast("long"))))


def moved(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of the vectors nearest to each."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, label, _ in parts(batches, centroids, pivots):
            sums = np.zeros((len(centroids), size + 1), np.int64)  # the last column counts
            np.add.at(sums, label, np.column_stack((rows, np.ones(len(rows), np.int64))))
            filled = np.flatnonzero(sums[:, -1])
            yield pa.record_batch([pa.array(np.repeat(filled, size + 1)), pa.array(np.tile(np.arange(size + 1), len(filled))),
                                   pa.array(sums[filled].ravel())], ["cluster", "part", "total"])

    totals = stored.mapInArrow(add, "cluster long, part long, total long").groupBy("cluster", "part").agg(
        F.sum(F.col("total").cast("decimal(28,0)")).alias("total"))
    found = {(r.cluster, r.part): int(r.total) for r in totals.collect()}
    return np.array([[found[j, i] // found[j, size] for i in range(size)] if (j, size) in found else old.tolist()
                     for j, old in enumerate(centroids)], np.int64)


def cluster_vectors(table: DataFrame, order: Callable[[Column], Column] = F.xxhash64, k: int = 8, rounds: int = 10,
                    size: int = 64, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: key, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Vectors count as whole numbers, floor(scale * component).  The ``k`` vectors
    whose keys come first in the given ``order`` are the centroids 0, 1, ... to
    begin with.  Each round assigns every vector to its nearest centroid and moves
    each centroid to the floored mean of its vectors; one without vectors stays.
    Then vectors are assigned once more.  All of it is exact.

    Vectors that are null, of another length than ``size`` or hold a null or
    non-finite component are left out; one so large that a squared distance may
    not fit in 64 bits stops the job.  Repeated rows count each, and rows without
    a key too, though they come last as first centroids.  With fewer than ``k``
    vectors, each begins as a centroid.  An empty table gives an empty one.
    Other columns are not read, whatever their names.
    """
    spark, rows = table.sparkSession, whole_vectors(table, key, vector, size, scale)
    chosen = rows.orderBy(F.when(F.col("key").isNotNull(), order(F.col("key"))).asc_nulls_last(), "key", "vector").limit(k).collect()
    pivots = centroids = np.array([r.vector for r in chosen], np.int64).reshape(-1, size)
    pivots = pivots[:PIVOTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1))
            away = np.sqrt([squared(vectors, p) for p in pivots]).T.ravel()
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(pivots), pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(away))],
                                  ["key", "vector", "to_pivots"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, label, distance in parts(batches, centroids, pivots):
            yield pa.record_batch([keys, pa.array(label, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    stored = materialise(rows.mapInArrow(measure, T.StructType([*rows.schema, T.StructField(
        "to_pivots", T.ArrayType(T.DoubleType()))])), "pivots")
    for _ in range(rounds if chosen else 0):
        before, centroids = centroids, moved(stored, centroids, pivots)
        if (before == centroids).all():
            break
    found = materialise(stored.mapInArrow(assign, T.StructType([
        rows.schema["key"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])), "clusters")
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = spark.createDataFrame([(j, total, sum(sums.values()), centroids[j].tolist()) for j, total in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(  # one row per centroid
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_report(spark, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters that start from vectors picked by a hash of their ids."""
    order = lambda key: F.sha2(F.concat(F.lit("3:"), key.cast("string")), 256)
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), order).withColumn(
        "centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
