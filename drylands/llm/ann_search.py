"""Approximate nearest neighbours by cosine: inverted lists scanned a few dimensions at a time.

Vectors are grouped into lists by their nearest centroid and a query probes
the lists nearest to it.  Inside a list, vectors are rotated at random, so the
first columns already estimate the whole distance.  After each block of columns
a hypothesis test drops the candidates that can hardly be among the best any
more; only the survivors are compared in full, in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drylands.llm.common import bounded_sample, materialise, read_table
from drylands.llm.vectors import usable

#: Columns compared between two tests, and the test's strictness in standard deviations.
COLUMNS, STRICT = 16, 2.5
#: Vectors and queries that meet in one task at most, about.
BLOCK = 4096


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one.  Dividing by the largest component first keeps extreme values finite."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


@dataclass
class Index:
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def fit(sample: np.ndarray, total: int, k: int, recall: float = 0.98, seed: int = 1) -> Index:
    """Centroids by k-means, and as many probed lists as find ``recall`` of true neighbours within the sample."""
    rng = np.random.default_rng(seed)
    rows = unit(sample)
    lists = int(np.clip(np.sqrt(total) / 2, 1, max(1, len(rows) // 8)))
    centroids = rows[rng.choice(len(rows), lists, replace=False)]
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        filled = np.abs(sums).max(1) > 0
        centroids[filled] = unit(sums[filled])
    nearest = (rows @ centroids.T).argmax(1)
    tries = rng.choice(len(rows), min(500, len(rows)), replace=False)
    scores = rows[tries] @ rows.T
    scores[np.arange(len(tries)), tries] = -2
    true = np.argsort(-scores, 1)[:, :k]
    order = np.argsort(np.argsort(-(rows[tries] @ centroids.T), 1), 1)
    depth = np.sort(np.take_along_axis(order, nearest[true], 1).ravel())
    probes = int(depth[min(len(depth) - 1, int(recall * len(depth)))]) + 1
    return Index(centroids, np.linalg.qr(rng.normal(size=(rows.shape[1], rows.shape[1])))[0], min(lists, probes + 1))


def scan(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best among ``vectors``: positions of queries, of vectors, and exact cosines."""
    rows, asked = unit(vectors), unit(queries)
    turned, asked_turned = rows @ rotation, asked @ rotation
    size = rows.shape[1]
    # A first bound from some whole distances; the query's own row is no candidate.
    first = slice(0, max(256, 8 * k))
    gaps = 2 - 2 * asked @ rows[first].T
    gaps[query_ids[:, None] == ids[first]] = np.inf
    bound = np.sort(gaps, 1)[:, min(k, gaps.shape[1]) - 1] if gaps.shape[1] >= k else np.full(len(asked), np.inf)
    bound = np.maximum(bound, 0) + 1e-9
    near = ((turned[:, :COLUMNS] ** 2).sum(1) + (asked_turned[:, :COLUMNS] ** 2).sum(1)[:, None]
            - 2 * asked_turned[:, :COLUMNS] @ turned[:, :COLUMNS].T)
    limit = lambda seen: bound * min(1.0, seen / size) * (1 + STRICT / np.sqrt(seen)) ** 2
    q, c = np.nonzero((near <= limit(min(COLUMNS, size))[:, None]) & (query_ids[:, None] != ids))
    near = near[q, c]
    for at in range(COLUMNS, size, COLUMNS):
        near = near + ((turned[c, at:at + COLUMNS] - asked_turned[q, at:at + COLUMNS]) ** 2).sum(1)
        stay = near <= (bound + 1e-9 if at + COLUMNS >= size else limit(at + COLUMNS))[q]
        q, c, near = q[stay], c[stay], near[stay]
    x, y = queries[q], vectors[c]
    scores = (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1)))
    odd = ~np.isfinite(scores)
    scores[odd] = (asked[q[odd]] * rows[c[odd]]).sum(1)
    order = np.lexsort((ids[c], -scores, q))
    q, c, scores = q[order], c[order], scores[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[top], c[top], scores[top]


def neighbours(table: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
               sample: int = 20_000) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's k nearest found, by cosine, ties by smaller id.

    Centroids and the number of probed lists are fitted on about ``sample``
    vectors; every vector is indexed.  A query's own id is no candidate for it.
    Vectors that are null, empty, zero or hold a null or non-finite component
    take no part, nor do rows without a key; a shorter vector counts as ending in zeros.  Rows repeated under one key are
    candidates each; equal keys in ``queries`` count once.  Empty tables give
    empty results.  Other columns are not read, whatever their names.
    """
    spark = table.sparkSession
    nonzero = "exists(vector, x -> x <> 0)"
    vectors, asked = (t.where(nonzero) for t in usable(key, vector, table, queries))
    vectors = materialise(vectors, "vectors")
    total = vectors.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)
    index = fit(np.array([r.vector for r in bounded_sample(vectors, "id", sample).select("vector").collect()]), total, k)

    @F.pandas_udf("array<int>")
    def probed(rows: pd.Series) -> pd.Series:
        near = unit(np.stack(rows)) @ index.centroids.T if len(rows) else np.empty((0, 1))
        return pd.Series(list(np.argsort(-near, 1, kind="stable").astype(np.int32)))

    listed = materialise(vectors.withColumn("list", F.element_at(probed("vector"), 1)), "listed")
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}
    # At least 20 k candidates, even where the nearest lists are short.
    amounts = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    held = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda s, x: s + F.coalesce(amounts[x], F.lit(0)))
    asked = asked.dropDuplicates(["id"]).withColumn("near", probed("vector"))
    asked = materialise(asked.select("id", "vector", F.explode(F.filter("near", lambda x, i: (i < index.probes) | (
        held(F.slice("near", 1, i)) < 20 * k))).alias("list")), "asked")

    # Long lists and crowds of queries are split into blocks; every block of one meets every block of the other.
    crowds = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}
    splits = F.broadcast(spark.createDataFrame([(n, -(-sizes[n] // BLOCK), -(-crowds[n] // BLOCK))
                                                for n in sizes if n in crowds], "list int, parts int, crowds int"))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = listed.join(splits, "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn(
        "crowd", spread("crowds")).select("list", "part", "crowd", "id", "vector")
    right = asked.join(splits, "list").withColumn("crowd", F.pmod(F.xxhash64("id"), "crowds").cast("int")).withColumn(
        "part", spread("parts")).select("list", "part", "crowd", "id", "vector")

    def search(block: pd.DataFrame, crowd: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(crowd):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = block["id"].to_numpy(), crowd["id"].to_numpy()
        q, c, scores = scan(ids, np.stack(block["vector"]), query_ids, np.stack(crowd["vector"]), index.rotation, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": scores})

    places = ["list", "part", "crowd"]
    found = left.groupBy(*places).cogroup(right.groupBy(*places)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbour_report(spark, data_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth embedding, among all embeddings."""
    table = read_table(spark, data_dir, "embeddings")
    return neighbours(table, table.where("vec_id % 50 = 0"))
