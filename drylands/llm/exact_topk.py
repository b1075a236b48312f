"""Exact top-k search by distributed histogram selection.

Every vector is scored against every query.  Instead of moving scores, tasks
count them in histograms; the merged counts show in which bin each query's kth
best score lies, and the next round divides only that bin.  Once the kth score
is known exactly, one more pass returns what reaches it, ties by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drylands.llm.common import materialise, read_table
from drylands.llm.vectors import matrix, usable

#: Bins of a histogram; queries searched together (their histograms take 16 MB in a task); rows scored at a time.
BINS, QUERY_BLOCK, ROWS = 2048, 1024, 512


def scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """(vector ids, scores) for some rows at a time; a query's own row scores below everything."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            keys, rows = part.column(0).to_numpy(), matrix(part.column(1))
            scores = (rows @ queries.T).astype(np.int64)
            scores[keys[:, None] == ids] = np.iinfo(np.int64).min
            yield keys, scores


def histogram(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray,
              width: np.ndarray, need: np.ndarray) -> DataFrame:
    """Rows (query, bin, n) of scores in [low, high).

    Each task leaves out bins below its own ``need`` best scores: the bin in question can't be lower.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ids) * BINS, np.int64)
        base = np.arange(len(ids)) * BINS
        for _, scores in scored(batches, ids, queries):
            inside = (scores >= low) & (scores < high)
            bins = (np.where(inside, scores, low) - low) // width + base
            counts += np.bincount(bins[inside], minlength=len(counts))
        counts = counts.reshape(-1, BINS)
        above = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < need[:, None]))
        yield pa.record_batch([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])

    return vectors.mapInArrow(run, "query long, bin long, n long")


def best(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """Rows (query_id, vec_id, score) with scores of ``least`` or more; each task keeps its k best per query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), np.int64)
        for keys, scores in scored(batches, ids, queries):
            row, query = np.nonzero(scores >= least)
            kept = np.concatenate((kept, np.stack((query, keys[row], scores[row, query]), 1)))
            kept = kept[np.lexsort((kept[:, 1], -kept[:, 2], kept[:, 0]))]
            starts = np.searchsorted(kept[:, 0], kept[:, 0])
            kept = kept[np.arange(len(kept)) - starts < k]
        yield pa.record_batch([pa.array(ids[kept[:, 0]]), pa.array(kept[:, 1]), pa.array(kept[:, 2])],
                              ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> DataFrame:
    reach = np.ceil(np.linalg.norm(queries, axis=1) * longest).astype(np.int64) + 1
    low, width, need = -reach, 2 * reach // BINS + 1, np.full(len(ids), k)
    high, enough = low + width * BINS, np.ones(len(ids), bool)
    while True:
        from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
        found = (histogram(vectors, ids, queries, low, high, width, need).groupBy("query", "bin").agg(F.sum("n").alias("n"))
                 .withColumn("upto", F.sum("n").over(from_top))
                 .join(F.broadcast(vectors.sparkSession.createDataFrame(
                     list(enumerate(need.tolist())), "query long, need long")), "query")
                 .where("upto >= need and upto - n < need").select("query", "bin", (F.col("upto") - F.col("n")).alias("above"))
                 .collect())
        seen = np.zeros(len(ids), bool)
        for r in found:
            seen[r.query] = True
            low[r.query] += r.bin * width[r.query]
            need[r.query] -= r.above
        enough &= seen  # a query with fewer than k candidates takes them all
        high = low + width
        if (width == 1).all():
            break
        width = -(-width // BINS)
    least = np.where(enough, low, np.iinfo(np.int64).min + 1)
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best(vectors, ids, queries, least, k).withColumn("rank", F.row_number().over(ranks))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def top_k(table: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's k highest inner products of floor(scale * component).

    Scores are whole numbers and exact up to 2^53.  A query's own id is no
    candidate for it; ties go to smaller ids; a query with fewer candidates
    gets them all.  Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do rows without a key; a shorter vector counts as ending in zeros.  Rows repeated under one
    key are candidates each, and equal rows of ``queries`` count once.  Empty
    tables give empty results.  Other columns are not read, whatever their names.
    """
    vectors, asked = (t.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
                      for t in usable(key, vector, table, queries))
    vectors, asked = materialise(vectors, "vectors"), materialise(asked.dropDuplicates(["id"]), "queries")
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 0.0
    blocks = -(-asked.count() // (QUERY_BLOCK * 3 // 4))
    out = [vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    for b in range(blocks):  # a block of queries is bounded; the vectors they meet are not
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).collect()
        if rows:
            found = search_block(vectors, np.array([r.id for r in rows]), np.array([r.vector for r in rows]), longest, k)
            out.append(materialise(found, "found"))
    return reduce(DataFrame.union, out)


def exact_search_report(spark, data_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth embedding, against all embeddings."""
    table = read_table(spark, data_dir, "embeddings")
    return top_k(table, table.where("vec_id % 100 = 0"))
