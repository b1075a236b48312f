"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drylands.session import checkpoint_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but keeps columns prunable.  A lost
    executor costs only the tasks it ran, since the files outlive it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, with the session set to hand Python 1,000 rows at a time.

    The usual 10,000 rows take too much of a worker's memory when they are whole documents.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return texts


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, the same ones on every run: those whose key hashes lowest.

    Meant for fitting models, whose need for examples does not grow with the
    table.  Tables with fewer rows come back whole.
    """
    total = df.count()
    if total <= rows:
        return df
    scale = 1 << 30
    return df.where(F.pmod(F.xxhash64(key), F.lit(scale)) < int(scale * rows / total)).limit(2 * rows)


class Covered:
    """The places that some (start, end) cover, for questions that don't look at all of them."""

    def __init__(self, spans: Iterable[tuple[int, int]] = ()) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(spans):
            if self.ends and a <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def within(self, start: int, end: int) -> list[tuple[int, int]]:
        """The covered stretches that share a place with [start, end), in order."""
        low, high = bisect_right(self.ends, start), bisect_left(self.starts, end)
        return list(zip(self.starts[low:high], self.ends[low:high], strict=True))

    def add(self, start: int, end: int) -> bool:
        """Cover [start, end) unless part of it is covered already; whether it was free."""
        if self.within(start, end):
            return False
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is, for a shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df
