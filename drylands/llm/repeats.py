"""Find stretches of text that repeat themselves back to back, and cut them to one copy.

A run is a stretch of words in which every word equals the one a period before
it, over two periods at least, and which can't be made longer.  A run of period
q covers two neighbouring multiples of q, so it is enough to look at those places
for every q: their number grows like n log n.  From each such pair of places
a grammar of the text (see ``grammar``) tells how far the words agree in both
directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drylands.llm.grammar import agreement, compress

#: Bytes of text that share a grammar, unless one text has more; pairs of places compared at a time.
BYTES, PAIRS = 4 << 20, 1 << 20

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def places(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of every multiple of every period that can have a run, counted from each text's start."""
    periods = lengths // 2
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    ends = np.cumsum((lengths[text] - 1) // period)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
        counts = np.diff(ends[at:to], prepend=done)
        each = np.repeat(np.arange(at, to), counts)
        nth = np.arange(len(each)) - np.repeat(ends[at:to] - counts - done, counts)
        yield starts[text[each]] + nth * period[each], period[each]
        at = to


def runs(texts: list[np.ndarray], least: int = 12) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of ``least`` words or more, in order, in texts of word numbers."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths
    words = np.zeros(int(lengths.sum()) + len(texts) + 1, np.int64)
    between = np.append(0, starts + lengths)
    inside = np.ones(len(words), bool)
    inside[between] = False
    words[inside] = np.concatenate([np.empty(0, np.int64), *texts])
    words[between] = words.max() + 1 + np.arange(len(between))  # no run crosses a symbol that occurs once
    forwards = compress(words)
    backwards = [r.mirrored() for r in forwards]
    found = [np.empty((0, 3), np.int64)]
    for place, period in places(starts, np.where(lengths < least, 0, lengths)):
        alike = words[place] == words[place + period]
        place, period = place[alike], period[alike]
        ahead = agreement(forwards, place, place + period)
        behind = agreement(backwards, len(words) - place, len(words) - place - period)
        length = behind + ahead + period
        run = length >= np.maximum(2 * period, least)
        found.append(np.unique(np.stack((place - behind, length, period), 1)[run], axis=0))
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))[:len(rows)]]  # of one stretch: the smallest period
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    text = np.searchsorted(starts, rows[:, 0], "right") - 1
    return np.column_stack((text, rows[:, 0] - starts[text], rows[:, 1:]))


def repeated_words(n: int, found: np.ndarray) -> np.ndarray:
    """Whether each of ``n`` words lies in a run (start, length, period) behind the run's first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return np.cumsum(change)[:n] > 0


def read_texts(texts: list[bytes], least: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Each text's runs, and its words without what runs repeat."""
    split = [t.split() for t in texts]  # bytes are split at ASCII white space only
    numbers = pd.factorize(np.array([w for t in split for w in t] + [None], object)[:-1])[0]
    ends = np.cumsum([len(t) for t in split])
    found = runs(np.split(numbers, ends[:-1]), least)
    bounds = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
    own, collapsed = [], []
    for t, a, b in zip(split, bounds, bounds[1:], strict=False):
        own.append(found[a:b, 1:])
        if b > a:
            t = [w for w, drop in zip(t, repeated_words(len(t), found[a:b, 1:]).tolist(), strict=True) if not drop]
        collapsed.append(b" ".join(t))
    return own, collapsed


def in_groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, as many at a time as ``BYTES`` holds, one at least."""
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > BYTES:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """One row per input row: the key, ``runs`` and ``collapsed``.

    ``runs`` holds (start, length, period) of every run of ``least`` words or
    more, by start, then period, in words counted from 0; ``collapsed`` is the
    text without the words that a run repeats, joined by one space.  Null and
    empty texts have no runs and collapse to an empty text; repeated rows and
    null keys are kept as they are; an empty table gives an empty one.  Other
    columns are not read, whatever their names.  One text is read by one task,
    in time that grows like n log n with its words.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in in_groups([t or b"" for t in batch.column(1).to_pylist()]):
                own, collapsed = read_texts(group, least)
                rows = np.concatenate(own)
                structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
                offsets = np.cumsum([0, *map(len, own)])
                yield pa.record_batch([batch.column(0).slice(at, len(group)),
                                       pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
                                       pa.array(collapsed, pa.binary())], ["key", "runs", "collapsed"])
                at += len(group)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    found = rows.mapInArrow(find, T.StructType([rows.schema["key"], T.StructField("runs", T.DataType.fromDDL(RUNS)),
                                                T.StructField("collapsed", T.BinaryType())]))
    return found.select(F.col("key").alias(key), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def lines(found: Column) -> Column:
    """``start,length,period`` of each run, each ended by a line feed."""
    return F.array_join(F.transform(found, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return find_runs(docs).withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("top.length * 1000 div -top.period").alias("exponent_milli"),
        F.sha2(lines(F.col("runs")), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
