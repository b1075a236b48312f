"""Similarity join of documents on word n-grams: link all pairs whose n-gram sets have a Jaccard of 0.8 or more.

The join is size-aware.  All sets are read in one global order, rare n-grams
first, so two sets that link must share n-grams near the start of that order.
Small sets enumerate the fixed-size subsets of that start, whose lists hold
almost nobody but true partners; large sets would have too many subsets and
scan the inverted lists of single n-grams instead.  The boundary between small
and large is where enumerating would cost more rows than scanning.

Equal sets are one node from the outset.  Each list first links its members
to a hub; pairs still in different components are then compared one by one,
so groups of thousands of near copies never turn into all their pairs, and no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drylands.llm.common import broadcast_if_small, in_small_batches, materialise, read_table
from drylands.llm.components import connected_components

N = 5
#: Linked means 100 * |A and B| >= PERCENT * |A or B|.
PERCENT = 80
#: Counters of the shared frequency sketch, and how many travel in one row.
SLOTS, CHUNK = 1 << 20, 1 << 14
#: Ids up to this many are broadcast to find their documents (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None, hashes: WordHashes, n: int = N) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams; a shorter text is one n-gram, one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * MIX + h[i:len(h) - size + 1 + i]
    return np.unique(mixed(out))


def texts_of(batch: pa.RecordBatch, step: int = 256) -> Iterator[tuple[object, str | None]]:
    """(id, text) of each row, a few at a time as Python objects."""
    for at in range(0, batch.num_rows, step):
        part = batch.slice(at, step)
        yield from zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)


def summarise(docs: DataFrame, n: int) -> DataFrame:
    """Rows (id, size, sig_a, sig_b) of every document, and each task's n-gram counts as rows (chunk, counts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            ids, sizes, a, b = [], [], [], []
            for key, text in texts_of(batch):
                s = shingle_set(text, hashes, n)
                np.add.at(counts, (s % np.uint64(SLOTS)).astype(np.int64), 1)
                ids.append(key)
                sizes.append(len(s))
                a.append(int(s.sum().view(np.int64)) if len(s) else 0)
                b.append(int(mixed(s + MIX).sum().view(np.int64)) if len(s) else 0)
            none = pa.nulls(len(ids))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()),
                                   pa.array(b, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        chunks = counts.astype(np.int32).reshape(-1, CHUNK)
        none = pa.nulls(len(chunks)).cast(pa.int64())
        yield pa.record_batch([none] * 4 + [pa.array(range(len(chunks)), pa.int32()),
                                            pa.array([c.tobytes() for c in chunks])], names)

    names = ["id", "size", "sig_a", "sig_b", "chunk", "counts"]
    return docs.mapInArrow(run, "id long, size long, sig_a long, sig_b long, chunk int, counts binary")


def frequencies(summary: DataFrame) -> np.ndarray:
    """The sketch summed over all tasks: 8 MB, whatever the size of the corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pa.record_batch([pa.array(list(total), pa.int32()),
                               pa.array([c.tobytes() for c in total.values()], pa.binary())], ["chunk", "counts"])

    out = np.zeros((SLOTS // CHUNK, CHUNK), np.int64)
    parts = summary.where("chunk is not null").select("chunk", "counts").repartition("chunk")
    for row in parts.mapInArrow(add, "chunk int, counts binary").collect():
        out[row.chunk] = np.frombuffer(row.counts, np.int64)
    return out.ravel()


def least_overlap(size: int, percent: int) -> int:
    """The fewest n-grams that a set of this size shares with any partner."""
    return -(-percent * size // 100)


def subset_boundary(sizes: dict[int, int], shared: float, percent: int, longest: int = 200) -> int:
    """The largest size whose sets enumerate pairs rather than scan single lists, by least total rows.

    ``sizes``: number of sets by size.  ``shared``: how many others a scanned
    entry meets on average, at most one, since a list is scanned against its hub.
    """
    def rows(size: int, pairs: bool) -> float:
        start = size - least_overlap(size, percent) + 1
        return (start + 1) * start / 2 if pairs else start * (1 + shared)

    def cost(b: int) -> float:
        both = -(-percent * (b + 1) // 100)
        return sum(n * ((rows(s, True) if s <= b else 0) + (rows(s, False) if s >= both or s > b else 0))
                   for s, n in sizes.items())

    return min(range(3, longest), key=cost)


def postings(docs: DataFrame, sketch: np.ndarray, common: float, boundary: int, n: int, percent: int) -> DataFrame:
    """One row (id, size, rare, entries) per document: the lists (key, pos) it enters.

    N-grams are ordered by the frequency of their slot in the sketch; ``rare``
    counts the document's n-grams in slots that are not ``common``.  ``pos`` is
    how many of the document's n-grams a partner surely lacks if this is the
    first list that both are in.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, both = WordHashes(), -(-percent * (boundary + 1) // 100)
        for batch in batches:
            ids, sizes, rare, ends, keys, places = [], [], [], [0], [], []
            for key, text in texts_of(batch):
                s = shingle_set(text, hashes, n)
                if len(s) == 0 or key is None:
                    continue
                size = len(s)
                start = size - least_overlap(size, percent) + 1
                slots = (s % np.uint64(SLOTS)).astype(np.int64)
                rare.append(np.count_nonzero(sketch[slots] <= common))
                s = s[np.lexsort((s, sketch[slots]))[:start + 1]]
                own, pos = ([s[:start]], [np.arange(start)]) if size >= both else ([], [])
                if size <= boundary and len(s) > 1:
                    pairs = np.array(list(combinations(range(len(s)), 2)))
                    own.append(mixed(s[pairs[:, 0]] * MIX + s[pairs[:, 1]]))
                    pos.append(pairs[:, 1] - 1)
                ids.append(key)
                sizes.append(size)
                ends.append(ends[-1] + sum(map(len, own)))
                keys += own
                places += pos
            flat = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *places]))], ["key", "pos"])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rare, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                                  ["id", "size", "rare", "entries"])

    return docs.mapInArrow(run, "id long, size long, rare long, entries array<struct<key: long, pos: long>>")


def shared_lists(entries: DataFrame) -> DataFrame:
    """The lists with two members or more, as rows of a member and its list's hub.

    The hub is the member with the fewest rare n-grams: the text that a group
    of near copies was made from, if there is one.  Lists arrive sorted and
    stream past, so one of any length needs no memory.
    """
    names = ["key", "id", "size", "pos"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 7), np.int64)  # the last row with its hub, held back while it may be alone
        joined = False  # whether the held row's list has other members already
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate((held[:, :4], np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)))
            first = np.append(True, rows[1:, 0] != rows[:-1, 0])
            starts = np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))
            hubs = rows[starts, 1:]
            if len(held):
                hubs[starts == 0] = held[0, 4:]
            keep = ~(first & np.append(first[1:], True))
            keep[0] |= joined
            joined = bool(keep[-1])
            keep[-1] = False
            rows = np.concatenate((rows, hubs), 1)
            held = rows[-1:]
            yield pa.record_batch([pa.array(c) for c in rows[keep].T], names + ["hub", "hub_size", "hub_pos"])
        if joined:
            yield pa.record_batch([pa.array(c) for c in held.T], names + ["hub", "hub_size", "hub_pos"])

    ordered = entries.repartition("key").sortWithinPartitions("key", "rare", "id")
    return ordered.select(*names).mapInArrow(
        run, "key long, id long, size long, pos long, hub long, hub_size long, hub_pos long")


def may_link(a: str, b: str, percent: int) -> str:
    """Whether the n-grams that two sets may still share from their first common list on are enough."""
    return (f"(100 + {percent}) * least({a}size - {a}pos, {b}size - {b}pos) >= {percent} * ({a}size + {b}size)")


def profile(grams: np.ndarray) -> bytes:
    """How many n-grams fall in each of 256 classes; nothing if a class has too many for a byte."""
    counts = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256)
    return counts.astype(np.uint8).tobytes() if counts.max(initial=0) < 256 else b""


def linked(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole n-gram sets reach the threshold.

    Two sets share at most the smaller count of each class of their profiles.
    Only pairs that pass this bound have their sets compared.
    """
    def enough(both: int, x: int, y: int) -> bool:
        return 100 * both >= percent * (x + y - both)

    def check(compare) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [compare(a.as_buffer(), b.as_buffer()) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
                yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
        return run

    def may(a: pa.Buffer, b: pa.Buffer) -> bool:
        x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        return not len(x) or not len(y) or enough(int(np.minimum(x, y).sum()), int(x.sum()), int(y.sum()))

    def do(a: pa.Buffer, b: pa.Buffer) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        return enough(len(x) + len(y) - len(np.union1d(x, y)), len(x), len(y))

    def kept(pairs: DataFrame, describe, compare) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    rows = [(key, describe(shingle_set(text, hashes, n))) for key, text in texts_of(batch.slice(at, 512))]
                    yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.binary())], ["id", "about"])

        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        found = materialise(docs.join(broadcast_if_small(ids, BROADCAST_IDS), "id", "left_semi").mapInArrow(
            run, "id long, about binary"), "described")
        sides = [found.select(F.col("id").alias(k), F.col("about").alias(f"of_{k}")) for k in ("a", "b")]
        return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "of_a", "of_b").mapInArrow(
            check(compare), "a long, b long")

    return kept(materialise(kept(pairs, profile, may), "likely"), np.ndarray.tobytes, do)


def similarity_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = N,
                      percent: int = PERCENT) -> DataFrame:
    """Rows (key, n_shingles, component_id), one per input row.

    ``component_id`` is the smallest key that links lead to, the row's own
    included.  Null and empty texts, and rows without a key, link with nothing.
    Repeated rows are repeated; rows that repeat a key with another text count
    as one document with several texts.  Keys must be whole numbers.  Other
    columns are not read, whatever their names.  N-grams are compared by
    64-bit hashes.
    """
    docs = in_small_batches(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")))
    summary = materialise(summarise(docs, n), "summary")
    sketch = frequencies(summary)
    rows = summary.where("chunk is null").drop("chunk", "counts")
    sets = ["size", "sig_a", "sig_b"]
    distinct = rows.where("size > 0 and id is not null").groupBy(*sets).agg(F.min("id").alias("node"))

    common = 1.5 * float(np.median(sketch)) + 8
    small = {r["size"]: r["count"] for r in distinct.where("size <= 250").groupBy("size").count().collect()}
    boundary = subset_boundary(small, float(sketch[sketch > common].sum() / max(1, sketch.sum())), percent)
    copies = rows.join(distinct, sets).where("id <> node").select("id").distinct().join(
        distinct.select(F.col("node").alias("id")), "id", "left_anti")
    entries = (postings(docs.join(broadcast_if_small(materialise(copies, "copies"), BROADCAST_IDS), "id", "left_anti"),
                        sketch.astype(np.int32), common, boundary, n, percent)
               .select("id", "size", "rare", F.inline("entries")))
    lists = materialise(shared_lists(entries), "lists")

    starred = (lists.where("id <> hub").where(may_link("", "hub_", percent))
               .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    starred = materialise(starred, "pairs")
    links = materialise(linked(starred, docs, n, percent), "linked")
    groups = connected_components(links)

    placed = lists.join(broadcast_if_small(groups.withColumnRenamed("node", "id"), BROADCAST_IDS), "id", "left").select(
        "key", "id", "size", "pos", F.coalesce("component", "id").alias("group"))
    torn = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    placed = materialise(placed.join(torn.select("key"), "key", "left_semi"), "placed")
    # The smaller set of a pair can miss few n-grams before their first common list, so few rows stand on that side.
    smaller = placed.where(f"(100 + {percent}) * (size - pos) >= 2 * {percent} * size")
    larger = placed.select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "pos", "group")])
    rest = (smaller.join(larger, "key").where("group <> other_group and (size, id) < (other_size, other_id)")
            .where(may_link("", "other_", percent)).select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
            .join(starred, ["a", "b"], "left_anti")
            .join(starred.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"))
    links = links.union(linked(materialise(rest, "pairs"), docs, n, percent))
    groups = connected_components(links)

    return (rows.join(distinct, sets, "left")
            .join(groups, "node", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id")))


def similarity_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: n-gram set size and smallest linked document of each."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no smaller id is linked to, directly or through others, with their columns as they are.

    Of rows repeated under one id all stay or go.  Rows without an id stay.
    """
    groups = similarity_groups(docs.select(key, text), key, text)
    copies = groups.where(F.col(key) > F.col("component_id")).select(F.col(key).alias("copy")).distinct()
    copies = broadcast_if_small(materialise(copies, "copies"), BROADCAST_IDS)
    return docs.join(copies, F.col(key) == F.col("copy"), "left_anti")
