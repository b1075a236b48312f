"""Tokenise documents and pack them into fixed-length training sequences with little padding.

A document is cut into full windows and one remainder.  Only the histogram of
remainder lengths, at most as many numbers as a window has tokens, reaches the
driver.  There, short combinations of lengths that fill a window exactly are
enumerated and non-negative least squares finds how often to repeat each; the
rounded-off rest is packed greedily.  Every piece then looks up its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drylands.llm.common import in_small_batches, materialise, read_table
from drylands.llm.ngram_join import texts_of

WINDOW = 1024
TOKENIZER = "byte_bpe_50k.json"
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Past the Cyrillic blocks, libraries may disagree on what is a letter.
UNUSUAL = re.compile("[^\x00-\u052f]")


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 for itself, others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {chr(b if b in plain else next(spare)): b for b in range(256)}


class Encoder:
    """Token ids as the tokenizer file defines them.

    Ordinary texts take the faster of two libraries; texts with unusual
    characters or special tokens take the one that the file is made for.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def exact(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if UNUSUAL.search(text) or self.special.search(text):
            return self.exact(text)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def cut(docs: DataFrame, path: str, window: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Full windows and the remainder of every document, as rows (id, start, length, crc, tokens[, ids])."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for key, text in texts_of(batch.slice(at, 512)):
                    ids = encoder.encode(text or "") + end
                    for start in range(0, len(ids), 4 * window):
                        part = ids[start:start + 4 * window]
                        rows.append((key, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4,
                                     *[part] * keep_ids))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    names, types = ["id", "start", "length", "crc", "tokens"], [pa.int64()] * 5
    if keep_ids:
        names, types = [*names, "ids"], [*types, pa.binary()]
    return in_small_batches(docs).mapInArrow(run, "id long, start long, length long, crc long, tokens long" + ", ids binary" * keep_ids)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that nearly minimises |a x - b|, by accelerated projected gradient."""
    v = np.ones(a.shape[1])
    for _ in range(30):
        v = a.T @ (a @ v)
        v /= np.linalg.norm(v)
    rate = 1 / max(1e-9, float(v @ (a.T @ (a @ v))) * 1.05)
    x = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - rate * (a.T @ (a @ ahead - b)))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def plan(histogram: dict[int, int], window: int = WINDOW, grid: int = 40) -> list[tuple[int, dict[int, int]]]:
    """How to fill windows: (repeats, {length: pieces of it}), using every piece once.

    Combinations are all pairs of lengths that fill a window, and the triples
    whose two shorter lengths are on a grid of ``grid`` quantiles.
    """
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    out = [(int(left[window]), {window: 1})] if left[window] else []
    left[window] = 0
    present = np.flatnonzero(left)
    if len(present):
        ranks = np.repeat(present, np.maximum(1, (left[present] * 2000) // left.sum()))
        marks = sorted({int(ranks[i]) for i in np.linspace(0, len(ranks) - 1, grid).astype(int)})
        combos = {(a, window - a) for a in map(int, present) if a <= window - a and left[window - a]}
        combos |= {tuple(sorted((a, b, window - a - b))) for a in marks for b in marks
                   if a + b < window and left[window - a - b]}
        combos = sorted(combos)
        if combos:
            a = np.zeros((window, len(combos)))
            for j, combo in enumerate(combos):
                np.add.at(a[:, j], list(combo), 1)
            counts = nonnegative_least_squares(a, left[:window].astype(float))
            for j in np.argsort(-counts):
                need = a[:, j].astype(np.int64)
                used = np.flatnonzero(need)
                n = min(int(counts[j] + 0.5), int((left[used] // need[used]).min()))
                if n > 0:
                    left[used] -= n * need[used]
                    out.append((n, {int(k): int(need[k]) for k in used[::-1]}))
    while left.any():
        room, pieces = window, {}
        while room and (fit := np.flatnonzero(left[:room + 1])).size:
            length = int(fit[-1])
            n = min(int(left[length]), room // length)
            if length in pieces:
                break
            pieces[length] = n
            room -= n * length
            left[length] -= n
        for length, n in pieces.items():
            left[length] += n
        n = min(int(left[length] // k) for length, k in pieces.items())
        for length, k in pieces.items():
            left[length] -= n * k
        out.append((n, pieces))
    return out


def places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: ranks [first, last) of it go to sequence ``base`` on, ``each`` per sequence, from ``offset``."""
    rows, base, used = [], 0, {}
    for n, pieces in patterns:
        offset = 0
        for length, each in pieces.items():
            first = used.get(length, 0)
            used[length] = first + n * each
            rows.append((length, first, used[length], base, each, offset))
            offset += length * each
        base += n
    return rows


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   window: int = WINDOW, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """One row per piece: key, start, length, ids_crc32, doc_tokens, sequence_id, offset, and ``ids`` if asked for.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers.
    Each document ends in ``end_id``; null and empty texts are that id alone.
    Repeated rows are packed as often as they occur, rows without a key under
    a null key.  Keys must be whole numbers.  An empty table gives an empty
    one.  Other columns are not read, whatever their names.  ``tokenizer`` is
    a path that every executor can open, by default in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = materialise(cut(docs, tokenizer, window, end_id, keep_ids), "pieces")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    # Ranks among equal lengths: inside hashed groups of about 20,000 rows, then shifted by the groups before.
    groups = max(1, sum(sizes.values()) // 20_000)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start", "crc"), F.lit(groups)))
    before = pieces.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shift"))
    ranked = (pieces.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("id", "start", "crc")) - 1)
        .join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("shift")))
    table = docs.sparkSession.createDataFrame(
        places(plan(sizes, window)), "length long, first long, last long, base long, each long, offset long")
    nth = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(table), "length").where("rank >= first and rank < last")
            .select(F.col("id").alias(key), "start", "length", F.col("crc").alias("ids_crc32"),
                    F.col("tokens").alias("doc_tokens"),
                    (F.col("base") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"),
                    *["ids"] * keep_ids))


def packing_report(spark, data_dir: str) -> DataFrame:
    """Where every token of every document goes: pieces with their sequence and offset."""
    return pack_documents(read_table(spark, data_dir, "documents"))
