"""Find credentials in texts: fixed patterns plus a character model of random strings.

Patterns catch the forms that are known in advance.  Other keys look like
nothing but noise, so two first-order Markov models over characters, one of
random strings and one of ordinary identifiers, are compared by their
log-likelihood ratio; stretches that random strings explain much better are
reported as kind ``random``.
"""

from __future__ import annotations

import base64
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drylands.llm.common import WORD, Covered, bounded_sample, count_kind, in_small_batches, join_spans, read_table

BASE_KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Unbroken stretches that can hold a key; every ACCESS and HEX match lies in one.
STRETCH = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.zeros(256, np.int64)
CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


@dataclass
class RandomStringModel:
    """Log-likelihood ratio of each character pair, and the ratio a stretch must reach."""

    ratios: np.ndarray
    threshold: float

    def stretches(self, text: str, least: int = 16) -> Iterator[tuple[int, int, float]]:
        """Disjoint sub-strings of maximal summed ratio that reach the threshold."""
        codes = CODES[np.frombuffer(text.encode("latin-1"), np.uint8)]
        ratio = self.ratios[codes[:-1], codes[1:]]
        todo = [(0, len(ratio))]
        while todo:
            lo, hi = todo.pop()
            if hi - lo + 1 < least:
                continue
            total = np.concatenate(([0.0], np.cumsum(ratio[lo:hi])))
            lowest = np.minimum.accumulate(total)
            end = int(np.argmax(total - lowest))
            score = float(total[end] - lowest[end])
            if score <= 0 or score < self.threshold:
                continue
            start = int(np.argmin(total[:end + 1]))
            if end - start + 1 >= least:
                yield lo + start, lo + end + 1, score
            todo += [(lo, lo + start), (lo + end, hi)]


    def uncovered(self, text: str, covered: Covered, start: int = 0) -> Iterator[tuple[int, int]]:
        """The random parts of ``text`` outside the ``covered`` places, which count from ``start`` before it.

        What is left of a stretch is judged by itself.  If it is too short for
        that, it counts if random strings explain it better; fewer than four
        characters give nothing away.
        """
        for a, b, _ in self.stretches(text):
            at = a
            for c, d in [*((c - start, d - start) for c, d in covered.within(start + a, start + b)), (b, b)]:
                part = text[at:max(at, c)]
                if len(part) == b - a:
                    yield a, b
                elif len(part) >= 4:
                    found = [(at + e, at + f) for e, f, _ in self.stretches(part)]
                    codes = CODES[np.frombuffer(part.encode("latin-1"), np.uint8)]
                    if not found and self.ratios[codes[:-1], codes[1:]].sum() > 0:
                        found = [(at, at + len(part))]
                    yield from found
                at = max(at, d)


def transition_logs(samples: Iterable[str]) -> np.ndarray:
    counts = np.full((len(SYMBOLS), len(SYMBOLS)), 0.2)
    for s in samples:
        codes = CODES[np.frombuffer(s.encode("latin-1"), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(1, keepdims=True))


def train(samples: Iterable[tuple[str, bool]]) -> RandomStringModel:
    """Fit both models from (string, is it a secret) pairs.

    Every fifth ordinary string is held out; the threshold lies above what
    any of them scores.
    """
    samples = [(s, secret) for s, secret in samples if len(s) > 1]
    ordinary = [s for s, secret in samples if not secret]
    model = RandomStringModel(
        transition_logs(s for s, secret in samples if secret)
        - transition_logs(s for i, s in enumerate(ordinary) if i % 5), 0.0)
    best = max((score for s in ordinary[::5] for _, _, score in model.stretches(s, 2)), default=0.0)
    model.threshold = max(12.0, 1.25 * best)
    return model


def labelled_strings(words: list[str], n: int = 8000, seed: int = 7) -> list[tuple[str, bool]]:
    """Examples for ``train``: identifiers written from ``words``, and random keys in the usual alphabets."""
    rng = random.Random(seed)
    words = [w for w in words if w.isascii() and w.isalpha()] or ["value", "index", "name", "count", "field"]
    joins = ["_", "-", "/", "", "="]
    out: list[tuple[str, bool]] = []
    for _ in range(n):
        parts = rng.choices(words, k=rng.randint(1, 5))
        style = rng.randrange(4)
        parts = [p.lower() for p in parts] if style == 0 else [p.capitalize() for p in parts] if style == 1 else \
            [p.upper() for p in parts] if style == 2 else parts
        name = rng.choice(joins).join(parts)
        out.append((name + (str(rng.randrange(3000)) if rng.random() < 0.3 else ""), False))
        size = rng.randint(12, 48)
        key = rng.randbytes(size)
        out.append((rng.choice([key.hex(), base64.b64encode(key).decode(), base64.urlsafe_b64encode(key).decode(),
                                base64.b32encode(key).decode().rstrip("=")]), True))
    return out


def vocabulary(docs: DataFrame, text: str = "text", most: int = 50_000) -> list[str]:
    """Distinct words of plain ASCII letters; of more than ``most``, a selection from the whole alphabet."""
    words = (docs.select(F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(f"({WORD})")))).alias("w"))
             .where((F.length("w") <= 60) & F.col("w").rlike(r"\A[A-Za-z]+\z")).distinct()
             .orderBy(F.xxhash64("w"), "w").limit(most))
    return [r.w for r in words.collect()]


def train_on(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = 500) -> RandomStringModel:
    """Train with the vocabulary of about ``sample_docs`` documents as ordinary identifiers."""
    return train(labelled_strings(vocabulary(bounded_sample(docs.select(key, text), key, sample_docs), text)))


def find_secrets(text: str | None, model: RandomStringModel) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text, by start, then kind; null is read as empty."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    runs = [(m.start(), m.group()) for m in STRETCH.finditer(text)]
    for at, run in runs:
        spans += [("access", at + m.start(), at + m.end()) for m in ACCESS.finditer(run)]
        spans += [("hex", at + m.start(), at + m.end()) for m in HEX.finditer(run)]
    known = Covered((a, b) for _, a, b in spans)
    for at, run in runs:
        spans += [("random", at + a, at + b) for a, b in model.uncovered(run, known, at)]
    order = {k: i for i, k in enumerate((*BASE_KINDS, "random"))}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


def scan_secrets(docs: DataFrame, model: RandomStringModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and ``spans``, an array of (kind, start, end) in code points.

    Null and empty texts have no spans, repeated rows are repeated, an empty
    table gives an empty one, and columns besides key and text are not read,
    whatever their names.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "spans": [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, model)] for t in batch["text"]]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return in_small_batches(rows).mapInPandas(scan, T.StructType([T.StructField("key", rows.schema["key"].dataType),
                                                T.StructField("spans", SPANS)])).withColumnRenamed("key", key)


def redact(text: str | None, model: RandomStringModel, mask: str = "[SECRET]") -> str | None:
    """The text with every found span replaced; overlapping spans are replaced once."""
    spans = sorted((a, b) for _, a, b in find_secrets(text, model))
    if not spans:
        return text
    out, at = [], 0
    for a, b in spans:
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, model: RandomStringModel, text: str = "text") -> DataFrame:
    """The same rows and columns with secrets masked in the text; null texts stay null."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, model), na_action="ignore")

    return in_small_batches(docs).withColumn(text, masked(F.col(text)))


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs, train_on(docs))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(join_spans(base), 256).alias("base_sha256"), join_spans(F.col("spans")).alias("spans"),
        count_kind(F.col("spans"), "random").alias("n_random"))
