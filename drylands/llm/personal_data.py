"""Find personal data in texts: exact patterns plus a trained character tagger.

Patterns decide the well-formed cases.  A character-level bidirectional LSTM
with CRF transitions adds what is written unusually (``name at host dot com``,
a card number with a wrong digit).  It reads overlapping windows; their spans
are reconciled over the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drylands.llm import tagger
from drylands.llm.common import Covered, bounded_sample, count_kind, in_small_batches, join_spans, read_table
from drylands.llm.secrets import SPANS

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Stretches from a digit or plus on; every ip, card and phone match lies in one.
NUMERIC = re.compile(r"[0-9+][0-9\x20().+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WINDOW, STRIDE = 96, 48
#: Signs spelt out, as in ``name at host dot com`` or ``name[at]host.com``, and dots inside names.
SPELT = re.compile(r"(?<![^\W\d_])(?:(at)|dot)(?![^\W\d_])|(?<=[^\W_])\.(?=[^\W\d_])", re.IGNORECASE)
#: What every address has: a name, an at sign or the word, and a host with a dot or the word.
ADDRESS = re.compile(r"[^@]*?[^\s@](?:\s*@\s*|[\W_]+at[\W_]+)[^\s@]+?(?:\.|[\W_]+dot[\W_]+)[^\W_]", re.IGNORECASE)
REST_OF_WORD = re.compile(r"\S{0,64}")
#: Character classes: lower, upper, digit, space, other white space, non-ASCII, then these signs, then the rest,
#: then the letters of the word "at", then the word "dot" and dots inside names.  These would otherwise look like
#: any short word or the end of a sentence.
SIGNS = "@.-+()_%,:/[]"
CLASSES = np.full(128, 6 + len(SIGNS))
for _c in range(128):
    _s = chr(_c)
    CLASSES[_c] = (0 if _s.islower() else 1 if _s.isupper() else 2 if _s.isdigit() else 3 if _s == " " else
                   4 if _s.isspace() else 6 + SIGNS.index(_s) if _s in SIGNS else 6 + len(SIGNS))
AT_CLASS, DOT_CLASS = 7 + len(SIGNS), 8 + len(SIGNS)
N_CLASSES, N_TAGS = 9 + len(SIGNS), 2 * len(KINDS) + 1


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed personal data as (kind, start, end), by kind as listed, then start."""
    found: dict[str, list] = {k: [] for k in KINDS}
    at, floor = text.find("@"), 0
    while at >= 0:
        head = text[floor:at]
        size = len(head) - len(head.rstrip(LOCAL_PART))
        tail = size and DOMAIN.match(text, at + 1)
        if tail:
            found["email"].append(("email", at - size, tail.end()))
        floor = tail.end() if tail else at + 1
        at = text.find("@", floor)
    for run in NUMERIC.finditer(text):
        part, base = run.group(), run.start()
        if len(part) < 7:
            continue
        for m in IP.finditer(part):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
                found["ip"].append(("ip", base + m.start(), base + m.end()))
        for m in CARD.finditer(part):
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(("card", base + m.start(), base + m.end()))
        for m in PHONE.finditer(part):
            if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                found["phone"].append(("phone", base + m.start(), base + m.end()))
    return [s for k in KINDS for s in found[k]]


def classes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.where(codes < 128, CLASSES[np.minimum(codes, 127)], 5).astype(np.int8)
    for m in SPELT.finditer(text):
        classes[m.start():m.end()] = AT_CLASS if m[1] else DOT_CLASS
    return classes


def invented(rng: random.Random, kind: str) -> str:
    """An invented item of personal data, in one of several spellings."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9)))
    if kind == "email":
        user = name() + rng.choice(["", rng.choice(["", ".", "_", "-"]) + (digits(2) if rng.random() < 0.5 else name())])
        host = rng.choice(["", "", "mail" + digits(1) + ".", name() + ".", name() + "-"]) + name()
        sign = rng.choice(["@", "@", " @ ", " at ", " at ", "[at]", " [at] ", "(at)", " (at) "])
        dot = rng.choice([".", ".", " dot "]) if "at" in sign else "."
        return user + sign + host + dot + rng.choice(["com", "org", "net", "de"])
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        mark = rng.choice(["", "", " ", "-"])
        return mark.join(digits(4) for _ in range(4))
    return rng.choice([f"+{rng.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}",
                       f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}"])


def labelled_windows(contexts: list[str], n: int = 8000, seed: int = 5) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows of text with invented personal data, or harmless numbers, at known places.

    Returns character classes and tags, both (step, window), and the texts.
    Tag 0 is ordinary text; 2k + 1 begins and 2k + 2 continues a span of kind k.
    """
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9)))
    contexts = [c for c in contexts if len(c) > 2 * WINDOW] or ["some plain words without any numbers in them " * 8]
    x, y, texts = np.empty((WINDOW, n), np.int64), np.zeros((WINDOW, n), np.int64), []
    harmless = [lambda: str(rng.randrange(3000)), lambda: f"{rng.randrange(20)}.{rng.randrange(20)}",
                lambda: f"v{rng.randrange(9)}.{rng.randrange(20)}.{rng.randrange(20)}", lambda: rng.randbytes(20).hex(),
                lambda: f"{rng.randrange(1900, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
                lambda: f"{rng.randrange(10 ** 6):,}", lambda: "@" + rng.choice("abcdef") * 4, lambda: "at",
                lambda: f"{word()} at {word()} {word()}", lambda: f"{word()} at {word()}. {word().capitalize()}"]
    for i in range(n):
        source = rng.choice(contexts)
        cut = rng.randrange(len(source) - WINDOW)
        text, place = source[cut:cut + WINDOW], rng.randrange(0, WINDOW)
        kind = rng.randrange(6)
        item = invented(rng, KINDS[kind]) if kind < len(KINDS) else rng.choice(harmless)()
        left, right = rng.choice([(" ", " "), (" ", " "), (" ", ". "), ("\n", "\n"), (".", " "), (" ", "### ")])
        text = (text[:place] + left + item + right + text[place:])[:WINDOW]
        start, end = place + len(left), min(place + len(left) + len(item), WINDOW)
        x[:, i] = classes_of(text)
        if kind < len(KINDS) and start < WINDOW:
            y[start:end, i] = 2 * kind + 2
            y[start, i] = 2 * kind + 1
        texts.append(text)
    return x, y, texts


def train_on(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = 300,
             steps: int = 500, context: int = 4000) -> tagger.Tagger:
    """Train on the first ``context`` characters of about ``sample_docs`` documents, with labelled spans put in.

    What the patterns already recognise is cut out of the contexts first, so
    no real item stands there without its label.
    """
    texts = [r[0] for r in bounded_sample(docs.select(key, text), key, sample_docs)
             .select(F.substring(text, 1, context)).where(f"`{text}` is not null").collect()]
    plain = [re.sub(r"\S*[0-9@]\S*", "", t) for t in texts]
    x, y, _ = labelled_windows(plain)
    return tagger.fit(x, y, N_CLASSES, N_TAGS, steps=steps)


def tagged_spans(texts: list[str], model: tagger.Tagger, least: float = 2.0, batch: int = 1024) -> list[list]:
    """The tagger's spans (kind, start, end) in each text, disjoint, by start.

    Every kind contains a digit or an at sign (or its spelling ``at``), so only
    windows with one are read.  A span's log-odds against ordinary text must
    reach ``least``.  Of spans that overlap, found by neighbouring windows, the
    one with the largest log-odds stays; a span cut off by its window's edge
    gives way to the neighbour that sees it whole.
    """
    places, rows = [], []
    for i, text in enumerate(texts):
        marks = {m.start() // STRIDE for m in re.finditer(r"[0-9@]", text)}
        marks |= {m.start() // STRIDE for m in SPELT.finditer(text) if m[1]}
        if not marks:
            continue
        codes = classes_of(text)
        for begin in sorted({max(0, w + d) * STRIDE for w in marks for d in (-1, 0)}):
            window = codes[begin:begin + WINDOW]
            places.append((i, begin, len(window), len(text)))
            rows.append(np.pad(window, (0, WINDOW - len(window)), constant_values=3))
    found: list[list] = [[] for _ in texts]
    for at in range(0, len(rows), batch):
        path, lead = model.decode(np.stack(rows[at:at + batch], 1))
        for j in np.flatnonzero(path.any(0)):
            i, begin, size, whole = places[at + j]
            tags, leads, k = path[:size, j], lead[:size, j], 0
            while k < size:
                if not tags[k]:
                    k += 1
                    continue
                kind, start = (int(tags[k]) - 1) // 2, k
                k += 1
                while k < size and tags[k] == 2 * kind + 2:
                    k += 1
                cut = start == 0 and begin > 0 or k == size and begin + size < whole
                # The step back to ordinary text belongs to the span.
                score = float(leads[start:k + (k < size and not tags[k])].sum()) * (0.5 if cut else 1)
                if k - start < 7 or score < least * (0.5 if cut else 1):
                    continue
                word_end = REST_OF_WORD.match(texts[i], begin + k).end()
                if KINDS[kind] != "email" or ADDRESS.match(texts[i], begin + start, word_end):
                    found[i].append((score, KINDS[kind], begin + start, begin + k))
    out = []
    for spans in found:
        kept = Covered()
        out.append(sorted(((kind, a, b) for _, kind, a, b in sorted(spans, key=lambda s: (-s[0], s[2])) if kept.add(a, b)),
                          key=lambda s: s[1]))
    return out


def find_personal_data(texts: list[str], model: tagger.Tagger) -> list[tuple[list, list]]:
    """For each text its pattern spans and the tagger's additions, which overlap none of them."""
    out = []
    for text, extra in zip(texts, tagged_spans(texts, model), strict=True):
        base = pattern_spans(text)
        covered = Covered((a, b) for _, a, b in base)
        out.append((base, [s for s in extra if not covered.within(s[1], s[2])]))
    return out


def scan_personal_data(docs: DataFrame, model: tagger.Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``found`` by pattern and ``added`` by the tagger.

    Both are arrays of (kind, start, end) in code points, by kind, then start.
    Null and empty texts have none, repeated rows are repeated, an empty table
    gives an empty one, and other columns are not read, whatever their names.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in sorted(
            spans, key=lambda s: (KINDS.index(s[0]), s[1]))]
        for batch in batches:
            spans = find_personal_data([t or "" for t in batch["text"]], model)
            yield pd.DataFrame({"key": batch["key"], "found": [as_rows(b) for b, _ in spans],
                                "added": [as_rows(e) for _, e in spans]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return in_small_batches(rows).mapInPandas(scan, T.StructType([
        T.StructField("key", rows.schema["key"].dataType), T.StructField("found", SPANS),
        T.StructField("added", SPANS)])).withColumnRenamed("key", key)


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    of = lambda kind: F.filter(F.concat("found", "added"), lambda s: s["kind"] == kind)
    ordered = F.flatten(F.array(*[F.array_sort(of(k)) for k in KINDS]))
    return scan_personal_data(docs, train_on(docs)).select(
        "doc_id", *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(join_spans(F.col("found")), 256).alias("base_sha256"), join_spans(ordered).alias("spans"),
        F.size("added").cast("long").alias("n_added"))
