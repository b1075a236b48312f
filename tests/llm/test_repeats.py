"""Runs of repeated words against a search that compares every word with those before it."""

import random

import numpy as np

from drylands.llm.grammar import agreement, compress
from drylands.llm.repeats import find_runs, runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for i, alike in enumerate(same):
            if not alike:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, words):
    out = [rng.choice(words) for _ in range(rng.choice([0, 3, 11, 12, 30, 90]))]
    for _ in range(rng.randrange(3)):
        at, period = rng.randrange(len(out) + 1), rng.randint(1, 15)
        out[at:at] = (out[at:at + period] or [words[0]]) * rng.randint(1, 6)
    return out


def test_runs_match_plain_search():
    rng = random.Random(1)
    for _ in range(120):
        texts = [repetitive(rng, range(rng.choice([1, 2, 5, 60]))) for _ in range(4)]
        for least in (2, 12):
            got = runs([np.array(t, np.int64) for t in texts], least)
            assert [tuple(r) for r in got.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t, least)]


def test_grammar_measures_agreement():
    rng = np.random.default_rng(2)
    symbols = np.append(np.tile(rng.integers(0, 3, 40), 6), 9)
    symbols[100] = 8
    a, b = np.triu_indices(len(symbols), 1)
    want = [next(k for k in range(len(symbols)) if symbols[i + k] != symbols[j + k]) for i, j in zip(a, b, strict=True)]
    assert agreement(compress(symbols), a, b).tolist() == want


def test_collapsed_documents(spark):
    rng = random.Random(5)
    texts = ["\n".join(repetitive(rng, ["ä", "b", "c d"])) for _ in range(60)]  # only ASCII white space parts words
    rows = [*enumerate(texts), (0, texts[0]), (None, "x " * 5000), (98, None), (99, " \t")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = find_runs(docs).collect()
    want = []
    for i, text in rows:
        words = text.replace("\n", " ").replace("\t", " ").strip(" ").split(" ") if (text or "").strip(" \t") else []
        found = [(0, 5000, 1)] if i is None else plain_runs(words)
        again = {k for s, n, p in found for k in range(s + p, s + n)}
        want.append((i, found, " ".join(w for k, w in enumerate(words) if k not in again)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=repr) == sorted(want, key=repr)
    assert find_runs(docs.limit(0)).count() == 0
