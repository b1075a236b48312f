"""Near copies, packing, mixing, quality and vector searches against brute force or exact round trips."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from drylands.llm import ann_search, exact_topk, mixing, ngram_join, packing, quality


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similarity_groups_match_brute_force(spark):
    rng, rows = random.Random(4), []
    for family in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 5, 9, 12, 30, 120]))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
            rows.append((len(rows), " ".join(words).upper() if rng.random() < 0.3 else "\t".join(words), family))
    rows += [(900, None, 0), (901, "", 0), (902, " \n", 0), (3, rows[3][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    sets = {i: shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = ngram_join.similarity_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), find(i)) for i, s in sets.items()}
    kept = ngram_join.without_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {find(i) for i in sets}


def test_fast_tokeniser_agrees_and_packing_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encoder = packing.Encoder(path)
    texts = ["don't  stop\t \n\n now", " a b ñandú ½ _x_", "日本語 𝔘", "<|endoftext|> x", "", "word " * 3000, "x\x1cy\x85z"]
    assert [encoder.encode(t) for t in texts] == [encoder.exact(t) for t in texts]
    rows = [(i, t) for i, t in enumerate(texts * 9)] + [(99, None), (1, texts[1])]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), keep_ids=True).toPandas()
    for i in (0, 3, 5):
        own = got[got.doc_id == i].sort_values("start")
        assert b"".join(own.ids) == encoder.exact(texts[i]) + bytes(4)
    got = got.sort_values(["sequence_id", "offset"])
    ends = (got.offset + got.length).groupby(got.sequence_id).max()
    assert (got.groupby("sequence_id").length.sum() == ends).all() and ends.max() <= 1024
    assert got.length.sum() == sum(len(encoder.exact(t or "")) // 4 + 1 for _, t in rows)


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    histogram = {int(n): int(c) for n, c in zip(rng.integers(1, 1024, 300), rng.integers(1, 90, 300), strict=True)}
    used = defaultdict(int)
    for n, pieces in packing.plan(histogram):
        assert sum(k * v for k, v in pieces.items()) <= 1024
        for length, each in pieces.items():
            used[length] += n * each
    assert dict(used) == histogram


def test_plan_leaves_little_padding():
    # Remainders of documents whose lengths are spread as those of web texts are.
    lengths = np.random.default_rng(2).lognormal(6.5, 1, 20_000).astype(int) % 1024
    sizes, counts = np.unique(lengths[lengths > 0], return_counts=True)
    windows = sum(n for n, _ in packing.plan(dict(zip(sizes.tolist(), counts.tolist(), strict=True))))
    assert windows * 1024 < 1.01 * lengths.sum()


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(400)), rng.choice(["a", "b", "c", None])) for i in range(400)]
    rows += [(500, None, "a"), (501, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(docs).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    by = got.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(by.taken - by.target) < 200).all()
    assert by.target.sum() == pytest.approx(1.5 * got["size"].sum())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == got.taken.sum()
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_permutation_is_one(spark):
    n = 1000
    drawn = spark.range(n).select(mixing.permuted(*map(mixing.F.expr, ("id", f"{n}L")), mixing.F.lit(3)).alias("x"))
    assert sorted(r.x for r in drawn.collect()) == list(range(n))


def test_quality_held_out(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(60))
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), f"s{i % 5}", "en") for i in range(300)]
    rows += [(900, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    model = quality.train_on(docs, labels)
    got = {r.doc_id: r.keep for r in quality.judge_quality(docs, model).collect()}
    assert len(got) == 301 and all(got[i] == bool(i % 3) for i in range(150, 300))
    kept = quality.good_documents(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, keep in got.items() if keep}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(600, 24))
    rows[100:140] = rows[100]  # ties
    table = [(i, v.tolist(), 0) for i, v in enumerate(rows)]
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] * 24, 0), (903, [None] * 24, 0), (904, [1.0], 0)]
    return rows, spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, rank int")


def best(scores, k):
    return np.lexsort((np.arange(len(scores)), -scores))[:k].tolist()


def test_exact_top_k(vectors):
    rows, table = vectors
    whole = np.floor(1024 * rows).astype(np.int64)
    got = defaultdict(list)
    for r in sorted(exact_topk.top_k(table, table.where("vec_id % 50 = 0 and vec_id < 900")).collect()):
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        order = [i for i in best(scores, 11) if i != q][:10]
        assert got[q] == [(i, scores[i]) for i in order]
    assert exact_topk.top_k(table.where("vec_id < 4"), table.where("vec_id = 0")).count() == 3


def test_neighbours_recall(vectors):
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    got = ann_search.neighbours(table, table.where("vec_id % 20 = 0 and vec_id < 900")).collect()
    true = {(q, i) for q in range(0, 600, 20) for i in [j for j in best(unit @ unit[q], 6 + 40) if j != q][:5]}
    assert len(got) == 150 and len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-9 for r in got)
    assert ann_search.neighbours(table.limit(0), table).count() == 0


def test_repeated_rows_are_mixed_one_by_one(spark):
    rows = [(1, "a b c", "s", 1)] * 30 + [(1, "a b c", "s", 2)] * 30 + [(None, "a b c", "s", 3)] * 30 + [(2, "x", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    taken = mixing.mix_report(docs).toPandas().taken.sum()
    mixed = mixing.mix_documents(docs).toPandas()
    assert sum(len(t.split()) for t in mixed.text) == taken > 270 and set(mixed.n) >= {1, 2, 3}


def test_vectors_of_mixed_lengths_are_searched(spark):
    rng = np.random.default_rng(9)
    rows = [rng.normal(size=n) for n in [8] * 40 + [5] * 60]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id in (3, 50, 70)")  # mostly of the shorter kind
    padded = np.array([np.pad(v, (0, 8 - len(v))) for v in rows])
    whole, unit = np.floor(1024 * padded), padded / np.linalg.norm(padded, axis=1, keepdims=True)
    for found, values in ((exact_topk.top_k(table, queries), whole), (ann_search.neighbours(table, queries, k=10), unit)):
        got = defaultdict(list)
        for r in sorted(found.collect()):
            got[r.query_id].append(r.vec_id)
        for q in (3, 50, 70):
            want = [i for i in best(values @ values[q], 11) if i != q][:10]
            assert len(set(want) & set(got[q])) >= (10 if values is whole else 8)
