"""Centroid clustering against a plain version of the same rounds."""

import numpy as np

from drylands.llm.centroids import cluster_vectors, nearest, squared


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = np.repeat(rng.normal(size=(5, 6)), 60, 0) + rng.normal(size=(300, 6)) * 0.05
    rows[40:60] = rows[40]  # repeated vectors
    table = [(i, v.tolist(), 1) for i, v in enumerate(rows)] + [(7, rows[7].tolist(), 1), (None, rows[8].tolist(), 1)]
    odd = [(900, None, 0), (901, [float("nan")] * 6, 0), (902, [None] * 6, 0), (903, [1.0], 0), (904, [float("inf")] * 6, 0)]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, cluster int")
    whole = np.floor(1024 * np.array([v for _, v, _ in table])).astype(np.int64)
    centroids = whole[:4]  # two of them in one true cluster
    for _ in range(6):
        label = ((whole[:, None] - centroids) ** 2).sum(2).argmin(1)
        last, centroids = centroids, np.array([whole[label == j].sum(0) // max(1, (label == j).sum())
                                               if (label == j).any() else c for j, c in enumerate(centroids)])
    distance = ((whole - last[label]) ** 2).sum(1)
    got = cluster_vectors(df, order=lambda key: key, k=4, rounds=5, size=6).collect()
    want = {(table[i][0], int(label[i]), int(distance[i]), int(distance[label == label[i]].sum()), int(distance.sum()),
             tuple(last[label[i]].tolist())) for i in range(len(table))}
    assert len(got) == len(table) and {(*r[:5], tuple(r.centroid)) for r in got} == want
    assert cluster_vectors(df.limit(0), size=6).count() == 0
    assert {r.distance for r in cluster_vectors(df.where("vec_id < 3"), size=6).collect()} == {0}


def test_pivots_spare_distances_and_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(4)
    centres = rng.integers(-5000, 5000, (20, 16))
    rows = np.repeat(centres, 50, 0) + rng.integers(-40, 40, (1000, 16))
    pivots = centres[:8]
    to_pivots = np.sqrt([squared(rows, p) for p in pivots]).T
    label, distance, taken = nearest(rows, to_pivots, np.concatenate((centres, centres)), pivots)
    assert (label == np.repeat(np.arange(20), 50)).all() and (distance == squared(rows, centres[label])).all()
    assert taken < 4 * len(rows)  # of 40 each
