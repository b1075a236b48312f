"""Fitted tree ensembles as flat node arrays.

Per-tree predictions (interval spreads), recursive forecasts and exact tree
SHAP values need the trees themselves.  Their size depends on the model
parameters, not on the data, so they are broadcast to the executors,
which evaluate whole Arrow batches of rows with numpy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

#: Rows predicted at a time: few enough that one value per row and tree stays in the cache.
PREDICTED_ROWS = 1024


@dataclass
class Ensemble:
    """Nodes of all trees, concatenated; ``roots[t]`` is tree t's root row."""

    feature: np.ndarray     # split feature, -1 at leaves
    threshold: np.ndarray   # go left when x[feature] <= threshold
    left: np.ndarray        # row of the left child, -1 at leaves
    right: np.ndarray
    value: np.ndarray       # node prediction
    cover: np.ndarray       # weighted training rows reaching the node
    roots: np.ndarray
    weights: np.ndarray     # per-tree weight
    average: bool           # forests average trees; boosting sums weighted trees
    max_depth: int
    n_features: int

    @property
    def n_trees(self) -> int:
        return len(self.roots)


def flat_ensemble(feature: np.ndarray, threshold: np.ndarray, value: np.ndarray, cover: np.ndarray,
                  n_features: int) -> Ensemble:
    """Averaged trees given by full levels (tree, node), in which node i has the children 2i + 1 and 2i + 2."""
    reached = np.zeros(feature.shape, bool)
    reached[:, 0] = True
    for i in range(feature.shape[1] // 2):
        reached[:, 2 * i + 1] = reached[:, 2 * i + 2] = reached[:, i] & (feature[:, i] >= 0)
    place = (np.cumsum(reached) - 1).reshape(feature.shape)
    tree, node = np.nonzero(reached)
    inner = feature[reached] >= 0
    child = lambda side: np.where(inner, place[tree, np.where(inner, 2 * node + side, 0)], -1)
    ens = Ensemble(feature[reached], threshold[reached], child(1), child(2), value[reached], cover[reached],
                   place[:, 0], np.ones(len(feature)), average=True, max_depth=0, n_features=n_features)
    ens.max_depth = _depth(ens)
    return ens


def separate_trees(ens: Ensemble) -> list[tuple]:
    """A forest as one row per tree: its number and its nodes' feature, threshold, children, value and cover."""
    return [(t, *(part.tolist() for part in parts)) for t, parts in enumerate(zip(*(
        np.split(nodes, ens.roots[1:]) for nodes in (ens.feature, ens.threshold, ens.left, ens.right, ens.value, ens.cover))))]


def joined_trees(rows: list, n_features: int) -> Ensemble:
    """The forest of these rows, which ``separate_trees`` made."""
    nodes = [np.concatenate([row[i] for row in rows]) for i in range(1, 7)]
    sizes = np.array([len(row[1]) for row in rows])
    ens = Ensemble(*nodes, np.cumsum(sizes) - sizes, np.ones(len(rows)), average=True, max_depth=0, n_features=n_features)
    ens.max_depth = _depth(ens)
    return ens


def _depth(ens: Ensemble) -> int:
    depth = 0
    frontier = ens.roots.copy()
    while len(frontier):
        inner = frontier[ens.left[frontier] >= 0]
        if len(inner) == 0:
            break
        depth += 1
        frontier = np.concatenate([ens.left[inner], ens.right[inner]])
    return depth


def reached_leaves(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches in each tree: shape (rows, trees)."""
    flat, rows = np.ascontiguousarray(x).ravel(), np.arange(len(x))[:, None] * x.shape[1]
    leaf = ens.feature < 0
    # A leaf leads to itself, so that all rows take the same number of steps.
    feature, here = np.where(leaf, 0, ens.feature), np.arange(len(leaf))
    children = np.stack((np.where(leaf, here, ens.right), np.where(leaf, here, ens.left)), axis=1).ravel()
    node = np.broadcast_to(ens.roots, (len(x), ens.n_trees))
    for _ in range(ens.max_depth):
        node = children.take(2 * node + (flat.take(feature.take(node) + rows) <= ens.threshold.take(node)))
    return node


def tree_predictions(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Each tree's prediction for each row: shape (rows, trees)."""
    return ens.value[reached_leaves(ens, x)]


def class_shares(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """The mean class shares of the leaves that each row reaches: shape (rows, classes)."""
    return np.concatenate([ens.value[reached_leaves(ens, x[start:start + PREDICTED_ROWS])].mean(axis=1)
                           for start in range(0, len(x), PREDICTED_ROWS)])


def ensemble_predict(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """The ensemble's prediction for each row."""
    out = np.empty(len(x))
    for start in range(0, len(x), PREDICTED_ROWS):
        part = slice(start, start + PREDICTED_ROWS)
        out[part] = (tree_predictions(ens, x[part]) * ens.weights).sum(axis=1)
    return out / ens.n_trees if ens.average else out


def interpolated_quantile(values: np.ndarray, q: float, axis: int = 1) -> np.ndarray:
    """Quantile interpolated linearly at position q * (n - 1) of the sorted values."""
    s = np.sort(values, axis=axis)
    n = s.shape[axis]
    pos = q * (n - 1)
    lo = int(math.floor(pos))
    hi = min(lo + 1, n - 1)
    frac = pos - lo
    return np.take(s, lo, axis=axis) + frac * (np.take(s, hi, axis=axis) - np.take(s, lo, axis=axis))


# ------------------------------------------------------------------ TreeSHAP

@dataclass
class LeafPaths:
    """Every leaf's root path, merged per feature and padded to ``width`` slots.

    For leaf L and slot i: the feature, the interval (lo, hi] a row must fall
    in to follow the path on that feature, and the product of cover ratios
    of the path's splits on it.  Empty slots are neutral (r = 1, always in).
    """

    feature: np.ndarray   # (leaves, width)
    lo: np.ndarray
    hi: np.ndarray
    ratio: np.ndarray
    value: np.ndarray     # leaf value times its tree's share of the ensemble
    width: int


def leaf_paths(ens: Ensemble) -> LeafPaths:
    leaves = []
    scale = (ens.weights / ens.n_trees) if ens.average else ens.weights
    for t, root in enumerate(ens.roots):
        stack = [(int(root), {})]
        while stack:
            node, path = stack.pop()
            f = int(ens.feature[node])
            if f < 0:
                leaves.append((path, ens.value[node] * scale[t]))
                continue
            thr = ens.threshold[node]
            parent_cover = ens.cover[node]
            for child, is_left in ((int(ens.left[node]), True), (int(ens.right[node]), False)):
                lo, hi, r = path.get(f, (-np.inf, np.inf, 1.0))
                if is_left:
                    hi = min(hi, thr)
                else:
                    lo = max(lo, thr)
                ratio = ens.cover[child] / parent_cover if parent_cover > 0 else 0.0
                new_path = dict(path)
                new_path[f] = (lo, hi, r * ratio)
                stack.append((child, new_path))
    width = max(1, max(len(p) for p, _ in leaves))
    n = len(leaves)
    feature = np.zeros((n, width), dtype=np.int64)
    lo = np.full((n, width), -np.inf)
    hi = np.full((n, width), np.inf)
    ratio = np.ones((n, width))
    value = np.zeros(n)
    for i, (path, v) in enumerate(leaves):
        value[i] = v
        for j, (f, (a, b, r)) in enumerate(sorted(path.items())):
            feature[i, j] = f
            lo[i, j] = a
            hi[i, j] = b
            ratio[i, j] = r
    return LeafPaths(feature, lo, hi, ratio, value, width)


def expected_value(paths: LeafPaths) -> float:
    """The ensemble's cover-weighted mean output: the SHAP base value."""
    return float(np.sum(paths.value * np.prod(paths.ratio, axis=1)))


def path_games(ratio: np.ndarray, value: np.ndarray) -> np.ndarray:
    """What each feature on a leaf's path contributes (leaf, pattern, slot), by which of them a row satisfies.

    Bit i of a pattern says whether the row follows the path on slot i (o = 1 or 0).
    A feature in the coalition contributes o, one outside it the cover ratio r.
    For such a product game

        phi_i = w (o_i - r_i) * integral_0^1 prod_{j != i} (r_j + t (o_j - r_j)) dt,

    because the Shapley weights k! (d - k - 1)! / d! are Beta integrals.
    The integrand is a polynomial of degree below the number of slots d, so a
    Gauss-Legendre rule with ceil(d / 2) nodes evaluates it exactly.
    """
    leaves, d = ratio.shape
    nodes, weights = np.polynomial.legendre.leggauss((d + 1) // 2)
    t = (nodes + 1.0) / 2.0
    factor = np.stack([ratio[..., None] * (1.0 - t), ratio[..., None] * (1.0 - t) + t])      # (o, leaf, slot, t)
    product = np.ones((leaves, 1, len(t)))
    for i in range(d):
        product = np.concatenate([product * f[:, i, None] for f in factor], axis=1)
    # The product without slot i is the full one divided by its factor; where that is 0, so is o - r.
    rest = np.divide(weights / 2.0, factor, out=np.zeros_like(factor), where=factor > 0)
    scale = value[:, None] * (np.array([0.0, 1.0])[:, None, None] - ratio)
    absent, present = (product @ np.swapaxes(r * k[..., None], 1, 2) for r, k in zip(rest, scale))
    return np.where(np.arange(1 << d)[:, None] >> np.arange(d) & 1, present, absent)


def shap_values(paths: LeafPaths, x: np.ndarray, n_features: int, leaf_chunk: int = 2048,
                table_cells: int = 1 << 19) -> np.ndarray:
    """Exact path-dependent tree SHAP values, shape (rows, features).

    What a leaf contributes depends only on which features of its path a row
    satisfies.  These patterns are few, so each is worked out once and looked up for all rows.
    """
    columns = np.ascontiguousarray(np.asarray(x, dtype=float).T)
    out = np.zeros((columns.shape[1], n_features))
    used = (np.isfinite(paths.lo) | np.isfinite(paths.hi)).sum(axis=1)
    for d in range(1, paths.width + 1):
        own = np.flatnonzero(used == d)
        step = max(1, min(leaf_chunk, table_cells // (n_features << d)))
        for leaves in (own[start:start + step] for start in range(0, len(own), step)):
            feature = paths.feature[leaves, :d]
            games = np.zeros((len(leaves), 1 << d, n_features))
            np.put_along_axis(games, np.broadcast_to(feature[:, None], (len(leaves), 1 << d, d)),
                              path_games(paths.ratio[leaves, :d], paths.value[leaves]), axis=2)
            ranges, which = np.unique(np.stack((feature, paths.lo[leaves, :d], paths.hi[leaves, :d]), axis=2).reshape(-1, 3),
                                      axis=0, return_inverse=True)
            inside = np.stack([(columns[int(f)] > lo) & (columns[int(f)] <= hi) for f, lo, hi in ranges]).astype(np.uint16)
            for game, slots in zip(games, which.reshape(-1, d)):
                pattern = inside[slots[0]]
                for i in range(1, d):
                    pattern = pattern | inside[slots[i]] << i
                out += game.take(pattern, axis=0)
    return out
