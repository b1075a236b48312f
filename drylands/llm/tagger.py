"""A character tagger in numpy: bidirectional LSTM emissions and CRF transitions.

Small on purpose: one-hot character classes in, a few tags out, trained on the
driver in seconds and shipped to the tasks as a few kilobytes of weights.
Arrays are laid out (step, sequence, feature).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def lstm(w: dict, side: str, x: np.ndarray, keep: bool = False):
    """Hidden states of one direction; with ``keep`` also what the gradient needs."""
    inputs, recur, bias = w[f"in_{side}"], w[f"rec_{side}"], w[f"bias_{side}"]
    size = recur.shape[0]
    h = np.zeros((x.shape[1], size), np.float32)
    c = np.zeros_like(h)
    states, saved = np.empty((*x.shape, size), np.float32), []
    for t in range(len(x)):
        z = inputs[x[t]] + h @ recur + bias
        gates, new = sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        take, forget, out = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        before = c
        c = forget * c + take * new
        squashed = np.tanh(c)
        if keep:
            saved.append((h, before, take, forget, out, new, squashed))
        h = out * squashed
        states[t] = h
    return states, saved


def lstm_gradient(w: dict, side: str, x: np.ndarray, saved: list, d_states: np.ndarray, grads: dict) -> None:
    recur = w[f"rec_{side}"]
    dh = np.zeros_like(d_states[0])
    dc = np.zeros_like(dh)
    dz_all = np.empty((*x.shape, 4 * recur.shape[0]), np.float32)
    d_recur = np.zeros_like(recur)
    for t in range(len(x) - 1, -1, -1):
        h, before, take, forget, out, new, squashed = saved[t]
        dh = dh + d_states[t]
        dc = dc + dh * out * (1 - squashed ** 2)
        dz = np.concatenate((dc * new * take * (1 - take), dc * before * forget * (1 - forget),
                             dh * squashed * out * (1 - out), dc * take * (1 - new ** 2)), 1)
        dz_all[t] = dz
        d_recur += h.T @ dz
        dh, dc = dz @ recur.T, dc * forget
    grads[f"rec_{side}"] = d_recur
    grads[f"bias_{side}"] = dz_all.sum((0, 1))
    d_in = np.zeros_like(w[f"in_{side}"])
    np.add.at(d_in, x.ravel(), dz_all.reshape(-1, dz_all.shape[-1]))
    grads[f"in_{side}"] = d_in


@dataclass
class Tagger:
    weights: dict[str, np.ndarray]

    def emissions(self, x: np.ndarray) -> np.ndarray:
        left, right = lstm(self.weights, "left", x)[0], lstm(self.weights, "right", x[::-1])[0][::-1]
        return np.concatenate((left, right), 2) @ self.weights["out"] + self.weights["out_bias"]

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tag path (step, sequence), and each step's lead, with its transition, over staying in tag 0."""
        scores, moves = self.emissions(x), self.weights["moves"]
        best, back = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(x)):
            options = best[:, :, None] + moves
            back[t] = options.argmax(1)
            best = options.max(1) + scores[t]
        path = np.empty(x.shape, np.int8)
        path[-1] = best.argmax(1)
        each = np.arange(x.shape[1])
        for t in range(len(x) - 1, 0, -1):
            path[t - 1] = back[t][each, path[t]]
        lead = np.take_along_axis(scores, path[:, :, None].astype(np.int64), 2)[:, :, 0] - scores[:, :, 0]
        lead[1:] += moves[path[:-1], path[1:]] - moves[0, 0]
        return path, lead


def loss_gradient(w: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
    """Mean negative log-likelihood of the tag paths ``y`` and its gradient."""
    left, saved_left = lstm(w, "left", x, keep=True)
    right, saved_right = lstm(w, "right", x[::-1], keep=True)
    states = np.concatenate((left, right[::-1]), 2)
    scores, moves = states @ w["out"] + w["out_bias"], w["moves"]
    steps, n = x.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    norm = log_sum(ahead[-1], 1)
    chosen = np.take_along_axis(scores, y[:, :, None], 2).sum((0, 2)) + moves[y[:-1], y[1:]].sum(0)
    d_scores = np.exp(ahead + behind - norm[:, None])
    np.put_along_axis(d_scores, y[:, :, None], np.take_along_axis(d_scores, y[:, :, None], 2) - 1, 2)
    d_moves = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :]
                     - norm[:, None, None]).sum((0, 1))
    np.subtract.at(d_moves, (y[:-1].ravel(), y[1:].ravel()), 1)
    d_scores, grads = d_scores / n, {"moves": d_moves / n}
    grads["out"] = np.tensordot(states, d_scores, ((0, 1), (0, 1)))
    grads["out_bias"] = d_scores.sum((0, 1))
    d_states, size = d_scores @ w["out"].T, left.shape[2]
    lstm_gradient(w, "left", x, saved_left, d_states[:, :, :size], grads)
    lstm_gradient(w, "right", x[::-1], saved_right, d_states[::-1, :, size:], grads)
    return float((norm - chosen).mean()), grads


def fit(x: np.ndarray, y: np.ndarray, classes: int, tags: int, hidden: int = 16, steps: int = 500,
        batch: int = 64, seed: int = 3) -> Tagger:
    """Adam on random batches; ``x`` and ``y`` hold character classes and tags, (step, sequence)."""
    rng = np.random.default_rng(seed)
    w = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for side in ("left", "right"):
        w |= {f"in_{side}": rng.normal(0, 0.3, (classes, 4 * hidden)),
              f"rec_{side}": rng.normal(0, 0.2, (hidden, 4 * hidden)), f"bias_{side}": np.zeros(4 * hidden)}
        w[f"bias_{side}"][hidden:2 * hidden] = 1
    w = {k: v.astype(np.float32) for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, x.shape[1], batch)
        _, grads = loss_gradient(w, x[:, pick], y[:, pick])
        rate = 0.02 * min(1, step / 20) * (1 - 0.95 * step / steps)
        for k, g in grads.items():
            g = np.clip(g, -1, 1)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = (w[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                    ).astype(np.float32)
    return Tagger(w)
