"""A run-length grammar of a sequence, and how far two places in it agree.

Recompression turns a sequence into a grammar in rounds.  One round replaces
every block of equal symbols by a new symbol, the next every pair of an opening
and a closing symbol.  Which pairs are replaced depends on the symbols alone, so
equal stretches are compressed alike, and two places can be compared by whole
grammar symbols: a comparison takes steps in the number of rounds, not in the
length of the match.  All comparisons asked for are made at once, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Round:
    """The symbols before a round, and how those after it cover them."""

    symbols: np.ndarray
    parent: np.ndarray  # of each symbol: the place of the symbol that covers it
    first: np.ndarray  # of each covering symbol, and of one past the last: the first place it covers
    closing: np.ndarray | None  # of each symbol, in rounds of pairs: whether it can only end a pair

    def mirrored(self) -> Round:
        """The same round over the sequence read backwards."""
        return Round(self.symbols[::-1], len(self.first) - 2 - self.parent[::-1], len(self.symbols) - self.first[::-1],
                     None if self.closing is None else ~self.closing[::-1])


def closing_symbols(symbols: np.ndarray, seed: int) -> np.ndarray:
    """Part the alphabet in two at random, the way round that gives more pairs."""
    odd = np.random.default_rng(seed).integers(1 << 61, 1 << 62) | 1
    closing = ((symbols + 1) * odd >> 40 & 1).astype(bool)
    pairs, reverse = np.count_nonzero(~closing[:-1] & closing[1:]), np.count_nonzero(closing[:-1] & ~closing[1:])
    return closing if pairs >= reverse else ~closing


def compress(symbols: np.ndarray) -> list[Round]:
    """The rounds that take ``symbols``, numbered from 0, to a single one."""
    rounds, names = [], int(symbols.max(initial=0)) + 1
    while len(symbols) > 1:
        starts = np.ones(len(symbols), bool)
        closing = closing_symbols(symbols, len(rounds)) if len(rounds) % 2 else None
        if closing is None:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            starts[1:] = closing[:-1] | ~closing[1:]
        first = np.flatnonzero(starts)
        rounds.append(Round(symbols, np.cumsum(starts) - 1, np.append(first, len(symbols)), closing))
        above = symbols[first]
        joined = np.flatnonzero(np.diff(rounds[-1].first) > 1)
        second = np.diff(rounds[-1].first)[joined] if closing is None else symbols[first[joined] + 1]
        codes, seen = pd.factorize(above[joined] * (int(second.max(initial=0)) + 1) + second)
        above[joined] = names + codes
        names += len(seen)
        symbols = above
    return rounds


def agreement(rounds: list[Round], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each ``a`` on equal those from ``b`` on.

    The places of a pair differ, and the last symbol of the sequence occurs once.
    """
    start, found, query, stopped = a, np.zeros(len(a), np.int64), np.arange(len(a)), []
    for r in rounds:  # upwards while both places go on with equal symbols
        same = r.symbols[a] == r.symbols[b]
        ended = [(query[~same], a[~same], b[~same])]
        query, a, b = query[same], a[same], b[same]
        up_a, up_b = r.parent[a], r.parent[b]
        if r.closing is None:
            rest_a, rest_b = r.first[up_a + 1] - a, r.first[up_b + 1] - b
            whole, step = rest_a == rest_b, np.minimum(rest_a, rest_b)
            ended.append((query[~whole], (a + step)[~whole], (b + step)[~whole]))
            query, a, b = query[whole], up_a[whole] + 1, up_b[whole] + 1
        else:
            a, b = up_a + r.closing[a], up_b + r.closing[b]
        stopped.append([np.concatenate(x) for x in zip(*ended, strict=True)])
        if not len(query):
            break
    query, a, b = (np.empty(0, np.int64) for _ in range(3))
    for r, ended in zip(rounds[len(stopped) - 1::-1], stopped[::-1], strict=True):  # down into the symbols that differ
        at_a, at_b = r.first[a], r.first[b]
        same = r.symbols[at_a] == r.symbols[at_b]
        step = same if r.closing is not None else same * np.minimum(r.first[a + 1] - at_a, r.first[b + 1] - at_b)
        query, a, b = (np.concatenate(x) for x in zip((query, at_a + step, at_b + step), ended, strict=True))
    found[query] = a - start[query]
    return found
