"""A full-text index over a sequence of symbols: count and locate phrases by backward search.

The index keeps the sequence's Burrows-Wheeler transform in a wavelet matrix,
which answers "how often does symbol c stand before row i" level by level, and
the text position of every few rows. All phrases are searched together, each
step being one array operation over all of them.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexical order, by doubling the compared length each pass."""
    rank, width, n = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1, len(symbols)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        keys = rank * (n + 2) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class FMIndex:
    """Index of ``symbols`` (integers from 0 up)."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_array(text)
        self.transform = text[order - 1]
        self.size = len(text)
        self.below = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = order % sample_every == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(self.sampled)))
        self.samples = order[self.sampled]
        self.levels = []
        level = self.transform
        for shift in reversed(range(max(1, int(text.max()).bit_length()))):
            bits = (level >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bits)))
            self.levels.append((shift, ones, len(level) - int(ones[-1])))
            level = np.concatenate((level[bits == 0], level[bits == 1]))

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the transform before each row."""
        start, end = np.zeros_like(row), row
        for shift, ones, zeros in self.levels:
            bit = ((symbol >> shift) & 1).astype(bool)
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each phrase; phrases are rows, padded with -1 on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(range(phrases.shape[1])):
            alive = np.flatnonzero((phrases[:, column] >= 0) & (low < high))
            symbol = phrases[alive, column] + 1
            known = symbol < len(self.below) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            low[alive] = self.below[symbol] + self._rank(symbol, low[alive])
            high[alive] = self.below[symbol] + self._rank(symbol, high[alive])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in the given ranges: index of its phrase, and its position in the sequence."""
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), counts)
        row = np.arange(len(phrase)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        steps = np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            symbol = self.transform[row[walking]]
            row[walking] = self.below[symbol] + self._rank(symbol, row[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return phrase, self.samples[self.sample_rank[row]] + steps
