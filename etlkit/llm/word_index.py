"""A searchable index of word sequences: an FM-index over numbered words.

The index holds the Burrows-Wheeler transform of the words in a wavelet
matrix.  A phrase is found by backward search, one rank query per word, and
its places are read off sampled suffix positions.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by prefix doubling; suffixes must all differ."""
    n, width = len(ranks), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = ranks[width:] + 1
        key = ranks * (ranks.max() + 2) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        ranks = np.empty(n, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(steps)])
        if steps.all():
            return order
        width *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            ones = (symbols >> bit) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - ones, dtype=np.int32)]))
            symbols = symbols[np.argsort(ones, kind="stable")]

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start = np.zeros_like(before)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            one = (symbol >> bit) & 1 == 1
            before = np.where(one, zeros[-1] + before - zeros[before], zeros[before])
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
        return before - start


class WordIndex:
    """An index of a sequence of word numbers, in which 0 parts one piece of text from the next."""

    def __init__(self, words: np.ndarray):
        words = np.concatenate([[0], words, [0]]).astype(np.int64)
        gaps = words == 0
        # Gaps sort before all words and by place, so that no match runs over one.
        order = suffix_order(np.where(gaps, np.cumsum(gaps) - 1, words + gaps.sum()))
        self.last = words[order - 1]
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(words))])
        self.tree = WaveletMatrix(self.last, words.max())
        # The first word after a gap is always sampled: no walk has to cross a gap.
        self.sampled = (order % SAMPLE == 0) | (self.last == 0)
        self.sample_of = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled] - 1

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases (one a row, all of one length) occur: their row numbers and start positions."""
        which = np.flatnonzero((phrases < len(self.counts) - 1).all(axis=1))
        phrases = phrases[which]
        low, high = self.counts[phrases[:, -1]], self.counts[phrases[:, -1] + 1]
        for i in range(phrases.shape[1] - 2, -1, -1):
            alive = high > low
            which, phrases, low, high = which[alive], phrases[alive], low[alive], high[alive]
            word = phrases[:, i]
            low = self.counts[word] + self.tree.rank(word, low)
            high = self.counts[word] + self.tree.rank(word, high)
        many = np.maximum(high - low, 0)
        row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        steps = np.zeros(len(row), np.int64)
        while len(left := np.flatnonzero(~self.sampled[row])):
            word = self.last[row[left]]
            row[left] = self.counts[word] + self.tree.rank(word, row[left])
            steps[left] += 1
        return np.repeat(which, many), self.samples[self.sample_of[row]] + steps
