"""A compressed full-text index over sequences of words.

The Burrows-Wheeler transform of the sequences is kept in a wavelet tree of
packed bits, and patterns are found by backward search, many at a time.
"""

from __future__ import annotations

import numpy as np

_LOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _Bits:
    """A packed bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words)
        self.before = np.append(0, np.cumsum(counts, dtype=np.int64)[:-1])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & _LOW[at & 63])


class WordIndex:
    """Finds runs of up to ``depth`` words in a text of word hashes.

    ``breaks`` are the places of the text where a sequence ends; no run reaches
    over them.
    """

    def __init__(self, words: np.ndarray, breaks: np.ndarray, depth: int):
        # symbol 0 separates the sequences, each separator being a word of its own
        self.vocabulary, symbols = np.unique(words, return_inverse=True)
        text = np.insert(symbols.astype(np.int64) + 1, breaks, 0)
        n = len(text)
        rank, step = text, 1
        order = np.argsort(rank, kind="stable")
        while step <= depth:
            later = np.zeros(n, np.int64)
            later[:-step] = rank[step:]
            key = rank * (n + 1) + later
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
            step *= 2
        self.suffixes = order
        last = text[order - 1]
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=len(self.vocabulary) + 1)))
        self.levels = []
        origin = np.zeros(len(self.vocabulary) + 1, np.int64)
        names = np.arange(len(origin))
        for bit in reversed(range(int(len(self.vocabulary)).bit_length())):
            high = (last >> bit & 1).astype(np.uint8)
            level = _Bits(high)
            zeros = n - int(high.sum())
            self.levels.append((bit, level, zeros))
            origin = self._down(bit, level, zeros, names, origin)
            last = np.concatenate([last[high == 0], last[high == 1]])
        self.origin = origin

    @staticmethod
    def _down(bit: int, level: _Bits, zeros: int, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = level.rank(at)
        return np.where(symbols >> bit & 1, zeros + ones, at - ones)

    def _extend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``at`` go when ``symbols`` are put in front."""
        for bit, level, zeros in self.levels:
            at = self._down(bit, level, zeros, symbols, at)
        return self.first[symbols] + at - self.origin[symbols]

    def matches(self, words: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
        """Matching statistics of a text of word hashes at the given ends.

        Returns, for each end, how many words before it (``longest`` at most)
        stand in the index in this order, and the range of suffixes that begin
        with them.
        """
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[place] == words, place + 1, -1)
        length = np.zeros(len(ends), np.int64)
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), len(self.suffixes))
        alive = np.arange(len(ends))
        for k in range(1, longest + 1):
            at = ends[alive] - k
            alive, at = alive[at >= 0], at[at >= 0]
            known = symbols[at] > 0
            alive, at = alive[known], at[known]
            a, b = self._extend(symbols[at], low[alive]), self._extend(symbols[at], high[alive])
            found = a < b
            alive = alive[found]
            low[alive], high[alive], length[alive] = a[found], b[found], k
        return length, low, high
