"""A compressed full-text index over sequences of numbers, searched backward for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A row of bits that counts the ones before any position: the bits, and a count for every 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])
        self.ones = int(bits.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by at least the next `depth` symbols, by doubling the length compared."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    n, done = len(text), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - done)] = rank[done:]
        both = rank * (n + 2) + following
        order = np.argsort(both, kind="stable")
        changed = np.ones(n, np.int64)
        changed[1:] = both[order[1:]] != both[order[:-1]]
        rank[order] = np.cumsum(changed)
        done *= 2
        if done >= depth or rank[order[-1]] == n:
            return order


class FMIndex:
    """The Burrows-Wheeler transform of a text in a wavelet tree laid out by levels.

    Patterns of up to `depth` symbols can be searched.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        last = text[suffix_order(text, depth) - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = max(1, int(text.max()).bit_length())
        self.tree = []
        for level in reversed(range(self.levels)):
            bits = (last >> level & 1).astype(bool)
            self.tree.append(BitRanks(bits))
            last = np.concatenate([last[~bits], last[bits]])
        # where each symbol's run begins on the lowest level
        symbols, starts = np.unique(last, return_index=True)
        self.run = np.zeros(len(self.first), np.int64)
        self.run[symbols] = starts

    def _occurrences(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position of the transform."""
        for level, ranks in zip(reversed(range(self.levels)), self.tree, strict=True):
            ones = ranks.ones_before(at)
            at = np.where(symbol >> level & 1, self.size - ranks.ones + ones, at - ones)
        return at - self.run[symbol]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the suffixes [low, high) that start with a pattern to those that start with symbol + pattern."""
        both = self._occurrences(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return self.first[symbol] + both[: len(symbol)], self.first[symbol] + both[len(symbol) :]


def repeated_windows(index: FMIndex, text: np.ndarray, begin: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """Marks each position of text at which a window starts that the indexed text holds twice or more.

    Each passage [begin, end) is searched from its last window to its first. A
    search reads to the left as long as what it has read occurs twice; all
    windows that start within what was read and end with it are repeated, and
    so one search usually settles a whole passage.
    """
    found = np.zeros(len(text) + 1, np.int32)
    begin, start = begin.copy(), end - window  # start: the last window not settled yet
    open_ = np.flatnonzero(start >= begin)
    begin, start = begin[open_], start[open_]
    at, low, high = start + window, np.zeros(len(start), np.int64), np.full(len(start), index.size)
    while len(start):
        read = at > begin
        low2, high2 = index.extend(text[np.where(read, at - 1, at)], low, high)
        on = read & (high2 - low2 >= 2)
        at, low, high = np.where(on, at - 1, at), np.where(on, low2, low), np.where(on, high2, high)
        stopped = np.flatnonzero(~on)
        if len(stopped):
            hit = stopped[at[stopped] <= start[stopped]]
            np.add.at(found, at[hit], 1)
            np.add.at(found, start[hit] + 1, -1)
            start[stopped] = np.minimum(start[stopped], at[stopped]) - 1
            at[stopped], low[stopped], high[stopped] = start[stopped] + window, 0, index.size
            left = start >= begin
            if not left.all():
                begin, start, at, low, high = begin[left], start[left], at[left], low[left], high[left]
    return np.cumsum(found[:-1]) > 0
