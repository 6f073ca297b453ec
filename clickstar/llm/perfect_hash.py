"""A minimal perfect hash over known 128-bit keys, built and probed in bulk with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    step = np.uint64((level + 1) * int(_ODD[0]) & (1 << 64) - 1)
    x = (high + step) * _ODD[1] ^ low
    x = (x ^ x >> np.uint64(31)) * _ODD[2]
    return x ^ x >> np.uint64(29)


class PerfectHash(NamedTuple):
    """Levels of bits.  A key belongs to the first level where its bit is set, and its number is the count of bits before."""

    words: np.ndarray  # the bits, 64 to a word
    ranks: np.ndarray  # bits set before each word
    starts: np.ndarray  # first word of each level, and the end

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """``high`` and ``low`` are the halves of distinct keys (unsigned 64-bit)."""
        levels, starts = [], [0]
        while len(high):
            size = 2 * len(high) + 63 >> 6
            slot = (_mixed(high, low, len(levels)) % np.uint64(64 * size)).astype(np.int64)
            alone = np.bincount(slot, minlength=64 * size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            starts.append(starts[-1] + size)
            high, low = high[~alone[slot]], low[~alone[slot]]
        words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        return cls(words, ranks, np.array(starts))

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key, from 0 without gaps; other keys get any number or -1."""
        out = np.full(len(high), -1, np.int64)
        todo = np.arange(len(high))
        for level, (a, b) in enumerate(zip(self.starts, self.starts[1:])):
            slot = (_mixed(high[todo], low[todo], level) % np.uint64(64 * (b - a))).astype(np.int64)
            word, bit = self.words[a + (slot >> 6)], (slot & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[todo[here]] = (self.ranks[a + (slot >> 6)] + below)[here]
            todo = todo[~here]
        return out
