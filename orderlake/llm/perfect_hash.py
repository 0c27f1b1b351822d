"""A minimal perfect hash over 128-bit digests held as two 64-bit columns.

Each level is a bit array. A digest that is alone at its place takes the place;
the others go on to the next level. The index of a digest is the number of
places taken before its own.
"""

from __future__ import annotations

import numpy as np

SPACE = 1.5  # places a level has for each digest that reaches it


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (high ^ (low * np.uint64(0x9E3779B97F4A7C15))) + np.uint64(level + 1) * np.uint64(0xD1B54A32D192ED03)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return (x % np.uint64(size)).astype(np.int64)


class PerfectHash:
    def __init__(self, levels: list[np.ndarray]):
        """``levels`` hold one boolean for each place."""
        self.levels = levels
        self.ranks, before = [], 0
        for taken in levels:
            rank = np.cumsum(taken, dtype=np.int64) - 1 + before
            before += int(taken.sum())
            self.ranks.append(rank)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """For distinct digests."""
        levels = []
        while len(high):
            size = max(64, int(SPACE * len(high)))
            place = _place(high, low, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            high, low = high[~alone[place]], low[~alone[place]]
        return cls(levels)

    def index(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Index of each digest; of one that was not built in, any index or -1."""
        out = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, (taken, rank) in enumerate(zip(self.levels, self.ranks)):
            place = _place(high[left], low[left], level, len(taken))
            found = taken[place]
            out[left[found]] = rank[place[found]]
            left = left[~found]
        return out

    def dump(self) -> tuple[bytes, bytes]:
        """Bits of all levels, and their sizes."""
        sizes = np.array([len(x) for x in self.levels], np.int64)
        bits = np.packbits(np.concatenate(self.levels)) if self.levels else np.zeros(0, np.uint8)
        return bits.tobytes(), sizes.tobytes()

    @classmethod
    def load(cls, bits: bytes, sizes: bytes) -> PerfectHash:
        lengths = np.frombuffer(sizes, np.int64)
        flat = np.unpackbits(np.frombuffer(bits, np.uint8))[: lengths.sum()].astype(bool)
        return cls(np.split(flat, np.cumsum(lengths)[:-1]) if len(lengths) else [])
