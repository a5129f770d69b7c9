"""Minimal perfect hashing of 64-bit keys with numpy.

Keys are thrown into a bit array somewhat larger than their number. Keys that fall
alone keep their place; the others go on to a further, smaller array. The rank of a
key's bit over all arrays is its slot: n keys take the slots 0 to n - 1. A stored
fingerprint tells keys of the set from others.
"""

from __future__ import annotations

import numpy as np

_ROOM = 1.5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(keys + _STEP * np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps each of the distinct ``keys`` it was built from to its own slot."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray):
        self.sizes, self.bits, self.prints = sizes, bits, prints
        self._rank = np.cumsum(bits, dtype=np.int64) - 1

    @staticmethod
    def fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys ^ _STEP) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        rest, sizes, levels = keys.astype(np.uint64), [], []
        while len(rest):
            size = int(len(rest) * _ROOM) + 8
            at = _place(rest, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        made = cls(np.array(sizes, np.int64), bits, np.zeros(len(keys), np.uint32))
        made.prints[made._slots(keys)] = cls.fingerprint(keys.astype(np.uint64))
        return made

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        slots, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + _place(keys[open_], level, size)
            hit = self.bits[at]
            slots[open_[hit]] = self._rank[at[hit]]
            open_, base = open_[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where the fingerprint shows that it isn't in the set."""
        slots = self._slots(keys)
        if not len(self.prints):
            return slots
        return np.where(self.prints[slots] == self.fingerprint(keys.astype(np.uint64)), slots, -1)
