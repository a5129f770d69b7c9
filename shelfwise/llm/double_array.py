"""A trie of whole numbers in two arrays, filled and walked many steps at once with numpy.

The child of node s by the number c stands at BASE[s] + c, and CHECK there holds s. Nodes
with several children look for a base that leaves all their places free; nodes with one
child then fill the gaps, as their base can be chosen for any place.
"""

from __future__ import annotations

import numpy as np

ROOT = 0
_TRIES = 256


class DoubleArrayTrie:
    """``base`` and ``check`` by node; node 0 is the root and -1 in ``check`` marks a free place."""

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)  # the root is its own parent
        self._end = 1  # nothing stands here or beyond
        self._gaps = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return self._end

    def _reach(self, size: int) -> None:
        """Make room for nodes below ``size``."""
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])
        self._end = max(self._end, size)

    def _base_for(self, numbers: np.ndarray) -> int:
        """A base that leaves the places of ascending ``numbers`` free: among the first gaps, or at the end."""
        bases = self._gaps[:_TRIES] - numbers[0]
        places = bases[:, None] + numbers
        inside = places < self._end
        free = (~inside | (self.check[np.where(inside, places, 0)] < 0)).all(1)
        return int(bases[np.argmax(free)]) if free.any() else self._end - int(numbers[0])

    def add(self, parents: np.ndarray, numbers: np.ndarray) -> None:
        """Give childless nodes their children: distinct pairs, ascending by parent, then number."""
        if not len(parents):
            return
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        count = np.diff(np.append(first, len(parents)))
        for k in np.flatnonzero(count > 1)[np.argsort(-count[count > 1], kind="stable")].tolist():
            own = numbers[first[k] : first[k] + count[k]]
            base, end = self._base_for(own), self._end
            self._reach(base + int(own[-1]) + 1)
            self.base[parents[first[k]]] = base
            self.check[base + own] = parents[first[k]]
            gaps = np.concatenate([self._gaps, np.arange(end, self._end)])
            self._gaps = gaps[self.check[gaps] < 0]
        single = first[count == 1]
        places = self._gaps[: len(single)]
        self._gaps = self._gaps[len(single) :]
        end = self._end
        self._reach(end + len(single) - len(places))
        places = np.concatenate([places, np.arange(end, self._end)])
        self.base[parents[single]] = places - numbers[single]
        self.check[places] = parents[single]

    def step(self, nodes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The child of each node by its number, or -1 where there is none."""
        places = self.base[nodes] + numbers
        inside = (places > ROOT) & (places < self._end)
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes), places, -1)
