"""Compressed sets of positions with fast rank and select.

Positions are kept in containers of 65,536.  Each container takes the smallest of three forms: a sorted array, a
bitmap with counts per word, or runs.  Cumulative cardinalities lead from a rank to its container.
"""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16


class ArrayContainer:
    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.places[ranks].astype(np.int64)

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, places)


class RunContainer:
    def __init__(self, first: np.ndarray, lengths: np.ndarray):
        self.first, self.before = first, np.cumsum(lengths) - lengths
        self.lengths = lengths

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.first[run] + ranks - self.before[run]

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.first, places, "right") - 1
        return np.where(run < 0, 0, self.before[run] + np.minimum(places - self.first[run], self.lengths[run]))


class BitmapContainer:
    def __init__(self, marks: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[:len(marks)] = marks
        self.bytes = np.packbits(bits, bitorder="little").reshape(-1, 8)
        counts = np.bitwise_count(self.bytes).sum(axis=1)
        self.before = np.concatenate([[0], np.cumsum(counts)])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        bits = np.unpackbits(self.bytes[word], axis=1, bitorder="little")
        found = np.cumsum(bits, axis=1) > (ranks - self.before[word])[:, None]
        return word * 64 + found.argmax(axis=1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        bits = np.unpackbits(self.bytes[np.minimum(word, len(self.bytes) - 1)], axis=1, bitorder="little")
        return self.before[word] + (bits * (np.arange(64) < (places & 63)[:, None])).sum(axis=1)


def smallest_container(marks: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The form that takes the fewest bytes: 2 a position, 4 a run, or 8,192 for a bitmap."""
    places = np.flatnonzero(marks)
    first = places[np.diff(places, prepend=-2) > 1]
    if min(4 * len(first), SPAN // 8) >= 2 * len(places):
        return ArrayContainer(places)
    if 4 * len(first) < SPAN // 8:
        return RunContainer(first, np.diff(np.searchsorted(places, first), append=len(places)))
    return BitmapContainer(marks)


class BoundarySet:
    """The positions where ``marks`` is true."""

    def __init__(self, marks: np.ndarray):
        parts = [marks[k:k + SPAN] for k in range(0, len(marks), SPAN)]
        self.containers = [smallest_container(part) for part in parts]
        self.before = np.concatenate([[0], np.cumsum([np.count_nonzero(part) for part in parts])]).astype(np.int64)

    def _each(self, container: np.ndarray, local: np.ndarray, method: str) -> np.ndarray:
        out = np.zeros(len(local), np.int64)
        for k in np.unique(container):
            here = container == k
            out[here] = getattr(self.containers[k], method)(local[here])
        return out

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions with these ranks, counted from 0."""
        container = np.searchsorted(self.before, ranks, "right") - 1
        return container * SPAN + self._each(container, ranks - self.before[container], "select")

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many positions lie before each place inside the marked range."""
        container = places // SPAN
        return self.before[container] + self._each(container, places % SPAN, "rank")
