"""Split many texts into words at once: byte classes, offsets and 64-bit word hashes in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([*range(9, 14), 32])
# Every ASCII character but letters and digits.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offset of each text (null: empty)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def strings(self) -> pa.Array:
        """The words themselves."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.start] += 1
        inside[self.end] -= 1
        kept = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)] if len(self) else self.data[:0]
        offsets = np.concatenate([[0], np.cumsum(self.end - self.start)])
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators``; words never span two texts."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().translate(LOWER), np.uint8)
    table = np.ones(256, np.uint8)
    table[list(separators)] = 0
    inside = np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8).view(bool)
    full = offsets[:-1][np.diff(offsets) > 0]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[full] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[full[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, reading eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = end - start
    h = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    todo, at = slice(None), start
    while len(at):
        some = np.minimum(left, 8).astype(np.uint64)
        chunk = eight[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * some))
        h[todo] = mix(h[todo] ^ chunk) + np.uint64(0x9E3779B97F4A7C15)
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return h


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words (texts' ends are the caller's matter)."""
    done, out, shift = 0, None, 1
    power = hashes
    while width:
        if width & 1:
            out = power if out is None else mix(out[:len(power) - done] * np.uint64(3) + power[done:done + len(out)])
            done += shift
        width >>= 1
        if width:
            power = mix(power[:-shift] * np.uint64(5) + power[shift:]) if len(power) > shift else power[:0]
            shift *= 2
        if not len(power):
            return power
    return out


class KeyTable:
    """Hash table from 64-bit keys to row numbers, for whole arrays of keys."""

    def __init__(self, capacity: int = 1 << 16):
        self.slots = np.full(capacity * 4, -1, np.int32)
        self.keys = np.zeros(capacity, np.uint64)
        self.size, self.shift = 0, np.uint64(64 - int(capacity * 4 - 1).bit_length())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slot = (keys >> self.shift).astype(np.int64)
        row = self.slots[slot]
        open_ = np.flatnonzero((row >= 0) & (self.keys[row] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            row[open_] = got = self.slots[slot[open_]]
            open_ = open_[(got >= 0) & (self.keys[got] != keys[open_])]
        return row

    def add(self, keys: np.ndarray) -> None:
        """Append distinct new keys as the next rows."""
        if self.size + len(keys) > len(self.keys):
            old, capacity = self.keys[:self.size], len(self.keys)
            while capacity < self.size + len(keys):
                capacity *= 2
            self.__init__(capacity)
            self.add(old)
        rows = np.arange(self.size, self.size + len(keys))
        self.keys[rows] = keys
        self.size += len(keys)
        slot = (keys >> self.shift).astype(np.int64)
        while len(rows):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = rows[free]
            left = self.slots[slot] != rows
            rows, slot = rows[left], (slot[left] + 1) % len(self.slots)
