"""Encode whole texts with a public tokenizer, calling it once per distinct piece of text and worker.

A tokenizer that splits at white space before merging gives a text the ids of
its white-space separated words, one after another.  Words repeat, so each
worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from graphloom.llm.words import LOWER, WHITE_SPACE, KeyTable, hash_spans, text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_KNOWN = 1 << 21  # pieces a worker remembers; later ones are encoded when met


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, which tasks get as text so that they need no local file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def cut_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, start and end of each piece, and the first piece of each text.

    Pieces are words cut where an ASCII letter meets another ASCII character, at which such
    tokenizers split as well - but after an apostrophe, which they keep with some letters.
    """
    data, offsets = text_bytes(texts)
    special = b"<|" in (raw := data.tobytes())  # special tokens are found before anything is split
    kinds = np.full(256, 3, np.uint8)  # other than ASCII
    kinds[:128] = 2
    kinds[[c for c in range(128) if chr(c).isalpha()]] = 1
    kinds[list(WHITE_SPACE)] = 0
    kinds[ord("'")] = 4
    data = np.frombuffer(raw if special else raw.translate(LOWER), np.uint8)
    kind = np.frombuffer(raw.translate(kinds.tobytes()), np.uint8)
    left, right = kind[:-1], kind[1:]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (left == 0) != (right == 0)
    if not special:
        cut[1:-1] |= ((left == 1) & ((right == 2) | (right == 4))) | ((left == 2) & (right == 1))
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    word = kind[start] > 0
    start, end = start[word], end[word]
    return data, start, end, np.searchsorted(start, offsets)


class TextEncoder:
    """Ids of whole texts; one per worker process and tokenizer."""

    made: dict[int, TextEncoder] = {}

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.table, self.first, self.ids = KeyTable(), np.zeros(1, np.int64), np.zeros(0, np.uint16)

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        if (key := hash(definition)) not in cls.made:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls.made = {key: cls(definition)}
        return cls.made[key]

    def learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = data.tobytes()
        found = self.tokenizer.encode_batch_fast(
            [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())], add_special_tokens=False)
        ids = [x.ids for x in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
        if flat.max(initial=0) > 0xFFFF:
            self.ids = self.ids.astype(np.uint32)
        self.ids = np.concatenate([self.ids, flat.astype(self.ids.dtype)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.table.add(keys)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text closed by ``end_id``, and where each text starts (null: empty)."""
        data, start, end, first = cut_pieces(texts)
        keys = hash_spans(data, start, end)
        row = self.table.find(keys)
        if (row < 0).any():
            new, at = np.unique(keys[row < 0], return_index=True)
            if self.table.size + len(new) > MAX_KNOWN:
                self.forget()
                new, at = np.unique(keys, return_index=True)
            else:
                at = np.flatnonzero(row < 0)[at]
            self.learn(new, data, start[at], end[at])
            row = self.table.find(keys)
        sizes = self.first[row + 1] - self.first[row]
        before = np.concatenate([[0], np.cumsum(sizes)])
        doc = np.concatenate([before[first[:-1]], before[first[-1:]]]) + np.arange(len(first))
        out = np.full(doc[-1], end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[doc[1:] - 1] = False
        out[inside] = self.ids[np.arange(before[-1]) + np.repeat(self.first[row] - before[:-1], sizes)]
        return out, doc
