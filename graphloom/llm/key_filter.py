"""A bit filter of 64-bit keys that tasks hold to leave out rows before a shuffle.

A key outside the set may pass by chance, which costs work but never changes a result that is
joined exactly afterwards.  Unless told otherwise the filter takes 16 MB whatever the number of keys; with many more keys
than bits it lets most rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27


def key_filter(keys: DataFrame, key: Column, bits: int = BITS) -> np.ndarray:
    """One of ``2 ** bits`` bits per key, found by its lowest bits."""
    rows = keys.select(key.alias("key")).select(
        F.shiftright(F.col("key").bitwiseAND(F.lit((1 << bits) - 1)), 6).alias("word"),
        F.expr("shiftleft(1L, int(key & 63))").alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    filter_ = np.zeros(1 << (bits - 6), np.uint64)
    filter_[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return filter_


def passing(keys: np.ndarray, filter_: np.ndarray) -> np.ndarray:
    low = keys.view(np.uint64) & np.uint64(len(filter_) * 64 - 1)
    return (filter_[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) != 0
