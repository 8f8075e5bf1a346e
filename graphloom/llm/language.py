"""Identify a text's language by the rank order of its most frequent letter n-grams.

A language's profile is the list of its most frequent n-grams over all training
texts.  A text gets its own list, and the language whose ranks differ least
from it (the out-of-place distance) wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.batches import map_texts, pieces

PROFILE = 400  # n-grams in a profile
BITS = 12  # of a letter in an n-gram's code
UNKNOWN = "und"
BATCH_BYTES = 2 << 20  # every letter becomes three n-grams of eight bytes


@lru_cache(1)
def letter_codes() -> np.ndarray:
    """Code of every character: 0 for all but letters; letters beyond U+07FF share 2,048 codes."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    code = np.arange(0x110000)
    return np.where(letter, np.where(code < 2048, code, 2048 + code % 2048), 0).astype(np.uint16)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 1- to 3-grams of letters, one blank at each word's edge, and the text each comes from."""
    lowered = [f" {t.lower()} " if t else " " for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    letters = letter_codes()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    doc = np.repeat(np.arange(len(lowered), dtype=np.uint32), sizes)
    keep = letters > 0
    keep[1:] |= keep[:-1]  # one blank after each word also stands before the next
    keep[np.cumsum(sizes) - sizes] = True
    letters, doc = letters[keep].astype(np.uint64), doc[keep]
    two = letters[:-1] << np.uint64(BITS) | letters[1:]
    three = two[:-1] << np.uint64(BITS) | letters[2:]
    one_ok, two_ok = letters > 0, (letters[:-1] > 0) | (letters[1:] > 0)
    two_ok &= doc[:-1] == doc[1:]
    three_ok = (letters[1:-1] > 0) & (doc[:-2] == doc[2:])
    code = np.concatenate([letters[one_ok], two[two_ok] | np.uint64(1 << 36), three[three_ok] | np.uint64(2 << 36)])
    return code, np.concatenate([doc[one_ok], doc[:-1][two_ok], doc[:-2][three_ok]])


def counted(code: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each owner with their counts, ordered by owner."""
    packed = np.sort(owner.astype(np.uint64) << np.uint64(38) | code)
    new = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(packed)))
    packed = packed[new]
    return (packed >> np.uint64(38)).astype(np.int64), packed & np.uint64((1 << 38) - 1), count


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each value of ``lang``, most frequent first, over all given texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1, BATCH_BYTES):
                langs = part.column(0).dictionary_encode()
                code, doc = ngrams(part.column(1))
                lang, code, n = counted(code, langs.indices.to_numpy()[doc])
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), pa.array(code.astype(np.int64)),
                                                  pa.array(n)], names=["lang", "code", "n"])

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    totals = rows.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(
        F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").toPandas()
    return {lang: part["code"].to_numpy() for lang, part in top.groupby("lang")}


class Profiles:
    """Rank of every profile n-gram in every language; ``size`` where a language lacks it."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.names, self.size = sorted(profiles), size
        self.codes = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()])).astype(np.uint64)
        self.ranks = np.full((len(self.codes) + 1, len(self.names)), size, np.int64)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.codes, profiles[name].astype(np.uint64)), k] = np.arange(len(profiles[name]))

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        doc, code, count = counted(*ngrams(texts))
        first = np.searchsorted(doc, np.arange(len(texts) + 1))
        by = np.lexsort((code, -count, doc))
        rank = np.arange(len(doc)) - first[doc]
        top = by[rank < self.size]
        rank, doc, code = rank[rank < self.size], doc[top], code[top]
        at = np.minimum(np.searchsorted(self.codes, code), max(0, len(self.codes) - 1))
        known = self.codes[at] == code if len(self.codes) else np.zeros(len(code), bool)
        ranks = self.ranks[np.where(known, at, len(self.codes))]
        apart = np.where(ranks < self.size, np.abs(ranks - rank[:, None]), self.size)
        total = np.stack([np.bincount(doc, apart[:, k], len(texts)) for k in range(len(self.names))] or
                         [np.zeros(len(texts))], axis=1)
        best = total.argmin(axis=1)
        least = np.sort(total, axis=1)
        other = least[:, 1] if len(self.names) > 1 else np.full(len(texts), np.inf)
        spoken = (np.diff(first) > 0) & bool(self.names)
        with np.errstate(invalid="ignore"):
            score = np.where(np.isinf(other), 1.0, np.where(other > 0, other / (other + least[:, 0]), 0.5))
        names = np.array([*self.names, UNKNOWN], object)
        return {"lang_pred": pa.array(names[np.where(spoken, best, len(self.names))], pa.string()),
                "score": pa.array(np.where(spoken, score, 0.0))}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score``: how much nearer the winner is than the runner-up.

    The score is 0.5 for a tie and nears 1 for a clear case.  A null text or one without a letter
    gets ``und`` and 0, as does every text if nothing was learned.
    """
    held = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))
    return map_texts(docs, "text", lambda texts: held.value.predict(texts), "lang_pred string, score double", keep, BATCH_BYTES)


def fold(folds: int) -> Column:
    """A document's share of ``folds`` equal ones, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", fold(4) == 2)
    profiles = learn_profiles(docs.where("not held_out"))
    return identify_language(docs, profiles, ["doc_id", "held_out"])
