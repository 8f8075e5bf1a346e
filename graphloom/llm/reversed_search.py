"""Rank all documents for each item of a query set by reversed search.

The items' terms form an inverted index that every task holds; the documents stream through it once.  Each task keeps
the best documents of each item in a bounded heap, and the heaps are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.batches import BATCH_BYTES, pieces
from graphloom.llm.decontaminate import expand
from graphloom.llm.words import PUNCTUATION, split_words

CELLS = 1 << 21  # scores (documents x items) held at once
NO_ID = 1 << 63  # ranks documents without an id behind all others


class ItemIndex:
    """For each term of the items: which items hold it, and how often."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, PUNCTUATION, lower=True)
        self.n_items = len(texts)
        self.vocabulary, term = np.unique(words.hashes(), return_inverse=True)
        item = np.repeat(np.arange(self.n_items), np.diff(words.first))
        pairs, self.repeats = np.unique(term * self.n_items + item, return_counts=True)
        self.item = pairs % max(1, self.n_items)
        self.first = np.searchsorted(pairs, np.arange(len(self.vocabulary) + 1) * self.n_items)

    def term_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and count of each indexed term in the texts, and all terms of each text."""
        words = split_words(texts, PUNCTUATION, lower=True)
        sizes = np.diff(words.first)
        if not len(self.vocabulary):
            return *np.zeros((3, 0), np.int64), sizes
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        doc = np.searchsorted(words.first, known, "right") - 1
        pairs, count = np.unique(doc * len(self.vocabulary) + at[known], return_counts=True)
        return pairs // len(self.vocabulary), pairs % len(self.vocabulary), count, sizes


class TopDocuments:
    """A heap of the best ``k`` documents for each item; equal scores favour the smaller id."""

    def __init__(self, n_items: int, k: int):
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, np.int64)  # a lower score cannot enter the heap
        self.k, self.seen = k, 0

    def update(self, scores: np.ndarray, ids: list[int | None]) -> None:
        """Offer a block of scores (documents x items)."""
        for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= self.least))):
            heap = self.heaps[item]
            entry = (int(scores[row, item]), -(NO_ID if ids[row] is None else ids[row]))
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]
        self.seen += len(scores)


def corpus_statistics(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each indexed term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(index.value.vocabulary) + 2, np.int64)
        for batch in batches:
            for part in pieces(batch, 0, BATCH_BYTES):
                _, term, _, sizes = index.value.term_counts(part.column(0))
                held[:2] += np.count_nonzero(sizes), sizes.sum()
                held[2:] += np.bincount(term, minlength=len(held) - 2)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(
        F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(index.value.vocabulary) + 2, np.int64)
    total[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return int(total[0]), int(total[1]), total[2:]


def best_in_tasks(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The best ``k`` documents of each task for each item (``item``, a row number of ``items``)."""
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items.column("text").combine_chunks()))
    n_docs, n_terms, held = corpus_statistics(docs, index)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    weights = docs.sparkSession.sparkContext.broadcast(weight)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, best = index.value, TopDocuments(index.value.n_items, k)
        for batch in batches:
            for part in pieces(batch, 1, BATCH_BYTES):
                doc, term, count, sizes = terms.term_counts(part.column(1))
                length = 75 + 25 * sizes[doc] * n_docs // max(1, n_terms)
                score = weights.value[term] * (1_000_000_000 * count // (1000 * count + 12 * length))
                ids, first = part.column(0).to_pylist(), 0
                while first < len(ids):
                    # As many documents as were seen before: each block then brings few that enter a heap.
                    last = min(len(ids), first + max(1, min(max(k, best.seen), CELLS // max(1, terms.n_items))))
                    rows = slice(*np.searchsorted(doc, [first, last]))
                    at, of = expand(terms.first[term[rows]], terms.first[term[rows] + 1])
                    block = np.zeros((last - first) * terms.n_items, np.int64)
                    np.add.at(block, (doc[rows][of] - first) * terms.n_items + terms.item[at],
                              score[rows][of] * terms.repeats[at])
                    best.update(block.reshape(last - first, terms.n_items), ids[first:last])
                    first = last
        found = [(item, *entry) for item, heap in enumerate(best.heaps) for entry in heap]
        item, score, doc_id = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()] * len(found), pa.int64()), pa.array(item, pa.int64()),
             pa.array([None if x == -NO_ID else -x for x in doc_id], pa.int64()), pa.array(score, pa.int64())],
            names=["task", "item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, "task bigint, item bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` best documents for each row of ``items`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, ASCII letters in lower case.  A term scores higher the
    fewer documents hold it, and more for each repeat in a document, with falling gains and less in long documents; all
    sums are whole numbers.  Only scores above 0 are ranked.  Equal scores are ranked by ascending ``doc_id``, a null one
    last.  Null and wordless texts match nothing.  Equal rows of ``items`` are one item; rows that share only their id are
    ranked apart.  Repeated documents are ranked each.

    Each ``block_bytes`` of items take two passes over the documents.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        names = docs.sparkSession.createDataFrame(rows.select(["item_id"]).append_column(
            "item", pa.array(np.arange(rows.num_rows))))
        best = best_in_tasks(docs, rows, k)
        # Many tasks' heaps are merged in groups first, so no item's rows of all tasks meet at once.
        for group in (["item", F.expr("task div 256")], ["item"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
