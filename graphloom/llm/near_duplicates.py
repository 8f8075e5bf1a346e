"""Group near-duplicate documents: ProbMinHash signatures, banding, exact verification, connected components.

Exact copies meet once in a pre-aggregated table and go on as one
representative.  Representatives that agree in a band of registers are
compared on all their shingles inside the task that holds the band's bucket; a
bucket only returns which of its members belong together, never their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import BATCH_BYTES, map_texts, pieces
from graphloom.llm.components import components
from graphloom.llm.key_filter import key_filter, passing
from graphloom.llm.prob_minhash import probability_jaccard, signatures, weighted_shingles
from graphloom.llm.words import PUNCTUATION, mix, split_words
from graphloom.session import materialize

WIDTH = 5  # words in a shingle
SIMILAR = 0.8
BANDS, ROWS = 20, 5  # a pair at 0.8 shares a band with probability 0.9996
BLOCK = 1024  # members of a bucket that one comparison holds
SLOTS = 1 << 20  # counters of shingle frequencies


def sketch(texts: pa.Array) -> dict[str, pa.Array]:
    """Per text: 16 bytes that only copies share, and a hash for each band; null where there is no word."""
    words = split_words(texts, PUNCTUATION, lower=True)
    doc, shingle, count = weighted_shingles(words, WIDTH)
    rows = signatures(doc, shingle, count, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
    band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        band = mix(band * np.uint64(31) + rows[:, :, k])
    # A copy has the same words in the same order: two independent sums over hashes mixed with their places.
    sizes = np.diff(words.first)
    place = (np.arange(len(words)) - np.repeat(words.first[:-1], sizes)).astype(np.uint64)
    copy = np.zeros((len(texts), 2), np.uint64)
    full = np.flatnonzero(sizes)
    for k, salt in enumerate((0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)):
        if len(full):
            copy[full, k] = np.add.reduceat(mix(words.hashes() ^ mix(place * np.uint64(salt) + np.uint64(k))),
                                            words.first[full])
    none = sizes == 0
    raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(texts), [None, pa.py_buffer(copy.tobytes())])
    ends = pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32())
    return {"copy": pa.compute.if_else(pa.array(none), None, raw.cast(pa.binary())),
            "bands": pa.ListArray.from_arrays(ends, pa.array(band.reshape(-1).view(np.int64)))}


def shingle_bytes(texts: pa.Array) -> dict[str, pa.Array]:
    """Each text's sorted distinct shingles as 32-bit names, and their counts, packed into binary values."""
    doc, shingle, count = weighted_shingles(split_words(texts, PUNCTUATION, lower=True), WIDTH)
    key = (doc.astype(np.uint64) << np.uint64(32)) | (mix(shingle) >> np.uint64(32))
    by = np.argsort(key)
    key, first = np.unique(key[by], return_index=True)
    count = np.add.reduceat(count[by], first) if len(key) else count  # two shingles may get one name
    ends = np.searchsorted(key >> np.uint64(32), np.arange(len(texts) + 1)) * 4

    def pack(values: np.ndarray) -> pa.Array:
        data = pa.py_buffer(values.astype(np.uint32).tobytes())
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), data])

    return {"shingles": pack(key & np.uint64(0xFFFFFFFF)), "counts": pack(count)}


def together(names: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """For each text of a bucket, the first text it is connected to by similar pairs."""
    n = len(names)
    sizes = np.fromiter(map(len, names), np.int64, n)
    found, column = np.unique(np.concatenate(names), return_inverse=True)
    row = np.repeat(np.arange(n), sizes)
    weight = np.concatenate([c / max(1, c.sum()) for c in counts]).astype(np.float32)
    plain = np.fromiter((c.max(initial=1) == 1 for c in counts), bool, n)
    common = np.zeros((n, n), np.float32)
    within = common if plain.all() else np.zeros((n, n), np.float32)  # share of a row's text that the column's has too
    shared = np.cumsum(np.bincount(column, minlength=len(found)) > 1)
    keep = np.bincount(column, minlength=len(found))[column] > 1
    row, column, weight = row[keep], shared[column[keep]] - 1, weight[keep]
    for first in range(0, int(shared[-1]), 8192):
        part = (column >= first) & (column < first + 8192)
        held = np.zeros((n, min(8192, int(shared[-1]) - first)), np.float32)
        held[row[part], column[part] - first] = 1
        common += held @ held.T
        if within is not common:
            weighted = np.zeros_like(held)
            weighted[row[part], column[part] - first] = weight[part]
            within += weighted @ held.T
    overlap = common / np.maximum(1, sizes[:, None] + sizes[None] - common)
    if within is common:
        within = common / np.maximum(1, sizes[:, None])
    # The similarity is at most the sum of the smaller weights, so at most either text's weight in common shingles.
    bound = np.minimum(within, within.T)
    a, b = np.nonzero(np.triu(bound >= SIMILAR - 1e-4, 1))
    same = overlap[a, b] >= SIMILAR - 1e-6
    both_plain = plain[a] & plain[b]  # equal weights: the plain overlap is the similarity
    label = np.arange(n)

    def merge(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label != label[label]).any():
                label[:] = label[label]
            open_ = label[a] != label[b]
            a, b = a[open_], b[open_]

    merge(a[both_plain & same], b[both_plain & same])
    rest = np.flatnonzero(~both_plain)
    for k in rest[np.argsort(-bound[a[rest], b[rest]])]:
        i, j = a[k], b[k]
        if label[i] != label[j] and probability_jaccard(names[i], counts[i], names[j], counts[j]) >= SIMILAR - 1e-9:
            merge(np.array([i]), np.array([j]))
    return label


def grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by their first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for k in range(keys):
            values = batch.column(k).to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
            new[0] |= bool(held) and held[-1].column(k)[-1] != batch.column(k)[0]
        edges = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for first, last in zip(edges, edges[1:]):
            if held and new[first]:
                yield pa.Table.from_batches(held)
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the members of each bucket to the first member they belong with."""
    for group in grouped(batches, 2):
        ids = group.column("rep").to_numpy()
        ids, at = np.unique(ids, return_index=True)
        if len(ids) < 2:
            continue
        group = group.take(pa.array(at))
        label = together(*[[np.frombuffer(x, np.uint32) for x in group.column(c).to_pylist()]
                           for c in ("shingles", "counts")])
        linked = np.flatnonzero(label != np.arange(len(ids)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])


def member_shingles(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Shingles of the documents that share a bucket, and of few others."""
    held = docs.sparkSession.sparkContext.broadcast(key_filter(members, F.xxhash64("rep")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(passing(batch.column(0).to_numpy(), held.value)))
            for part in pieces(chosen, 2, BATCH_BYTES):
                made = shingle_bytes(part.column(2))
                yield pa.RecordBatch.from_arrays([part.column(1), *made.values()], names=["rep", *made])

    return docs.select(F.xxhash64("doc_id"), "doc_id", "text").mapInArrow(
        read, "rep bigint, shingles binary, counts binary")


def link_members(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Verified links among the rows (``bucket``, ``block``, ``rep``) of each block."""
    rows = members.join(shingles, "rep").select("bucket", "block", "rep", "shingles", "counts")
    return rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(
        compare_buckets, "a bigint, b bigint")


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many of the texts hold a shingle, in ``SLOTS`` counters that shingles share by their lowest bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for names in batch.column(0).to_pylist():
                np.add.at(total, np.frombuffer(names, np.uint32) & np.uint32(SLOTS - 1), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], names=["slot", "n"])

    rows = texts.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    found = np.zeros(SLOTS, np.int64)
    found[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    return found


def share_rare_shingles(members: DataFrame, shingles: DataFrame, block: int) -> DataFrame:
    """Rows (``bucket``, ``block``, ``rep``) that bring each ``outside`` member together with all it may be similar to.

    Two similar texts differ in at most a fifth of their weight.  In any one order of shingles, the first ones that
    hold just over a fifth of each text therefore have one in common; with the rarest first, few other texts share
    it.  A bucket is such a shingle.  A block holds about ``block`` members and as many outside ones at most.
    """
    texts = members.join(shingles, "rep").select("rep", "outside", "shingles", "counts")
    frequency = members.sparkSession.sparkContext.broadcast(shingle_frequencies(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for names, counts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                names, counts = np.frombuffer(names, np.uint32), np.frombuffer(counts, np.uint32)
                by = np.lexsort((names, frequency.value[names & np.uint32(SLOTS - 1)]))
                held = np.cumsum(counts[by], dtype=np.int64)
                last = np.searchsorted(held, (1 - SIMILAR + 1e-4) * held[-1], "right")
                chosen.append(names[by[:last + 1]].astype(np.int64))
            row = pa.array(np.repeat(np.arange(len(chosen)), [len(x) for x in chosen]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *chosen])), batch.column(0).take(row),
                 batch.column(1).take(row)], names=["bucket", "rep", "outside"])

    keys = materialize(texts.mapInArrow(rarest, "bucket bigint, rep bigint, outside boolean"), "rare-shingles")
    # Shingles with the same members are one bucket.
    groups = keys.groupBy("bucket").agg(
        F.count("*").alias("n"), F.count_if("outside").alias("n_outside"),
        F.expr("bit_xor(xxhash64(rep))").alias("members")).where("n > 1 and n_outside > 0").groupBy(
        "n", "n_outside", "members").agg(F.min("bucket").alias("bucket"))
    parts = keys.join(groups.select("bucket", F.ceil(F.col("n") / block).cast("int").alias("parts"),
                                    F.ceil(F.col("n_outside") / block).cast("int").alias("outer")), "bucket")
    # Each part of the outside members meets each part of all members.
    return parts.select("bucket", "rep", F.explode(F.expr("""array_distinct(concat(
        transform(sequence(0, outer - 1), k -> k * parts + int(pmod(xxhash64(rep), parts))),
        if(outside, transform(sequence(0, parts - 1), k -> int(pmod(xxhash64(rep, 1), outer)) * parts + k),
           cast(array() as array<int>))))""")).alias("block"))


def group_near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest doc_id of its near-duplicate class.

    Two texts are linked when the probability Jaccard similarity of their
    five-word shingles is 0.8 or more; classes are connected components.
    Words are compared in lower case and without ASCII punctuation.  A text
    without words (null or empty, say) is a class of its own.  Rows that
    repeat a doc_id are one document.

    A bucket of more than ``block`` members is split: each part is compared in itself and with the
    first part.  Members that are then still outside the bucket's largest class are compared with all that share
    one of their rarest shingles, so no link is lost and no task grows with the bucket.
    """
    sketches = materialize(map_texts(docs, "text", sketch, "copy binary, bands array<bigint>", ["doc_id"]), "sketches")
    copies = sketches.where("copy is not null").groupBy("copy").agg(
        F.min("doc_id").alias("rep"), F.min("bands").alias("bands"))
    buckets = copies.select("rep", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").count().where("count > 1")
    members = materialize(buckets.join(sizes, "bucket").select(
        "bucket", "rep", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "bucket-members")
    block_of = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    # The first part of a split bucket goes to all its parts.
    placed = members.withColumn("own", block_of).withColumn("block", F.explode(F.expr(
        "if(own = 0, sequence(0, blocks - 1), array(own))")))
    shingles = member_shingles(docs, members)
    split = members.where("blocks > 1")
    if split.isEmpty():
        links = materialize(link_members(placed, shingles), "near-links")
        found = components(links)
    else:
        shingles = materialize(shingles, "shingles")
        links = materialize(link_members(placed, shingles), "near-links")
        found = components(links)
        named = split.join(found, split["rep"] == found["node"], "left").select(
            "bucket", "rep", "blocks", F.coalesce("component", "rep").alias("component"))
        largest = named.groupBy("bucket", "component").count().groupBy("bucket").agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"))
        named = materialize(named.join(largest, "bucket"), "split-buckets")
        open_ = named.where("component != largest").select("bucket").distinct()
        again = share_rare_shingles(materialize(named.join(open_, "bucket").groupBy("rep").agg(
            F.bool_or(F.expr("component != largest")).alias("outside")), "open-members"), shingles, block)
        links = links.union(materialize(link_members(again, shingles), "near-links"))
        found = components(links)
    classes = copies.select("copy", "rep").join(found, F.col("rep") == F.col("node"), "left").select(
        "copy", F.coalesce("component", "rep").alias("class_id"))
    return sketches.select("doc_id", "copy").join(classes, "copy", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without near-duplicates: the one with the smallest doc_id of each class stays."""
    classes = group_near_duplicates(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id").distinct(), "doc_id", "left_anti")
