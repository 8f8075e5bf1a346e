"""Link documents whose word n-gram sets have a high Jaccard similarity, by a size-aware join.

Equal sets are one from the start.  Small sets name all their subsets that a partner must share: two sets with a large
enough subset in common are similar, whatever else they hold.  Large sets scan inverted lists of their rarest n-grams;
short bit sketches sort out most pairs found there before whole sets are compared.  Where small ends is chosen by the cost
of both ways on the data at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import map_texts
from graphloom.llm.components import components
from graphloom.llm.decontaminate import expand
from graphloom.llm.key_filter import key_filter, passing
from graphloom.llm.words import WHITE_SPACE, mix, split_words, window_hashes
from graphloom.session import materialize

WIDTH = 3
PERCENT = 90  # of the union that two linked sets share, at least
SLOTS = 1 << 20  # counters of word frequencies
BOUNDARIES = (8, 19, 29, 39)  # sizes at which small sets may end: beyond each, subsets leave out one element more
MOST_SMALL = BOUNDARIES[-1]
MANY = 64  # owners from which on a list's components are first connected by few pairs
BLOCK = 4096  # sets that one group of a comparison reads
HELD = 1 << 22  # n-grams that the sketches a comparison holds in memory stand for
SALTS = np.array([[0x9E3779B97F4A7C15], [0xD1B54A32D192ED03]], np.uint64)


def spare(n):
    """How many of its ``n`` elements a set may lack in common with a similar one."""
    return n * (100 - PERCENT) // 100


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """How often words occur, as rounded logarithms in ``SLOTS`` counters that words share by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(slots(split_words(batch.column(0), WHITE_SPACE, lower=True).hashes()), minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], names=["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(SLOTS, np.uint64)
    found[rows.column("slot").to_numpy()] = np.round(256 * np.log2(1 + rows.column("n").to_numpy()))
    return found


def ngram_sets(texts: pa.Array, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and commonness of the distinct n-grams of each text, ordered by text and hash.

    A text with fewer words than ``WIDTH`` has all of them as its only n-gram.
    """
    words = split_words(texts, WHITE_SPACE, lower=True)
    hashes, sizes = words.hashes(), np.diff(words.first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    common = frequency[slots(hashes)]
    grams = window_hashes(hashes, WIDTH)
    whole = doc[:len(grams)] == doc[len(doc) - len(grams):]
    rarity = sum(common[k:k + len(grams)] for k in range(WIDTH))[whole] if len(grams) else common[:0]
    grams, doc = grams[whole], doc[:len(grams)][whole]
    short = np.flatnonzero((sizes > 0) & (sizes < WIDTH))
    if len(short):
        first = words.first[short]
        whole_text = hashes[first]
        for k in range(1, WIDTH - 1):
            more = np.flatnonzero(sizes[short] > k)
            whole_text[more] = mix(whole_text[more] * np.uint64(3) + hashes[first[more] + k])
        grams, doc, rarity = (np.concatenate(x) for x in ((grams, whole_text), (doc, short), (rarity, common[first])))
    by = np.lexsort((grams, doc))
    grams, doc, rarity = grams[by], doc[by], rarity[by]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], grams[new], rarity[new]


def describe_sets(texts: pa.Array, frequency: np.ndarray) -> dict[str, pa.Array]:
    """Per text: the size of its set, 16 bytes that name the set (null if empty), its rarest n-grams, and a sketch.

    The rarest n-grams are one more than may be lacking, so two similar sets always share one; small sets give all.  A bit
    of the sketch tells whether the number of n-grams that fall on it is odd, so two sets differ in at least as many
    n-grams as their sketches do in bits.
    """
    doc, grams, rarity = ngram_sets(texts, frequency)
    n = np.bincount(doc, minlength=len(texts))
    full, first = np.flatnonzero(n), np.cumsum(n) - n
    name = np.zeros((len(texts), 2), np.uint64)
    if len(full):
        name[full] = np.add.reduceat(mix(grams ^ SALTS), first[full], axis=1).T
    raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(texts), [None, pa.py_buffer(name.tobytes())])
    grams = grams[np.argsort((doc.astype(np.uint64) << np.uint64(32)) | rarity, kind="stable")]
    kept = np.where(n <= MOST_SMALL, n, spare(n) + 1)
    at, _ = expand(first, first + kept)
    ends = pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32())
    bits = np.where(n > 0, 1 << np.maximum(6, np.ceil(np.log2(np.maximum(1, 2 * n))).astype(np.int64)), 0)
    last = np.cumsum(bits)
    odd = np.bincount((last - bits)[doc] + (grams & (bits[doc] - 1).astype(np.uint64)).astype(np.int64),
                      minlength=bits.sum()) & 1
    sketch = pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(np.concatenate([[0], last // 8])), pa.py_buffer(np.packbits(odd, bitorder="little").tobytes())])
    return {"n_shingles": pa.array(n), "name": pa.compute.if_else(pa.array(n > 0), raw.cast(pa.binary()), None),
            "rarest": pa.ListArray.from_arrays(ends, pa.array(grams[at].view(np.int64))),
            "sketch": sketch.cast(pa.binary())}


def choose_boundary(sets: DataFrame) -> int:
    """The size up to which naming subsets costs less than scanning lists, both counted over all small sets."""
    small = sets.where(F.col("n_shingles") <= 100 * MOST_SMALL // PERCENT)
    sizes = {r[0]: r[1] for r in small.groupBy("n_shingles").count().collect()}
    lists = small.where(f"n_shingles > {BOUNDARIES[0]}").select(
        "n_shingles", F.explode(F.expr(f"slice(rarest, 1, int(n_shingles * {100 - PERCENT} div 100 + 1))")).alias("gram"))
    scans = lists.groupBy("gram").agg(*[
        (F.count_if(F.col("n_shingles") > x) * F.count_if(F.col("n_shingles") >= x + 1 - spare(x + 1))).alias(f"b{x}")
        for x in BOUNDARIES]).agg(*[F.coalesce(F.sum(F.col(f"b{x}").cast("double")), F.lit(0.0)) for x in BOUNDARIES])
    costs = [scan + sum(count * comb(n, left) for n, count in sizes.items() if BOUNDARIES[0] < n <= x
                        for left in range(spare(n) + 1)) for x, scan in zip(BOUNDARIES, scans.first())]
    return BOUNDARIES[int(np.argmin(costs))]


@cache
def left_out(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)), np.int64).reshape(comb(n, k), k)


def name_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set (``rep``, ``n_shingles``, ``rarest``) with the 16-byte names of all subsets a partner may share."""
    for batch in batches:
        for rep, n, grams in zip(*(c.to_pylist() for c in batch.columns)):
            mixed = mix(np.array(grams, np.int64).view(np.uint64) ^ SALTS).T
            for k in range(spare(n) + 1):
                names = (mixed.sum(axis=0) - mixed[left_out(n, k)].sum(axis=1)).tobytes()
                m = len(names) // 16
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rep] * m, pa.int64()), pa.array([n] * m, pa.int64()), pa.array([n - k] * m, pa.int64()),
                     pa.array([names[i:i + 16] for i in range(0, len(names), 16)], pa.binary())],
                    names=["rep", "n_shingles", "shared", "subset"])


def link_small_sets(sets: DataFrame, boundary: int) -> DataFrame:
    """Links among sets of up to ``boundary`` n-grams.

    Two sets with ``shared`` n-grams in common are similar if these are enough of their union.  Whatever two of a subset's
    owners are, then so are each of them and the smallest owner, which therefore takes all links.
    """
    small = sets.where(F.col("n_shingles").between(BOUNDARIES[0] + 1, boundary)).select("rep", "n_shingles", "rarest")
    subsets = small.mapInArrow(name_subsets, "rep bigint, n_shingles bigint, shared bigint, subset binary")
    owners = subsets.groupBy("subset", "shared").agg(F.min(F.struct("n_shingles", "rep")).alias("least"))
    return subsets.join(owners, ["subset", "shared"]).where(
        f"rep != least.rep and 100 * shared >= {PERCENT} * (n_shingles + least.n_shingles - shared)").select(
        F.col("rep").alias("a"), F.col("least.rep").alias("b")).distinct()


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list, list, tuple]]:
    """Each row that is not held, after the held rows of its group: (group, held rows, row), without keys and flag."""
    group, held = None, []
    for batch in batches:
        for values in zip(*(c.to_pylist() for c in batch.columns)):
            if values[:keys] != group:
                group, held = values[:keys], []
            if values[keys]:
                held.append(values[keys + 1:])
            else:
                yield group, held, values[keys + 1:]


def folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches as they would be with fewer words."""
    while sketches.shape[-1] > words:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


class HeldSketches:
    """Sketches of several sets, to be compared with one more at a time."""

    def __init__(self, rows: list[tuple]):
        reps, sizes, components, sketches = zip(*rows)
        words = np.array([len(x) // 8 for x in sketches])
        self.parts = []
        for width in np.unique(words):
            of = np.flatnonzero(words == width)
            self.parts.append((*(np.array(x)[of] for x in (reps, sizes, components)),
                               np.frombuffer(b"".join(sketches[k] for k in of), np.uint64).reshape(-1, width)))

    def close(self, size: int, component: int, sketch: bytes) -> list[tuple[int, int, int]]:
        """Sets of other components that may be similar to this one, the closest first: (bits apart, rep, component)."""
        own, found = np.frombuffer(sketch, np.uint64), []
        for reps, sizes, components, sketches in self.parts:
            words = min(len(own), sketches.shape[1])
            differ = np.bitwise_count(folded(sketches, words) ^ folded(own, words)).sum(axis=1, dtype=np.int64)
            near = (100 + PERCENT) * differ <= (100 - PERCENT) * (sizes + size)
            near &= 100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size)
            near = np.flatnonzero(near & (components != component))
            found += zip(differ[near].tolist(), reps[near].tolist(), components[near].tolist())
        return sorted(found)


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def compare_sketches(batches: Iterator[pa.RecordBatch], all_pairs: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of each group (``list``, ``block``) that may be similar: all, or just enough to connect their components."""
    last, sketches, root = None, None, {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    for group, held, (rep, size, component, sketch) in groups_of(batches, 2):
        if group != last:
            last, sketches, root = group, HeldSketches(held), {}
        found = []
        for _, other, theirs in sketches.close(size, component, sketch):
            if all_pairs or find(theirs) != find(component):
                root[find(theirs)] = find(component)
                found.append((other, rep))
        if found:
            yield link_batch(found)


def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those pairs of each group's held set (``a``) with its others that are similar."""
    for (a, _), held, (b, packed) in groups_of(batches, 2):
        own = np.frombuffer(packed, np.uint64)
        for _, other in held:
            other = np.frombuffer(other, np.uint64)
            shared = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * shared >= PERCENT * (len(own) + len(other) - shared):
                yield link_batch([(a, b)])
                break


def may_be_similar(rows: DataFrame, sets: DataFrame, all_pairs: bool = False) -> DataFrame:
    """Distinct pairs from comparing the ``held`` sets of each ``list`` and ``block`` with its others by their sketches.

    Without ``all_pairs`` a group returns no more pairs than it has components, which connect those that may be similar.
    """
    full = rows.join(sets.select("rep", "n_shingles", "sketch"), "rep").select(
        "list", "block", "held", "rep", "n_shingles", "component", "sketch")
    return full.repartition("list", "block").sortWithinPartitions("list", "block", F.desc("held")).mapInArrow(
        lambda batches: compare_sketches(batches, all_pairs), "a bigint, b bigint").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar, written out."""
    pairs = materialize(pairs, "candidates")
    if pairs.isEmpty():
        return pairs

    def pack(texts: pa.Array) -> dict[str, pa.Array]:
        doc, grams, _ = ngram_sets(texts, np.zeros(SLOTS, np.uint64))
        ends = np.searchsorted(doc, np.arange(len(texts) + 1)) * 8
        return {"grams": pa.Array.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(ends), pa.py_buffer(grams.tobytes())]).cast(pa.binary())}

    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("bigint").alias("blocks"))
    rows = pairs.join(blocks, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("blocks")).alias("block"), F.lit(False).alias("held"), F.col("b").alias("rep"))
    rows = rows.union(blocks.select("a", F.explode(F.expr("sequence(0L, blocks - 1)")), F.lit(True), "a"))
    members = pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id")
    sets = map_texts(docs.select("doc_id", "text").join(members, "doc_id", "left_semi"), "text", pack, "grams binary",
                     ["doc_id"])
    full = rows.join(sets, rows["rep"] == sets["doc_id"]).select("a", "block", "held", "rep", "grams")
    return materialize(full.repartition("a", "block").sortWithinPartitions("a", "block", F.desc("held")).mapInArrow(
        compare_sets, "a bigint, b bigint"), "set-links")


def inverted_lists(sets: DataFrame, boundary: int) -> DataFrame:
    """Owners (``rep``, ``n_shingles``) of each ``gram`` that several sets have among their rarest, one of them large."""
    scanned = sets.where(F.col("n_shingles") >= boundary + 1 - spare(boundary + 1)).select(
        "rep", "n_shingles", F.expr(f"slice(rarest, 1, int(n_shingles * {100 - PERCENT} div 100 + 1))").alias("rarest"))
    shared = materialize(scanned.select("n_shingles", F.explode("rarest").alias("gram")).groupBy("gram").agg(
        F.count("*").alias("n"), F.max("n_shingles").alias("most")).where(f"n > 1 and most > {boundary}").select("gram"),
        "shared-grams")
    bits = min(30, max(20, (16 * shared.count()).bit_length()))  # 16 a gram, up to 128 MB; with fewer, more rows pass
    held = sets.sparkSession.sparkContext.broadcast(key_filter(shared, F.col("gram"), bits))

    def leave_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, owner = batch.column(2).flatten(), pa.compute.list_parent_indices(batch.column(2))
            kept = pa.array(passing(grams.to_numpy(), held.value))
            owner = owner.filter(kept)
            yield pa.RecordBatch.from_arrays([grams.filter(kept), batch.column(0).take(owner), batch.column(1).take(owner)],
                                             names=["gram", "rep", "n_shingles"])

    owners = scanned.mapInArrow(leave_out, "gram bigint, rep bigint, n_shingles bigint")
    return materialize(owners.join(shared, "gram"), "inverted-lists")


def meet_first_owner(lists: DataFrame) -> DataFrame:
    """Each list's owners with one of them, the same in most lists they share, so that few pairs are compared."""
    first = lists.groupBy("gram").agg(F.min(F.struct(F.xxhash64("rep"), "rep", "n_shingles")).alias("first"))
    pairs = lists.join(first, "gram").where("rep != first.rep").where(
        f"100 * least(n_shingles, first.n_shingles) >= {PERCENT} * greatest(n_shingles, first.n_shingles)").select(
        F.col("first.rep").alias("list"), "rep").distinct()
    blocks = pairs.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("bigint").alias("blocks"))
    others = pairs.join(blocks, "list").select(
        "list", F.pmod(F.xxhash64("rep"), F.col("blocks")).alias("block"), "rep", F.lit(False).alias("held"))
    return others.union(blocks.select("list", F.explode(F.expr("sequence(0L, blocks - 1)")), "list", F.lit(True))
                        ).withColumn("component", F.col("rep"))


def meet_other_components(lists: DataFrame, found: DataFrame, least: int) -> DataFrame:
    """In each list of ``least`` owners or more whose owners are not all connected yet, those outside its largest component with all owners."""
    named = lists.join(found, lists["rep"] == found["node"], "left").select(
        "gram", "rep", "n_shingles", F.coalesce("component", "rep").alias("component"))
    parts = named.groupBy("gram", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("grams"),
                                                   F.bit_xor(F.xxhash64("rep")).alias("owners"))
    # Two owners have met already; lists with equal owners count once.
    largest = F.struct("n", "component")
    open_ = parts.groupBy("gram").agg(
        F.sum("n").alias("n"), F.max_by("component", largest).alias("largest"),
        (F.sum("grams") - F.max_by("grams", largest)).alias("outside"),
        F.bit_xor("owners").alias("owners"), F.count("*").alias("parts")).where(f"parts > 1 and n >= {least}").groupBy(
        "n", "owners").agg(F.min_by(F.struct("gram", "largest", "outside"), "gram").alias("list")).select(
        "list.gram", "list.largest", F.ceil(F.col("list.outside") / HELD).cast("bigint").alias("outer"),
        F.ceil(F.col("n") / BLOCK).cast("bigint").alias("inner"))
    rows = named.join(open_, "gram")
    own = "pmod(xxhash64(rep), outer) * inner"
    held = rows.where("component != largest").select(
        F.col("gram").alias("list"), F.explode(F.expr(f"sequence({own}, {own} + inner - 1)")).alias("block"), "rep",
        F.lit(True).alias("held"), "component")
    return held.union(rows.select("gram", F.explode(F.expr(
        "transform(sequence(0L, outer - 1), k -> k * inner + pmod(xxhash64(rep, 1), inner))")), "rep", F.lit(False),
        "component"))


def link_similar(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id its links lead to.

    A document's set holds its distinct runs of three words, ASCII letters in lower case; one or two words are one
    element.  Two documents are linked when their sets share at least nine tenths of their union.  A null or wordless
    text has an empty set and is linked with nothing.  Rows that repeat an id count as one document with several sets;
    a row without an id takes the component of equal sets.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(word_frequencies(docs))
    described = materialize(map_texts(docs, "text", lambda texts: describe_sets(texts, frequency.value),
                                      "n_shingles bigint, name binary, rarest array<bigint>, sketch binary",
                                      ["doc_id"]), "ngram-sets")
    sets = materialize(described.where("name is not null and doc_id is not null").groupBy("name").agg(
        F.min("doc_id").cast("bigint").alias("rep"), F.first("n_shingles").alias("n_shingles"),
        F.first("rarest").alias("rarest"), F.first("sketch").alias("sketch")), "distinct-sets")
    boundary = choose_boundary(sets)
    links = materialize(link_small_sets(sets, boundary), "subset-links")
    lists = inverted_lists(sets, boundary)
    links = links.union(similar_pairs(may_be_similar(meet_first_owner(lists), sets), docs))
    found = components(links)
    # Long lists are first joined by few pairs, so that few components are left when all pairs between them count.
    for least, all_pairs in ((MANY, False), (3, True)):
        more = similar_pairs(may_be_similar(meet_other_components(lists, found, least), sets, all_pairs), docs)
        if not more.isEmpty():
            links = links.union(more)
            found = components(links)
    classes = sets.join(found, sets["rep"] == found["node"], "left").select(
        "name", F.coalesce("component", "rep").alias("component_id"))
    return described.join(classes, "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of linked documents that each document belongs to."""
    return link_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
