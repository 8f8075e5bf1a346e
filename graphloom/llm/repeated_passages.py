"""Remove passages that occur more than once in a corpus, exactly and whatever their place.

A passage is a window of ``WINDOW`` words.  Each window has an anchor, the smallest hash of its
runs of eight words, so equal windows meet under one anchor and neighbouring windows mostly
share theirs.  Anchors that occur once are dropped.  The slices of text around the others are brought together by
anchor; each shard of slices gets an FM-index, and backward search finds the stretches of every
slice that occur twice or more.

An anchor with ``FREQUENT`` places or more, as a line in very many documents gives, would fill one task.  Its
windows travel one by one under a hash of all their words: equal ones still meet, and the others spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import map_texts, pieces, with_own_names
from graphloom.llm.fm_index import FMIndex
from graphloom.llm.key_filter import key_filter, passing
from graphloom.llm.near_duplicates import grouped
from graphloom.llm.words import WHITE_SPACE, hash_spans, split_words, window_hashes
from graphloom.session import materialize

WINDOW = 35
GRAM = 8
LONGEST = 64  # windows in a slice
SHARD_WORDS = 1 << 18
FREQUENT = 1 << 13
ROWS = 1 << 16  # slices in an Arrow batch
TO_SPACE = bytes(32 if c in WHITE_SPACE else c for c in range(256))


def slices(texts: pa.Array, frequent: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: text, first word in it, number of windows, anchor,
    places of the anchor, the bytes from the first to the last word, and the group in which equal windows meet.

    The group is the anchor.  Where the filter ``frequent`` holds that, each window is a run of its own, and its group is
    a hash of its words."""
    words = split_words(texts)
    hashes = words.hashes()
    grams = window_hashes(hashes, GRAM)
    least, span = grams, 1
    while span * 2 <= WINDOW - GRAM + 1:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    rest = WINDOW - GRAM + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
    sizes = np.diff(words.first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - words.first[:-1][doc]
    whole = np.flatnonzero(place[:len(least)] + WINDOW <= sizes[doc[:len(least)]])
    if not len(whole):
        none = np.zeros(0, np.int64)
        return {"doc": none, "first": none, "n": none, "anchor": none, "group": none, "places": none, "data": words.data,
                "from": none, "to": none}
    new = np.ones(len(whole), bool)
    new[1:] = (least[whole[1:]] != least[whole[:-1]]) | (whole[1:] != whole[:-1] + 1) | (doc[whole[1:]] != doc[whole[:-1]])
    if frequent is not None:
        new |= passing(least[whole], frequent)
    run = np.flatnonzero(new)
    length = np.diff(np.append(run, len(whole)))
    parts = -(-length // LONGEST)  # a long run, as repetitive text gives, is cut
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = whole[np.repeat(run, parts)] + part * LONGEST
    n = np.minimum(np.repeat(length, parts) - part * LONGEST, LONGEST)
    anchor, last = least[start], start + n - 1
    here = np.concatenate([[0], np.cumsum(grams[:len(least)] == least)])
    places = here[last + 1] - here[start]
    for k in range(1, WINDOW - GRAM + 1):
        places += grams[last + k] == anchor
    group = anchor
    if frequent is not None:
        group = np.where(passing(anchor, frequent), window_hashes(hashes, WINDOW)[start], anchor)
    return {"doc": doc[start], "first": place[start], "n": n, "anchor": anchor.view(np.int64),
            "group": group.view(np.int64), "places": places, "data": words.data, "from": words.start[start],
            "to": words.end[last + WINDOW - 1]}


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """Anchors with two places or more in the corpus, and their number of places ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, 0, 8 << 20)):
            found = slices(part.column(0))
            anchor, at = np.unique(found["anchor"], return_inverse=True)
            n = np.bincount(at.reshape(-1), found["places"], len(anchor)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(n)], names=["anchor", "n"])

    return docs.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(
        F.sum("n").alias("n")).where("n > 1")


def repeated_stretches(texts: pa.Array, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slice number, first and last word (exclusive) of stretches whose every window occurs twice or more.

    ``times`` says how often a slice occurs; windows are looked for in all slices.  For the last
    undecided window, first a part that the windows before it share is searched: if it occurs once,
    they all do.  Otherwise the window is matched backwards from its end for as long as two occurrences are left.
    """
    words = split_words(texts)
    known, codes = np.unique(words.hashes(), return_inverse=True)
    codes = codes.reshape(-1) + 1
    sizes, n = np.diff(words.first), len(texts)
    text = np.zeros(len(words) + n, np.int64)
    text[np.arange(len(words)) + np.repeat(np.arange(n), sizes)] = codes
    twice = np.repeat(times > 1, sizes + 1)
    index = FMIndex(np.concatenate([text, text[twice]]), len(known) + 1)
    first = words.first[:-1]
    open_ = sizes - WINDOW  # the last undecided window of each slice
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    live = np.flatnonzero(open_ >= 0)
    full = np.zeros(n, bool)
    end = np.maximum(WINDOW, open_ + GRAM)
    at = end.copy()
    low, high = np.zeros(n, np.int64), np.full(n, index.size, np.int64)

    def restart(rows: np.ndarray, whole: bool) -> None:
        full[rows], low[rows], high[rows] = whole, 0, index.size
        end[rows] = at[rows] = open_[rows] + WINDOW if whole else np.maximum(WINDOW, open_[rows] + GRAM)

    while len(live):
        a, b = index.extend(codes[first[live] + at[live] - 1], low[live], high[live])
        more = b - a > 1
        on, off = live[more], live[~more]
        low[on], high[on], at[on] = a[more], b[more], at[on] - 1
        # A part searched in advance that occurs twice says nothing: match the window itself.
        restart(on[~full[on] & (at[on] <= open_[on])], True)
        done = on[full[on] & (at[on] == 0)]
        ended = off[full[off]]
        shared = off[~full[off]]
        hit = np.concatenate([done, ended[at[ended] <= open_[ended]]])
        found.append((hit, at[hit], end[hit]))
        open_[ended] = np.minimum(at[ended], open_[ended]) - 1
        open_[shared] = end[shared] - WINDOW - 1
        open_[done] = -1
        restart(off, False)
        live = live[open_[live] >= 0]
    row, low, high = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return row, low, high


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of the slices of each shard, a run of whole groups."""

    def search(groups: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(groups).combine_chunks()
        texts = table.column("slice").combine_chunks()
        row, first, last = repeated_stretches(texts, table.column("n").to_numpy())
        raw = texts.cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
        name = hash_spans(np.frombuffer(raw.buffers()[2] or b"", np.uint8), offsets[:-1], offsets[1:]).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [table.column("part").combine_chunks().take(pa.array(row)), pa.array(name[row]), pa.array(first),
             pa.array(last)], names=["part", "name", "low", "high"])

    held, size = [], 0
    for group in grouped(batches, 1):
        held.append(group)
        size += group.column("slice").nbytes // 6
        if size >= SHARD_WORDS:
            yield search(held)
            held, size = [], 0
    if held:
        yield search(held)


def choose_slices(docs: DataFrame) -> Callable[[pa.Array], dict[str, np.ndarray]]:
    """What tasks call to get the slices of texts that may repeat, with ``name``, a hash of their bytes."""
    anchors = materialize(repeated_anchors(docs), "anchors")
    share = docs.sparkSession.sparkContext.broadcast
    repeated = share(key_filter(anchors, F.col("anchor")))
    frequent = share(key_filter(anchors.where(F.col("n") >= FREQUENT), F.col("anchor")))

    def chosen(texts: pa.Array) -> dict[str, np.ndarray]:
        found = slices(texts, frequent.value)
        rows = np.flatnonzero(passing(found["anchor"], repeated.value))
        found = {k: v if k == "data" else v[rows] for k, v in found.items()}
        found["data"] = np.frombuffer(found["data"].tobytes().translate(TO_SPACE), np.uint8)
        found["name"] = hash_spans(found["data"], found["from"], found["to"]).view(np.int64)
        return found

    return chosen


def distinct_slices(docs: DataFrame, chosen: Callable[[pa.Array], dict[str, np.ndarray]]) -> DataFrame:
    """(part, slice, n): each different slice once with its number of places, rows of a group side by side."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, 0, 8 << 20)):
            found = chosen(part.column(0))
            raw = found["data"].tobytes()
            _, at, n = np.unique(found["name"], return_index=True, return_counts=True)  # copies in a batch travel once
            for k in range(0, len(at), ROWS):
                rows = at[k:k + ROWS]
                cut = [raw[a:b] for a, b in zip(found["from"][rows].tolist(), found["to"][rows].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["group"][rows]), pa.array(cut, pa.binary()), pa.array(n[k:k + ROWS])],
                    names=["part", "slice", "n"])

    parts = docs.select("text").mapInArrow(contents, "part bigint, slice binary, n bigint").repartition("part")
    return parts.groupBy("part", "slice").agg(F.sum("n").alias("n")).sortWithinPartitions("part")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Spans of words to remove: doc_id, text_hash, and ``spans`` of ``low`` to ``high`` (exclusive)."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    chosen = choose_slices(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, 2, 8 << 20)):
            found = chosen(part.column(2))
            doc = pa.array(found["doc"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["group"]), pa.array(found["name"]), part.column(0).take(doc), part.column(1).take(doc),
                 pa.array(found["first"])], names=["part", "name", "doc_id", "text_hash", "first"])

    stretches = materialize(distinct_slices(docs, chosen).mapInArrow(
        search_shards, "part bigint, name bigint, low bigint, high bigint"), "stretches")
    places = docs.mapInArrow(occurrences,
                             f"part bigint, name bigint, doc_id {id_type}, text_hash bigint, first bigint")
    spans = places.join(stretches, ["part", "name"]).select(
        "doc_id", "text_hash", F.expr("struct(first + low as low, first + high as high)").alias("span"))
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("spans"))


def cut_texts(docs: DataFrame, keep: list[str], with_text: bool) -> DataFrame:
    """Columns ``keep`` with n_words, n_removed and either the kept words as ``text`` or their checksum.

    A text without removed words stays as it is; from others the removed words go with the white space
    around them, and the rest is joined by single spaces.
    """
    spans = find_repeats(docs).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash", "spans": "_spans"})
    rows = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    # Spans travel in front of the text as "low-high,...": digits and a blank never mix with its first word.
    head = F.coalesce(F.array_join(F.transform("_spans", lambda s: F.concat_ws("-", s["low"], s["high"])), ","), F.lit(""))
    rows = rows.withColumn("_both", F.concat(head, F.lit(" "), F.coalesce("text", F.lit(""))))

    def cut(texts: pa.Array) -> dict[str, pa.Array]:
        made, sizes, removed = [], [], []
        for both in texts.cast(pa.binary()).to_pylist():
            spans, _, text = both.partition(b" ")
            words = text.split()
            kept = words
            if spans:
                keep = np.ones(len(words), bool)
                for span in spans.split(b","):
                    low, high = span.split(b"-")
                    keep[int(low):int(high)] = False
                kept = [words[k] for k in np.flatnonzero(keep)]
            sizes.append(len(words))
            removed.append(len(words) - len(kept))
            made.append((b" ".join(kept) if spans else text) if with_text
                        else hashlib.sha256(b" ".join(kept)).hexdigest())
        last = pa.array(made, pa.binary()).cast(pa.string()) if with_text else pa.array(made, pa.string())
        return {"n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "text" if with_text else "kept_sha256": last}

    name = "text" if with_text else "kept_sha256"
    return map_texts(rows, "_both", cut, f"n_words bigint, n_removed bigint, {name} string", keep)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages found elsewhere, and a checksum of the rest."""
    return cut_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"], with_text=False)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated passages; those of which nothing is left go.  Other columns stay as they are."""
    return with_own_names(docs, leave_out_repeats)


def leave_out_repeats(docs: DataFrame) -> DataFrame:
    rest = cut_texts(docs, [c for c in docs.columns if c != "text"], with_text=True)
    rest = rest.where("n_removed < n_words or n_words = 0")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)
