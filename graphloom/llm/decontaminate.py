"""Find benchmark passages inside training documents through an FM-index per shard of documents.

A passage is ``width`` consecutive words of a benchmark item, or the whole item
if it is shorter.  Each task indexes its own documents and searches all
passages in the index, so no document leaves its task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import map_texts, with_own_names
from graphloom.llm.fm_index import FMIndex
from graphloom.llm.words import PUNCTUATION, split_words
from graphloom.session import materialize

SPANS = "n_words bigint, n_hit bigint, spans array<struct<first:bigint,last:bigint>>, item_ids array<string>"


class Passages:
    """The distinct passages of a block of benchmark items, as codes of the block's own vocabulary."""

    def __init__(self, items: pa.Table, width: int):
        texts = items.column("text").combine_chunks()
        words = split_words(texts, PUNCTUATION, lower=True)
        self.vocabulary, codes = np.unique(words.hashes(), return_inverse=True)
        codes = codes + 1
        sizes = np.diff(words.first)
        n = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
        item = np.repeat(np.arange(len(sizes)), n)
        start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
        length = np.minimum(sizes[item], width)
        padded = np.concatenate([codes, np.zeros(width, np.int64)])
        rows = padded[start[:, None] + np.arange(width)] * (np.arange(width) < length[:, None])
        self.rows, passage = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(axis=1)
        # Items that share an id count as one.
        self.ids, named = np.unique(np.array(items.column("item_id").cast(pa.string()).fill_null("").to_pylist(), object),
                                    return_inverse=True)
        pairs = np.unique(np.stack([passage.reshape(-1), named[item]], axis=1), axis=0)
        self.item, self.first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary codes from 1; 0 for words that no item holds."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``first`` to ``last`` (exclusive), and the range each comes from."""
    n = last - first
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[of], of


def find_in_shard(texts: pa.Array, passages: Passages, sample: int = 8) -> dict[str, pa.Array]:
    """Merged word spans of all passage occurrences in each text, and the items they come from."""
    words = split_words(texts, PUNCTUATION, lower=True)
    n_docs, sizes = len(texts), np.diff(words.first)
    covered = np.zeros(len(words) + 1, np.int32)
    doc_item = np.zeros((0, 2), np.int64)
    if len(words) and len(passages.rows):
        text = np.zeros(len(words) + n_docs, np.int64)
        place = np.arange(len(words)) + np.repeat(np.arange(n_docs), sizes)
        text[place] = passages.encode(words.hashes())
        keep = text > 0
        keep[1:] |= keep[:-1]  # one separator stands for a run of foreign words
        keep[-1] = True
        word = np.zeros(len(text), np.int64)
        word[place] = np.arange(len(words))
        index = FMIndex(text[keep], len(passages.vocabulary) + 1, sample)
        rows, found = expand(*index.search(passages.rows, passages.lengths))
        start = word[keep][index.locate(rows)]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + passages.lengths[found], -1)
        doc = np.searchsorted(words.first, start, "right") - 1
        hits = np.unique(np.stack([doc, found], axis=1), axis=0)
        at, of = expand(passages.first[hits[:, 1]], passages.first[hits[:, 1] + 1])
        doc_item = np.unique(np.stack([hits[of, 0], passages.item[at]], axis=1), axis=0)
    hit = np.concatenate([[False], np.cumsum(covered)[:-1] > 0, [False]])
    # Spans of neighbouring documents may touch; cut them where a document starts.
    begins = np.zeros(len(words) + 1, bool)
    begins[words.first[:-1]] = True
    first = np.flatnonzero(hit[1:] & (~hit[:-1] | begins))
    last = np.flatnonzero(hit[1:-1] & (~hit[2:] | begins[1:])) + 1
    first = first[:len(last)]
    of_doc = np.searchsorted(words.first, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - words.first[of_doc]), pa.array(last - words.first[of_doc])],
                                       names=["first", "last"])
    n_hit = np.zeros(n_docs, np.int64)
    np.add.at(n_hit, of_doc, last - first)
    bounds = np.arange(n_docs + 1)
    return {
        "n_words": pa.array(sizes), "n_hit": pa.array(n_hit),
        "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(of_doc, bounds), pa.int32()), spans),
        "item_ids": pa.ListArray.from_arrays(pa.array(np.searchsorted(doc_item[:, 0], bounds), pa.int32()),
                                             pa.array(passages.ids[doc_item[:, 1]], pa.string())),
    }


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], width: int = 13,
                  block_bytes: int = 8 << 20) -> DataFrame:
    """Per document: columns ``keep``, ``n_words``, ``n_hit`` (words inside occurrences), merged ``spans``
    of words ``first`` to ``last`` (exclusive) and the sorted ``item_ids`` found.

    Words are lower-cased ASCII letters, digits and any other non-ASCII characters.
    A null or empty text has no words and no hits; null or wordless items are
    never found; items that share an id are reported once, a null id as an
    empty string.  Benchmarks above ``block_bytes`` are searched block by block,
    each pass adding its spans to the same document row, so tasks never hold more
    than one block and results do not depend on its size.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    rows_of = docs
    if n_blocks > 1:  # each row gets a number, written down so that all passes agree on it
        rows_of = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("own"), "text"),
                              "numbered-documents")
    parts = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block) if n_blocks > 1 else items
        passages = docs.sparkSession.sparkContext.broadcast(Passages(rows.toArrow(), width))
        parts.append(map_texts(rows_of, "text", lambda texts, p=passages: find_in_shard(texts, p.value), SPANS,
                               keep if n_blocks == 1 else ["row"]))
    if n_blocks == 1:
        return parts[0]
    kept = [c for c in keep if c not in parts[0].columns[1:]]
    return rows_of.select("row", "own").join(merge_blocks(parts, ["row"]), "row").select(
        *[f"own.{c}" for c in kept], *parts[0].columns[1:])


def merge_blocks(parts: list[DataFrame], keep: list[str]) -> DataFrame:
    """One row per document from the spans of several benchmark blocks; ``keep`` must identify a document."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    rows = union.groupBy(*keep).agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("found"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    spans = F.expr("""aggregate(found, cast(array() as array<struct<first:bigint,last:bigint>>), (done, x) ->
        if(size(done) > 0 and x.first <= element_at(done, -1).last,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
                  'last', greatest(x.last, element_at(done, -1).last)))),
           concat(done, array(x))))""")
    rows = rows.withColumn("spans", spans)
    n_hit = F.expr("aggregate(spans, 0L, (n, x) -> n + x.last - x.first)")
    return rows.select(*keep, "n_words", n_hit.alias("n_hit"), "spans", "item_ids")


# A document is contaminated when at least a twentieth of its words lie in benchmark passages.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_passages(docs, benchmark, ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
                        F.expr(CONTAMINATED).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that are contaminated by a benchmark; the others stay unchanged."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return with_own_names(docs, lambda rows: find_passages(rows, benchmark, rows.columns).where(f"not ({CONTAMINATED})"))
