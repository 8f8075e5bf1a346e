"""Pack tokenised documents into training sequences with as little padding as possible.

Documents are cut into full sequences and one remainder each.  Remainders are
packed by minimum bin slack: a bitset of reachable sums tells which multiset
of remaining lengths fills a sequence best, and that filling is repeated while
its lengths last.  Only the count of each length is needed for the plan, so
its size depends on the sequence length and not on the data.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.llm.batches import map_texts
from graphloom.llm.tokens import TextEncoder, tokenizer_json
from graphloom.session import materialize

SEQUENCE = 4096
TEXT_END = 2
PIECES = "pieces array<struct<start:bigint,length:bigint,ids_crc32:bigint>>, doc_tokens bigint"


def token_pieces(texts: pa.Array, definition: str, capacity: int, end_id: int) -> dict[str, pa.Array]:
    """Each text's ids cut every ``capacity`` ids, as start, length and checksum of the pieces."""
    ids, first = TextEncoder.of(definition).encode(texts, end_id)
    sizes = np.diff(first)
    n = -(-sizes // capacity)
    bounds = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(sizes)), n)
    start = (np.arange(len(doc)) - bounds[doc]) * capacity
    length = np.minimum(sizes[doc] - start, capacity)
    raw = memoryview(ids.astype("<u4").tobytes())
    begin = (first[doc] + start) * 4
    crc = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist())]
    rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                                      names=["start", "length", "ids_crc32"])
    return {"pieces": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), "doc_tokens": pa.array(sizes)}


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The multiset of available lengths, the longest included, whose sum comes closest to ``capacity``.

    ``reached`` has bit s set when the lengths so far can sum to s; the bitset
    before each item is kept to walk back from the best sum.  Equal lengths
    enter as groups of 1, 2, 4... copies.  If no filling is exact, the largest
    power of two counts as exact where it is more than half of the best sum,
    because such a sequence needs no padding.
    """
    longest = max(counts)
    space = capacity - longest
    mask, reached, steps = (1 << (space + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length] - (length == longest), space // length), 1
        while left > 0:
            group = min(group, left)
            steps.append((reached, length, group))
            reached |= (reached << (length * group)) & mask
            left, group = left - group, group * 2
        if reached >> space:
            break
    total = reached.bit_length() - 1
    power = 1 << ((total + longest).bit_length() - 1)
    if total < space and power >= longest and reached >> (power - longest) & 1:
        total = power - longest
    used = Counter({longest: 1})
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            used[length] += group
            total -= length * group
    return used


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Fillings and how many sequences repeat each, until no length is left."""
    counts, plan = {k: n for k, n in counts.items() if n}, []
    while counts:
        used = fullest(counts, capacity)
        times = min(counts[k] // n for k, n in used.items())
        plan.append((used, times))
        for k, n in used.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return plan


def slots(plan: list[tuple[Counter, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of a length go: from rank ``low`` on, ``copies`` pieces in each of ``times`` sequences
    from ``sequence`` on, the first at ``offset``."""
    taken, sequence, rows = Counter(), 0, []
    for used, times in plan:
        offset = 0
        for length, copies in sorted(used.items(), reverse=True):
            rows.append((length, taken[length], taken[length] + copies * times, copies, sequence, offset))
            taken[length] += copies * times
            offset += copies * length
        sequence += times
    return rows


def number_within(df: DataFrame, key: str, order: list[str], rows_per_task: int = 500_000) -> DataFrame:
    """Add ``rank``, from 0 without gaps within each ``key``; a frequent key is numbered by many tasks."""
    salts = -(-df.count() // rows_per_task) or 1
    df = df.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    before = df.groupBy(key, "salt").count().selectExpr(
        key, "salt", f"sum(count) over (partition by {key} order by salt) - count as before")
    ranked = df.selectExpr("*", f"row_number() over (partition by {key}, salt order by {', '.join(order)}) - 1 as rank")
    return ranked.join(before, [key, "salt"]).withColumn("rank", F.col("rank") + F.col("before")).drop("salt", "before")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE, end_id: int = TEXT_END,
                   tokenizer_folder: str | None = None) -> DataFrame:
    """One row per piece: doc_id, start (ids of the document before it), length, ids_crc32, doc_tokens,
    sequence_id and offset in the sequence.

    Every document's ids end with ``end_id``; a null or empty text is that id
    alone.  Each id lies in exactly one piece, sequences are gapless from
    offset 0, and repeated rows are packed as often as they occur.
    """
    spark, definition = docs.sparkSession, tokenizer_json(tokenizer_folder)
    cut = map_texts(docs, "text", lambda texts: token_pieces(texts, definition, capacity, end_id), PIECES,
                    ["doc_id"], max_bytes=4 << 20)
    pieces = materialize(cut.select("doc_id", "doc_tokens", F.inline("pieces")), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    schema = T.StructType([T.StructField(c, T.LongType()) for c in
                           ("length", "low", "high", "copies", "first_sequence", "first_offset")])
    places = spark.createDataFrame(slots(plan_fillings(counts, capacity)), schema)
    ranked = number_within(pieces, "length", ["doc_id", "start"]).alias("p")
    spread = F.expr("rank - low")
    return (ranked.join(F.broadcast(places).alias("s"),
                        F.expr("p.length = s.length and rank >= low and rank < high"))
            .select("doc_id", "start", "p.length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.floor(spread / F.col("copies"))).alias("sequence_id"),
                    (F.col("first_offset") + spread % F.col("copies") * F.col("p.length")).alias("offset")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that earlier steps kept, packed into sequences of 4,096 tokens."""
    return pack_documents(docs)
