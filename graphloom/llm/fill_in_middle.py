"""Rearrange documents for fill-in-the-middle training: a model sees prefix and suffix and continues with the middle.

Cuts fall between letter runs and single other characters, at places drawn from a hash of the document's id, so
every run gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import BATCH_BYTES, pieces
from graphloom.llm.boundary_set import BoundarySet
from graphloom.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])


def cut_places(texts: pa.Array, one: np.ndarray, two: np.ndarray) -> dict[str, np.ndarray]:
    """Units of each text, and its code points before the first and between both drawn cuts.

    A text of n units has n + 1 boundaries; each draw picks one of them by its remainder.
    """
    data, offsets = text_bytes(texts)
    letter, begins = LETTER[data], (data & 0xC0) != 0x80
    marks = np.ones(len(data) + 1, bool)
    marks[:-1] = begins
    marks[1:-1] &= ~(letter[1:] & letter[:-1])
    marks[offsets] = True
    boundaries = BoundarySet(marks)
    before = boundaries.rank(offsets)
    n = np.diff(before)
    cuts = [before[:-1] + (draw % (n + 1)) for draw in (one, two)]
    places = [boundaries.select(f(*cuts)) for f in (np.minimum, np.maximum)]
    chars = np.concatenate([[0], np.cumsum(begins)])
    first, last = chars[places[0]], chars[places[1]]
    return {"n": n, "prefix_chars": first - chars[offsets[:-1]], "middle_chars": last - first}


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    def after(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, -1)

    def before(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    parts = {
        "psm": (before(after(output, PREFIX), SUFFIX), before(after(output, SUFFIX), MIDDLE)),
        "spm": (before(after(output, PREFIX), MIDDLE), before(after(output, SUFFIX), PREFIX)),
    }
    whole = F.when(form == "plain", output)
    for name, (prefix, suffix) in parts.items():
        whole = whole.when(form == name, F.concat(prefix, after(output, MIDDLE), suffix))
    return whole


def rearrange(docs: DataFrame, keep: list[str], seed: int = 1, plain_percent: int = 10,
              suffix_first_percent: int = 20) -> DataFrame:
    """Columns ``keep`` plus ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is psm (prefix, suffix, middle), spm (suffix first) or plain, which leaves the text as it is.  Plain are
    the drawn share, empty and null texts (both give an empty output) and texts that hold one of the three marks.  The
    draws come from ``seed`` and ``doc_id``; rows with equal ids and texts get equal results, and a null id counts as an
    empty one.  A kept column named like a result column gives way to it.
    """
    results = ["n", "form", "prefix_chars", "middle_chars", "output"]
    keep = [c for c in keep if c not in results]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draws = F.transform(F.sequence(F.lit(0), F.lit(3)),
                        lambda k: F.conv(F.substring(digest, k * 8 + F.lit(1), F.lit(8)), 16, 10).cast("bigint"))
    rows = docs.select(*[docs[c].alias(f"k{i}") for i, c in enumerate(keep)], draws.alias("draws"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))
    kept = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, batch.num_columns - 1, BATCH_BYTES):
                draws = part.column(part.num_columns - 2).flatten().to_numpy().reshape(-1, 4)
                made = cut_places(part.column(part.num_columns - 1), draws[:, 0], draws[:, 1])
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, made.values())],
                                                 names=[*part.schema.names, *made])

    rows = rows.mapInArrow(cut, f"{kept}, n bigint, prefix_chars bigint, middle_chars bigint")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("draws")[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.withColumn("form", form)
    end = F.col("prefix_chars") + F.col("middle_chars")
    prefix = F.expr("substring(text, 1, int(prefix_chars))")
    middle = F.expr("substring(text, int(prefix_chars + 1), int(middle_chars))")
    suffix = F.substring("text", (end + 1).cast("int"), F.length("text"))
    output = F.when(F.col("form") == "plain", F.col("text")).when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    cuts = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return rows.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "n", "form", *cuts, output.alias("output"))


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged, with checksums of the output and of the text restored from it."""
    found = rearrange(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
