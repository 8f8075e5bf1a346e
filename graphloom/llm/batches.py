"""Run a function over the texts of a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20


def pieces(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    first = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += int(size)
    if first < batch.num_rows:
        yield batch.slice(first)


def with_own_names(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` makes of ``docs``, which it must return with the same columns.

    It sees columns other than ``doc_id``, ``text`` and ``n_chars`` under names that no operator adds, so a document's own
    values always come through.
    """
    names = [c if c in ("doc_id", "text", "n_chars") else f"own{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def map_texts(df: DataFrame, text: str, fn: Callable[[pa.Array], dict[str, pa.Array]], schema: str,
              keep: list[str], max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Columns ``keep`` plus what ``fn`` makes of the texts, row by row.

    ``fn`` gets whole texts (null where null) and returns one array per field of
    ``schema``, a DDL string without types' defaults.  A kept column named like a
    result column gives way to the result.
    """
    results = [f.name for f in df.sparkSession.createDataFrame([], schema).schema.fields]
    keep = [c for c in keep if c not in results]
    kept = df.select(*[df[c].alias(f"k{i}") for i, c in enumerate(keep)], df[text].alias("text"))
    types = ", ".join([f"k{i} {df.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)] + [schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, batch.num_columns - 1, max_bytes):
                made = fn(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *[made[name] for name in results]],
                    names=[*[f"k{i}" for i in range(len(keep))], *results])

    out = kept.mapInArrow(run, types)
    return out.toDF(*keep, *results)
