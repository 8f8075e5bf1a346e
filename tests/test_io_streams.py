"""CSV round trips, malformed files, and streaming jobs against their batch versions."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from graphloom import jobs
from graphloom.streaming import jobs as streaming


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _write_csv(df, path):
    (df.write.mode("overwrite").option("header", "false").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nanValue", "NaN").option("positiveInf", "Infinity").option("negativeInf", "-Infinity").csv(path))


PAIRS = [
    (streaming.stream_ingest_edges, jobs.ingest_edges),
    (streaming.stream_step_log_upsert, jobs.step_log_upsert),
    (streaming.stream_training_log, jobs.training_log),
    (streaming.stream_merge_metrics, jobs.merge_metrics),
]


@pytest.mark.parametrize("stream,batch", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch_and_restarts(spark, odd, stream, batch):
    first = stream(spark, odd)
    expected = batch(spark, odd)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    again = stream(spark, odd)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_stream_quarantine_matches_rejects(spark, odd):
    streaming.stream_ingest_edges(spark, odd)
    q = streaming.stream_quarantine(spark, odd)
    rejected = jobs.validate_edges(spark, odd)
    grouped = q.groupBy("src", "dst", "reason").count().withColumnRenamed("count", "n_rows")
    assert grouped.exceptAll(rejected).count() == 0 and rejected.exceptAll(grouped).count() == 0


def _split_table(spark, src_dir, name, out_dir, parts):
    """Write ``name`` as a folder of ``parts`` files in arrival (row) order; returns the file paths."""
    import pyarrow.parquet as pq
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    return [(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet")) for i in range(parts)]


@pytest.mark.parametrize("stream,batch,table", [
    (streaming.stream_step_log_upsert, jobs.step_log_upsert, "step_log"),
    (streaming.stream_training_log, jobs.training_log, "step_log"),
    (streaming.stream_merge_metrics, jobs.merge_metrics, "eval_reports"),
], ids=["upsert", "training_log", "metrics"])
def test_stream_resumes_with_new_files(spark, odd, stream, batch, table):
    import pyarrow.parquet as pq
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = _split_table(spark, odd, table, d, 3)
    pq.write_table(*pieces[0])
    stream(spark, d)
    for piece in pieces[1:]:
        pq.write_table(*piece)
    got = stream(spark, d)
    want = batch(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
