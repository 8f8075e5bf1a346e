"""The numbered export, edges under updates, explanations of errors, and numbering that does not rely on the planner."""

from __future__ import annotations

from datetime import datetime, timedelta

from oracle import assert_same, rows_equal
from pyspark.sql import functions as F

from graphloom import jobs
from graphloom.operators import batching, ingest_sql
from graphloom.operators import edge_updates as eu
from graphloom.plans import attention_sql
from graphloom.session import table_path
from graphloom.streaming import jobs as streaming


def test_numbered_graph(spark, sf):
    edges = jobs.export_graph(spark, sf).cache()
    assert_same(edges, sf, ingest_sql.NUMBERED_EDGES)
    nodes = spark.read.parquet(table_path(spark, "export/nodes"))
    assert nodes.columns[:3] == ["node_ix", "node_id", "features"]
    back = edges.join(nodes.selectExpr("node_ix as src_ix", "node_id as src"), "src_ix").join(
        nodes.selectExpr("node_ix as dst_ix", "node_id as dst"), "dst_ix").select("src", "dst")
    want = jobs.prepare_graph(spark, sf).select("src", "dst")
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_numbers_have_no_gaps_when_exchanges_are_not_reused(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).select(F.xxhash64("id").alias("key"))
        found = batching.dense_ordinal(rows, ["key"], "n", partitions=16)
        assert found.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (0, 299_999, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_edges_follow_their_updates(spark, sf):
    found = streaming.stream_edge_updates(spark, sf)
    assert_same(found, sf, ingest_sql.UPDATED_EDGES)
    root = streaming.stream_root(spark, "edge_updates", f"{sf}/edge_updates.parquet")
    assert_same(spark.read.parquet(f"{root}/quarantine").groupBy("reason").count(), sf, ingest_sql.REJECTED_UPDATES)


def test_updates_may_arrive_in_any_order_and_after_a_stop(spark, sf, tmp_path):
    """One file of updates a run, the latest changes first, some sent twice; the last run finds nothing new."""
    import shutil

    for name in ("node_feats", "edge_list"):
        shutil.copy(f"{sf}/{name}.parquet", tmp_path)
    updates = spark.read.parquet(f"{sf}/edge_updates.parquet")
    middle = updates.agg(F.expr("percentile(cast(changed_at as double), 0.5)")).first()[0]
    late = F.col("changed_at").cast("double") < middle
    folder = f"{tmp_path}/edge_updates.parquet"
    for part in (updates.where(~late), updates.where(late).union(updates.where(~late).limit(500)), None):
        if part is not None:
            part.coalesce(1).write.mode("append").parquet(folder)
        found = streaming.stream_edge_updates(spark, str(tmp_path)).collect()
    got, want = rows_equal(found, streaming.stream_edge_updates(spark, sf).collect())
    assert got == want


def test_ties_and_parallel_edges(spark):
    """Made-up updates at times 1, 2, 3: an addition comes before a removal of the same time."""
    at = [datetime(2026, 3, 2) + timedelta(hours=h) for h in range(4)]
    edges = spark.createDataFrame([(1, 2, 0), (1, 2, 1), (3, 4, 0), (5, 5, 0), (6, 7, 0)], "src long, dst long, dup int")
    rows = [(1, 2, False, at[1]),                        # had two edges and keeps them
            (3, 4, True, at[2]), (3, 4, False, at[2]),   # a tie: gone
            (5, 5, True, at[1]),                         # a loop: unchanged
            (6, 7, False, at[3]), (6, 7, True, at[2]),   # removed, then added again
            (8, 9, False, at[1])]                        # new
    changes = eu.latest_changes(spark.createDataFrame(rows, "src long, dst long, removed boolean, changed_at timestamp"))
    found = sorted(tuple(r) for r in eu.apply_changes(edges, changes).collect())
    assert found == [(1, 2, 0), (1, 2, 1), (5, 5, 0), (6, 7, 0), (8, 9, 0)]


def test_neighbours_behind_wrong_predictions(spark, sf):
    found = jobs.explain_errors(spark, sf).cache()
    assert_same(found, sf, attention_sql.ERROR_NEIGHBOURS)
    assert found.groupBy("node_id").agg(F.sum("weight").alias("w")).where("w > 1.000001").isEmpty()
    assert jobs.explain_errors(spark, sf, k=10_000).groupBy("node_id").agg(F.sum("weight").alias("w")).where(
        "abs(w - 1) > 1e-9").isEmpty()
