"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from graphloom import jobs
from graphloom.plans import attention as att
from graphloom.sources.tables import Tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_messages_are_partially_aggregated_before_the_shuffle(spark, sf):
    settings, params, _ = jobs.load_checkpoint(Tables(spark, sf), 103)
    g = jobs._graph(spark, sf)
    hidden = g.nodes.select("node_id", F.col("features").alias("h"))
    proj = att.project_nodes(hidden, params.layer(0), 2, 8)
    w = att.softmax_weights(g, att.edge_logits(g, proj, 0.2), 2)
    p = plan(att.aggregate_messages(g, w, proj, 2, 8))
    first_agg = p.index("HashAggregate")
    assert "partial_sum" in p and p.count("HashAggregate") >= 2
    assert first_agg >= 0


def test_hubs_are_salted(spark, sf):
    g = jobs._graph(spark, sf)
    assert g.hot_dst and g.hot_src and len(g.hot_dst) <= 1024
    settings, params, _ = jobs.load_checkpoint(Tables(spark, sf), 103)
    hidden = g.nodes.select("node_id", F.col("features").alias("h"))
    proj = att.project_nodes(hidden, params.layer(0), 2, 8)
    assert "_salt" in plan(att.edge_logits(g, proj, 0.2))


def test_scans_read_only_needed_columns(spark, sf):
    p = plan(jobs.degree_histogram(spark, sf))
    edge_scans = [line for line in p.splitlines() if "src_node_id" in line and line.startswith("ReadSchema")]
    assert edge_scans and all(s == "ReadSchema: struct<src_node_id:bigint,dst_node_id:bigint>" for s in edge_scans)
    p = plan(jobs.epoch_loss_curve(spark, sf))
    step_scans = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert step_scans and all("gpu_mem_mb" not in s and "sample_seconds" not in s for s in step_scans)
    assert all("n_correct" not in s for s in step_scans)


@pytest.mark.parametrize("name", ["validate_nodes", "validate_edges", "label_homophily", "one_way_edges",
                                  "isolated_nodes", "degree_profile", "block_nodes", "batch_two_hop_size",
                                  "nearest_centroid_baseline", "run_report", "average_gradients"])
def test_no_cartesian_products(spark, sf, name):
    p = plan(getattr(jobs, name)(spark, sf))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("end", ["src", "dst"])
def test_validation_splits_the_edges_of_a_hub(spark, end):
    """A made-up hub with half of all edges is spread over tasks without help from adaptive execution."""
    from graphloom.operators import ingest, skew

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        edges = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias(end),
                                           F.col("id").alias("dst" if end == "src" else "src"))
        hubs = skew.heavy_hitters(edges, ["src", "dst"])
        assert hubs.values == {end: [1], "dst" if end == "src" else "src": []}
        joined = ingest.join_endpoint(edges, spark.range(40_000).toDF("node_id"), end, hubs, "left_semi")
        assert joined.count() == 40_000
        tasks = joined.where(f"{end} = 1").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert tasks < 12_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_edges_are_prepared_in_tasks_of_bounded_row_count(spark, monkeypatch):
    """Few bytes an edge must not put millions of edges into one task, and counting equal edges needs no second shuffle."""
    from graphloom.operators import graph, ingest, skew

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    ids = spark.range(4000).toDF("node_id")
    edges = spark.range(40_000).select((F.col("id") * 7 % 4000).alias("src"), (F.col("id") * 11 % 4000).alias("dst"))
    kept = ingest.kept_edges(edges, ids, keep_salt=True)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 2500
    prepared = graph.prepared_edges(kept, ids)
    assert prepared.where("dup = 9").count() == 3996 and prepared.count() == 40_000 - 40 + 4000  # 4 loops, 10 times each


def test_joins_of_many_edges_deal_them_by_row_count(spark, monkeypatch):
    """Both ends are joined in tasks of bounded row count: in validation, and where node values meet a large graph."""
    from graphloom.operators import graph, ingest, skew

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ids = spark.range(4000).toDF("node_id")
        edges = spark.range(40_000).select((F.col("id") * 7 % 4000).alias("src"), (F.col("id") * 11 % 4000).alias("dst"))
        values = ids.select("node_id", F.array(F.lit(1.0)).alias("el"), F.array(F.lit(2.0)).alias("er"))
        large = graph.Graph(ids, edges.withColumn("dup", F.lit(0)), n_edges=40_000)
        for joined in (ingest.kept_edges(edges, ids), att.edge_logits(large, values, 0.2)):
            p = plan(joined)
            for end in ("src", "dst"):
                assert set(re.findall(rf"hashpartitioning\({end}#\d+L, (\d+)\)", p)) == {"40"}
            assert joined.count() == 40_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_edges_dealt_to_tasks_are_numbered_where_they_lie(spark):
    """Numbering parallel edges after validation moves no edge; edges from elsewhere are spread first."""
    from graphloom.operators import graph, ingest

    ids = spark.range(40).toDF("node_id")
    edges = spark.range(400).select((F.col("id") % 40).alias("src"), (F.col("id") % 20).alias("dst"))
    for kept, spread in ((ingest.kept_edges(edges, ids, keep_salt=True), False), (edges, True)):
        numbered = graph.number_parallel_edges(kept)
        assert bool(re.search(r"hashpartitioning\([^)]*_chunk", plan(numbered))) == spread
        assert sorted(r["dup"] for r in numbered.where("src = 7").collect()) == list(range(10))
