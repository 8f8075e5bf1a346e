"""Full-batch training: exact gradients, dropout, and results that do not depend on how the graph is cut."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom import jobs
from graphloom.operators import graph as gr
from graphloom.plans import fullbatch as fb
from graphloom.plans.model import GatShape, ParamSet

SHAPE = GatShape(in_feats=5, n_hidden=3, n_heads=2, n_layers=3, n_classes=4)


@pytest.fixture(scope="module")
def graph(spark):
    """A made-up graph: node 0 has an edge from every node, two edges are parallel, one node has no edge at all."""
    n = 60
    nodes = spark.range(n + 1).select(
        (F.col("id") * 7).alias("node_id"),
        F.transform(F.sequence(F.lit(1), F.lit(5)), lambda j: F.sin(j * (F.col("id") + 1))).alias("features"),
        F.when(F.col("id") % 5 > 0, (F.col("id") % 4).cast("int")).alias("label"),
        (F.col("id") % 5 > 1).alias("train_mask"), (F.col("id") % 5 == 1).alias("val_mask"), F.lit(False).alias("test_mask"))
    hops = spark.range(n).select("id", F.explode(F.expr("array(id, 0, (id + 3) % 60, (id * 11) % 60)")).alias("to"))
    edges = hops.select((F.col("id") * 7).alias("src"), (F.col("to") * 7).alias("dst"))
    return gr.Graph(nodes.cache(), gr.number_parallel_edges(edges.union(edges.limit(1))).cache())


def weights(seed=0):
    rng = np.random.default_rng(seed)
    values = {(layer, name): rng.normal(0, 0.5, size) for layer, name, size in SHAPE.tensors()}
    zero = {key: np.zeros_like(x) for key, x in values.items()}
    return ParamSet(SHAPE, values, zero, zero)


def test_gradient_with_dropout_is_the_slope_of_the_loss(graph):
    params, plan, drop = weights(1), fb.FullBatch.of(graph, SHAPE), fb.Dropout(0.2, 0.3, 0.5, seed=9)

    def loss(changed):
        scored, _ = plan.forward(changed, 0.2, drop, 4)
        return plan.log_probs(scored).where("splits & 1 > 0").agg(
            F.avg(-F.element_at("log_probs", F.col("label") + 1))).first()[0]

    scored, _ = plan.forward(params, 0.2, drop, 4)
    found = plan.gradients(scored, params, 0.2, drop, 4)
    # One direction through all weights at once.
    way, eps = weights(2).values, 1e-5
    ends = [loss(ParamSet(SHAPE, {key: x + sign * eps * way[key] for key, x in params.values.items()})) for sign in (1, -1)]
    slope = sum((found[key] * way[key]).sum() for key in found)
    assert abs(slope) > 0.01 and (ends[0] - ends[1]) / (2 * eps) == pytest.approx(slope, rel=1e-5)


def test_results_do_not_depend_on_blocks_or_partitions(spark, graph, monkeypatch):
    drop = fb.Dropout(0.1, 0.1, 0.5)
    whole, log, _ = fb.train_full_batch(graph, weights(), 3, 0.05, 0.2, drop)
    monkeypatch.setattr(fb, "EDGES_PER_BLOCK", 20)  # node 0's edges then lie in several blocks
    cut = gr.Graph(graph.nodes.repartition(7), graph.edges.repartition(5))
    again, other, _ = fb.train_full_batch(cut, weights(), 3, 0.05, 0.2, drop)
    assert [r[0] for r in log] == [0, 1, 2, 3] and log[3][1] < log[0][1] and log[0][3] is None
    assert np.allclose([r[1:3] for r in log], [r[1:3] for r in other], atol=1e-9)
    for key, value in whole.values.items():
        assert np.allclose(value, again.values[key], atol=1e-9)


def test_without_train_nodes_the_weights_stay(graph):
    none = gr.Graph(graph.nodes.withColumn("train_mask", F.lit(False)), graph.edges)
    params, log, _ = fb.train_full_batch(none, weights(), 2, 0.05, 0.2)
    assert [r[:2] for r in log] == [(0, None), (1, None), (2, None)] and log[0][2] == log[2][2] is not None
    assert all((params.values[key] == x).all() for key, x in weights().values.items())
    with pytest.raises(ValueError, match="label"):
        fb.FullBatch.of(gr.Graph(graph.nodes.withColumn("label", F.lit(9)), graph.edges), SHAPE)


def test_saved_run_is_trained_and_written(spark, data_root):
    from graphloom.session import table_path

    rows = jobs.train_gat_full_batch(spark, f"{data_root}/sf0.001", steps=4).orderBy("step").collect()
    assert [r["step"] for r in rows] == [0, 1, 2, 3, 4] and rows[4]["loss"] < rows[0]["loss"]
    saved = spark.read.parquet(table_path(spark, f"checkpoints/run_id={jobs.FULL_BATCH_RUN}/ckpt_step=4"))
    assert saved.count() == 12 and saved.where("adam_m is null").isEmpty()
    assert spark.read.parquet(table_path(spark, f"predictions_run_{jobs.FULL_BATCH_RUN}")).count() > 0


def test_a_node_with_many_edges_belongs_to_few_blocks(spark, monkeypatch):
    nodes = spark.range(200).select(
        F.col("id").alias("node_id"), F.array_repeat(F.lit(1.0), 5).alias("features"), F.lit(0).alias("label"),
        F.lit(True).alias("train_mask"), F.lit(False).alias("val_mask"), F.lit(False).alias("test_mask"))
    edges = spark.range(200 * 50).select((F.col("id") % 200).alias("src"), F.expr("(id * 7 + id div 200) % 200").alias("dst"),
                                         F.lit(0).alias("dup"))
    monkeypatch.setattr(fb, "EDGES_PER_BLOCK", 100)
    plan = fb.FullBatch.of(gr.Graph(nodes, edges), SHAPE)
    assert plan.n_blocks == 100
    assert plan.nodes.agg(F.max(F.size("blocks"))).first()[0] <= 20  # one row and one column of ten blocks
