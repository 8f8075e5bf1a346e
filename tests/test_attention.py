"""The attention model on a six-node golden graph and against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from reference_impl import gat_forward

from graphloom.operators import graph as gr
from graphloom.plans import attention as att
from graphloom.plans.model import TENSOR_NAMES, GatShape, ParamSet

FEATS = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [1.0, 1.0], 3: [-1.0, 0.5], 4: [0.5, -1.0], 5: [2.0, -0.5]}
LABELS = {0: 0, 1: 1, 2: 0, 3: 1, 4: 1, 5: 0}
SPLIT = {0: "train", 1: "train", 2: "train", 3: "val", 4: "test", 5: "test"}
RAW_EDGES = [(0, 1), (1, 0), (2, 1), (2, 1), (3, 1), (2, 2), (2, 2), (1, 2), (4, 3), (0, 4)]
SHAPE = GatShape(in_feats=2, n_hidden=2, n_heads=2, n_layers=2, n_classes=2)


def golden_params() -> ParamSet:
    """Entry (i, j) of tensor t in layer l is ((7i + 3j + 5t + 11l) mod 13 - 6) / 10."""
    values = {}
    for layer, name, (r, c) in SHAPE.tensors():
        t = TENSOR_NAMES.index(name)
        values[(layer, name)] = np.array([[((7 * i + 3 * j + 5 * t + 11 * layer) % 13 - 6) / 10 for j in range(c)]
                                          for i in range(r)])
    zeros = {k: np.zeros_like(v) for k, v in values.items()}
    return ParamSet(SHAPE, values, zeros, dict(zeros))


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(n, FEATS[n], LABELS[n], SPLIT[n] == "train", SPLIT[n] == "val", SPLIT[n] == "test") for n in FEATS]
    nodes = spark.createDataFrame(rows, "node_id long, features array<double>, label int, train_mask boolean, "
                                        "val_mask boolean, test_mask boolean")
    raw = spark.createDataFrame(RAW_EDGES, "src long, dst long")
    return gr.build_graph(nodes, raw)


def test_golden_graph_edges(golden):
    assert golden.edges.count() == 14


def test_golden_attention_into_node_1(golden):
    params = golden_params()
    hidden = golden.nodes.select("node_id", F.col("features").alias("h"))
    proj = att.project_nodes(hidden, params.layer(0), 2, 2)
    w = att.softmax_weights(golden, att.edge_logits(golden, proj, 0.2), 2)
    alpha = {(r["src"], r["dup"]): r["alpha"] for r in att.edge_attention(golden, w, 2).where("dst = 1").collect()}
    expected = {0: (0.225362, 0.241503), 1: (0.183407, 0.186211), 2: (0.208035, 0.193037), 3: (0.175161, 0.186211)}
    for (src, _dup), a in alpha.items():
        assert np.allclose(a, expected[src], atol=1e-6)
    assert len(alpha) == 5


def test_golden_outputs(golden):
    params = golden_params()
    lp = {r["node_id"]: r["log_probs"] for r in att.infer_full(golden, params, 0.2).collect()}
    expected = {0: (-0.549751, -0.860604), 1: (-0.514910, -0.910195), 2: (-0.518762, -0.904502),
                3: (-0.537318, -0.877823), 4: (-0.586238, -0.812869), 5: (-0.527356, -0.891997)}
    for n, v in expected.items():
        assert np.allclose(lp[n], v, atol=1e-6)
    hidden = golden.nodes.select("node_id", F.col("features").alias("h"))
    h1 = {r["node_id"]: r["h"] for r in att.layer_output(golden, hidden, params, 0, 0.2).collect()}
    assert np.allclose(h1[3], [0.177617, 0.177617, 0.790498, 0.140498], atol=1e-6)
    assert np.allclose(h1[5], [0.250000, -0.913706, -0.393469, 1.350000], atol=1e-6)


def _golden_batch(golden):
    edges = golden.edges.toPandas()
    ids = np.arange(6)
    h0 = np.array([FEATS[n] for n in ids])
    block = (edges["src"].to_numpy(), edges["dst"].to_numpy())
    seeds = np.array([0, 1, 2])
    return h0, [block, block], seeds, np.array([LABELS[n] for n in seeds])


def test_empty_edge_table_gives_attention_one(spark):
    nodes = spark.createDataFrame([(1, [1.0, 2.0], 0, True, False, False), (2, [0.5, -1.0], 1, False, True, False)],
                                  "node_id long, features array<double>, label int, train_mask boolean, "
                                  "val_mask boolean, test_mask boolean")
    g = gr.build_graph(nodes, spark.createDataFrame([], "src long, dst long"))
    params = golden_params()
    hidden = g.nodes.select("node_id", F.col("features").alias("h"))
    proj = att.project_nodes(hidden, params.layer(0), 2, 2)
    w = att.softmax_weights(g, att.edge_logits(g, proj, 0.2), 2)
    assert all(np.allclose(r["alpha"], 1.0) for r in att.edge_attention(g, w, 2).collect())


def test_large_logits_stay_finite(spark):
    """Features scaled so attention logits reach about +-1000."""
    rows = [(i, [float(1000 * (-1) ** i), float(i)], 0, True, False, False) for i in range(6)]
    nodes = spark.createDataFrame(rows, "node_id long, features array<double>, label int, train_mask boolean, "
                                        "val_mask boolean, test_mask boolean")
    raw = spark.createDataFrame([(i, (i + 1) % 6) for i in range(6)] + [(0, 3), (5, 3)], "src long, dst long")
    g = gr.build_graph(nodes, raw)
    lp = [r["log_probs"] for r in att.infer_full(g, golden_params(), 0.2).collect()]
    assert all(np.isfinite(v).all() and max(v) <= 0 for v in lp)


def test_matches_brute_force_on_saved_model(spark, sf):
    from graphloom import jobs
    from graphloom.sources.tables import Tables

    settings, params, _ = jobs.load_checkpoint(Tables(spark, sf), 103)
    g = jobs._graph(spark, sf)
    nodes = g.nodes.orderBy("node_id").toPandas()
    edges = g.edges.toPandas()
    got = att.infer_full(g, params, settings["negative_slope"]).toPandas().set_index("node_id").loc[nodes.node_id]
    shape = params.shape
    want, _ = gat_forward(nodes.node_id.values, np.stack(nodes.features.values), edges.src.values,
                          edges.dst.values, params.values, shape.n_layers, shape.n_heads,
                          [shape.width(layer) for layer in range(shape.n_layers)], settings["negative_slope"])
    assert np.abs(np.stack(got.log_probs.values) - want).max() < 1e-9


def test_far_apart_logits_fall_back_to_exact_softmax(spark):
    """One node's projection is huge, so the shared shift underflows every other destination."""
    from graphloom.plans.model import GatShape as Shape

    rows = [(i, [5000.0 if i == 0 else float(i % 3) - 1.0, 0.5], i % 2, True, False, False) for i in range(8)]
    nodes = spark.createDataFrame(rows, "node_id long, features array<double>, label int, train_mask boolean, "
                                        "val_mask boolean, test_mask boolean")
    raw = spark.createDataFrame([(i, (i + 1) % 8) for i in range(8)] + [(3, 5), (6, 2), (0, 7)], "src long, dst long")
    g = gr.build_graph(nodes, raw)
    shape = Shape(2, 2, 2, 2, 2)
    params = golden_params()
    params.values[(0, "a_src")] = np.abs(params.values[(0, "a_src")]) + 0.1
    params.values[(0, "w_src")] = np.abs(params.values[(0, "w_src")]) + 0.1
    got = {r["node_id"]: r["log_probs"] for r in att.infer_full(g, params, 0.2).collect()}
    nd = g.nodes.orderBy("node_id").toPandas()
    ed = g.edges.toPandas()
    want, _ = gat_forward(nd.node_id.values, np.stack(nd.features.values), ed.src.values, ed.dst.values,
                          params.values, 2, 2, [2, 2], 0.2)
    assert shape.n_layers == 2
    for i, n in enumerate(nd.node_id.values):
        assert np.allclose(got[n], want[i], atol=1e-9)
