"""Edge cases: relabelled ids, empty and overlapping splits, ties, invalid settings."""

from __future__ import annotations

import numpy as np
import pytest
from graphloom.operators import graph as gr
from graphloom.operators import runs
from graphloom.plans import attention as att
from graphloom.plans.model import GatShape, ParamSet

SCHEMA = ("node_id long, features array<double>, label int, train_mask boolean, val_mask boolean, "
          "test_mask boolean")


def _params(shape: GatShape, seed: int = 1) -> ParamSet:
    rng = np.random.default_rng(seed)
    values = {(layer, name): rng.normal(size=s) * 0.5 for layer, name, s in shape.tensors()}
    zeros = {k: np.zeros_like(v) for k, v in values.items()}
    return ParamSet(shape, values, zeros, dict(zeros))


def _graph(spark, ids, edges, masks=None):
    rows = [(ids[i], [float(i % 3), float(i % 5) - 2.0], i % 2, *(masks[i] if masks else (True, False, False)))
            for i in range(len(ids))]
    nodes = spark.createDataFrame(rows, SCHEMA)
    raw = spark.createDataFrame([(ids[a], ids[b]) for a, b in edges], "src long, dst long")
    return gr.build_graph(nodes, raw)


EDGES = [(0, 1), (1, 2), (2, 0), (3, 1), (4, 3), (1, 4), (2, 2), (0, 1)]


def test_sparse_negative_ids_match_dense_ids(spark):
    shape = GatShape(2, 3, 2, 2, 2)
    params = _params(shape)
    dense = list(range(5))
    sparse = [-(10 ** 12), 7, -3, 2 ** 40, 0]
    a = {r["node_id"]: r["log_probs"] for r in att.infer_full(_graph(spark, dense, EDGES), params, 0.2).collect()}
    b = {r["node_id"]: r["log_probs"] for r in att.infer_full(_graph(spark, sparse, EDGES), params, 0.2).collect()}
    for i in range(5):
        assert np.allclose(a[dense[i]], b[sparse[i]], atol=1e-12)


def test_invalid_layer_settings(spark):
    with pytest.raises(ValueError):
        GatShape(2, 3, 2, 1, 2)
    cfg = spark.createDataFrame(
        [(1, 10, 0.001, 64, 8, 1, 2, "10"), (2, 10, 0.001, 64, 8, 2, 2, "10"), (3, 10, 0.001, 64, 8, 2, 2, "10, x"),
         (4, 0, 0.001, 64, 8, 2, 2, " 5 , 7 "), (5, 1, 0.001, 64, 8, 2, 2, "5,0")],
        "run_id long, num_epochs int, lr double, batch_size int, n_hidden int, n_layers int, n_heads int, "
        "fan_out string")
    got = {r["run_id"]: (r["valid"], r["reason"], r["fan_outs"]) for r in runs.validate_run_config(cfg).collect()}
    assert got[1] == (False, "n_layers_below_2", [10])
    assert got[2] == (False, "fan_out_length", [10])
    assert got[3] == (False, "bad_fan_out", None)
    assert got[4] == (False, "bad_setting", [5, 7])
    assert got[5] == (False, "bad_fan_out", None)


def test_name_and_cast_columns(spark):
    from graphloom.sources.tables import cast_columns, name_columns
    df = spark.createDataFrame([(1, 0.5, 1.5, 2, "1", "0", " true")], "a int, b double, c double, d int, e string, "
                                                                     "f string, g string")
    named = name_columns(df, 2)
    assert named.columns == ["node_id", "feat_1", "feat_2", "label", "train_mask", "val_mask", "test_mask"]
    with pytest.raises(ValueError):
        name_columns(df, 3)
    typed = cast_columns(named, {"node_id": "long", "feat_1": "float", "label": "byte"})
    assert [f.dataType.simpleString() for f in typed.schema.fields[:4]] == ["bigint", "float", "double", "tinyint"]
    with pytest.raises(ValueError):
        cast_columns(named, {"label": "string"})


def test_concat_and_mean_heads(spark):
    rows = spark.createDataFrame([(1, 1, [3.0, 4.0]), (1, 0, [1.0, 2.0])], "node_id long, head int, v array<double>")
    assert att.concat_heads(rows, "v").first()["h"] == [1.0, 2.0, 3.0, 4.0]
    r = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0])], "node_id long, r array<double>")
    assert att.mean_heads(r, 2, 2).first()["logits"] == [2.0, 3.0]
