"""One graph-attention layer as a Spark plan, and full-graph inference.

For a layer with K heads and F values per head, each node gets (one pandas-UDF
pass, a dense matrix product on Arrow batches)::

    zs = h·w_src   zd = h·w_dst   res = h·w_res + bias          (K*F each)
    el[k] = a_src[k]·zs[k]        er[k] = a_dst[k]·zd[k]          (K each)

and for every edge u -> v and head k::

    e = leaky(el[u] + er[v]);  w = exp(e - max over v's in-edges of e)
    msg[v] = sum_u w·zs[u] / sum_u w;  r[v] = msg[v] + res[v]

The plan keeps the per-edge work on narrow rows: logits and softmax weights
are K doubles per edge, and the wide ``zs`` vectors meet the edges only in the
last join (or, for whole layers, where groups of edges meet: ``plans.cells``), whose output feeds a grouped sum with map-side partial
aggregation - a hub's thousands of messages collapse to one partial row per
task before the shuffle.  Joins keyed by an endpoint salt the graph's hubs
(``Graph.hot_src`` / ``Graph.hot_dst``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions import arrays
from graphloom.operators import skew
from graphloom.operators.graph import Graph
from graphloom.plans.cells import attention_sums
from graphloom.plans.model import ParamSet
from graphloom.session import materialize

PROJECTION_SCHEMA = "zs array<double>, zd array<double>, res array<double>, el array<double>, er array<double>"


def projection_udf(layer_params: dict, n_heads: int, width: int, keep_zd: bool = True):
    """Arrow-batched projection of ``h`` into zs, zd, res, el, er for one layer.

    Without ``keep_zd`` the zd column is left empty: the layer plan needs only
    er = a_dst·zd, and a wide zd per node is the largest column it would store.
    """
    w_src = np.ascontiguousarray(layer_params["w_src"])
    w_dst = np.ascontiguousarray(layer_params["w_dst"])
    w_res = np.ascontiguousarray(layer_params["w_res"])
    a_src, a_dst = layer_params["a_src"], layer_params["a_dst"]
    bias = layer_params["bias"].reshape(-1)
    d_in = w_src.shape[0]

    @F.pandas_udf(PROJECTION_SCHEMA)
    def project(h: pd.Series) -> pd.DataFrame:
        n = len(h)
        x = np.stack(h.to_numpy()).astype(np.float64) if n else np.zeros((0, d_in))
        if x.shape[1] != d_in:
            raise ValueError(f"input width {x.shape[1]} does not match the layer's {d_in}")
        zs, zd = x @ w_src, x @ w_dst
        res = x @ w_res + bias
        el = np.einsum("nkf,kf->nk", zs.reshape(n, n_heads, width), a_src)
        er = np.einsum("nkf,kf->nk", zd.reshape(n, n_heads, width), a_dst)
        return pd.DataFrame({"zs": list(zs), "zd": list(zd) if keep_zd else [None] * n, "res": list(res),
                             "el": list(el), "er": list(er)})

    return project


def project_nodes(hidden: DataFrame, layer_params: dict, n_heads: int, width: int,
                  col: str = "h", keep_zd: bool = True) -> DataFrame:
    """(node_id, h) -> (node_id, zs, zd, res, el, er); a narrow, shuffle-free stage."""
    proj = projection_udf(layer_params, n_heads, width, keep_zd)
    out = hidden.select("node_id", proj(F.col(col)).alias("p")).select("node_id", "p.*")
    return out if keep_zd else out.drop("zd")


def per_head(df: DataFrame, key: list[str], cols: list[str], n_heads: int, width: int) -> DataFrame:
    """Split K*F vectors into one row per head: (key..., head, col...)."""
    heads = F.explode(F.sequence(F.lit(0), F.lit(n_heads - 1))).alias("head")
    exploded = df.select(*key, *cols, heads)
    return exploded.select(*key, F.col("head").cast("int").alias("head"),
                           *[F.slice(F.col(c), F.col("head") * width + 1, width).alias(c) for c in cols])


def concat_heads(per_head_rows: DataFrame, col: str) -> DataFrame:
    """(node_id, head, v) -> (node_id, h): head vectors concatenated in head order.

    A group is one node's K head rows, bounded by the head count.
    """
    g = per_head_rows.groupBy("node_id").agg(F.array_sort(F.collect_list(F.struct("head", col))).alias("hs"))
    return g.select("node_id", F.flatten(F.col(f"hs.{col}")).alias("h"))


def mean_heads(r: DataFrame, n_heads: int, width: int, col: str = "r") -> DataFrame:
    """(node_id, logits): element-wise mean of a node's K head vectors (K*F layout)."""
    mean = F.array(*[sum(F.col(col)[h * width + c] for h in range(n_heads)) / F.lit(float(n_heads))
                     for c in range(width)])
    return r.select("node_id", mean.alias("logits"))


def edge_logits(graph: Graph, proj: DataFrame, slope: float) -> DataFrame:
    """(src, dst, dup, e array[K], _salt): the leaky attention logit of every edge and head.

    The salt column is the destination's sub-key, kept for the softmax joins.
    """
    el = proj.select(F.col("node_id").alias("src"), "el")
    er = proj.select(F.col("node_id").alias("dst"), "er")
    s = graph.n_salts
    with_el = skew.salted_join(graph.edges.select("src", "dst", "dup"), el, "src", "src",
                               graph.hot_src, s, by=["dst", "dup"], partitions=graph.join_tasks)
    with_er = skew.salted_join(with_el, er, "dst", "dst", graph.hot_dst, s, by=["src", "dup"], keep_salt=True,
                               partitions=graph.join_tasks)
    leaky = F.zip_with("el", "er", lambda a, b: F.when(a + b > 0, a + b).otherwise(F.lit(slope) * (a + b)))
    return with_er.select("src", "dst", "dup", skew.SALT, leaky.alias("e"))


def softmax_weights(graph: Graph, logits: DataFrame, n_heads: int) -> DataFrame:
    """(src, dst, dup, w array[K]) with w = exp(e - max e into dst), unnormalised.

    The per-destination maximum is a grouped aggregate (partial per task, so a
    hub costs one row per task) joined back on the salted destination key.
    """
    mx = logits.groupBy("dst").agg(F.array(*[F.max(F.col("e")[k]) for k in range(n_heads)]).alias("m"))
    joined = skew.salted_join(logits, mx, "dst", "dst", graph.hot_dst, graph.n_salts, by=["src", "dup"])
    return joined.select("src", "dst", "dup", F.zip_with("e", "m", lambda x, m: F.exp(x - m)).alias("w"))


def edge_attention(graph: Graph, weights: DataFrame, n_heads: int) -> DataFrame:
    """(src, dst, dup, alpha array[K]): softmax over each destination's incoming edges."""
    den = weights.groupBy("dst").agg(F.array(*[F.sum(F.col("w")[k]) for k in range(n_heads)]).alias("den"))
    salted = skew.salt_large(weights, "dst", graph.hot_dst, graph.n_salts, ["src", "dup"])
    joined = skew.salted_join(salted, den, "dst", "dst", graph.hot_dst, graph.n_salts, by=["src", "dup"],
                              partitions=graph.join_tasks)
    return joined.select("src", "dst", "dup", F.zip_with("w", "den", lambda w, d: w / d).alias("alpha"))


def aggregate_messages(graph: Graph, weights: DataFrame, proj: DataFrame, n_heads: int, width: int) -> DataFrame:
    """(node_id, msg array[K*F]) for every node with an incoming edge.

    Normalisation happens after the sum (numerator and denominator are summed
    together), so no second join of the weights is needed.
    """
    zs = proj.select(F.col("node_id").alias("src"), "zs")
    joined = skew.salted_join(weights, zs, "src", "src", graph.hot_src, graph.n_salts, by=["dst", "dup"],
                              partitions=graph.join_tasks)
    sums = [F.sum(F.col("w")[k]).alias(f"d{k}") for k in range(n_heads)]
    sums += [F.sum(F.col("w")[k] * F.col("zs")[k * width + f]).alias(f"n{k}_{f}")
             for k in range(n_heads) for f in range(width)]
    agg = joined.groupBy("dst").agg(*sums)
    msg = F.array(*[F.col(f"n{k}_{f}") / F.col(f"d{k}") for k in range(n_heads) for f in range(width)])
    return agg.select(F.col("dst").alias("node_id"), msg.alias("msg"))


def residual(proj: DataFrame, msgs: DataFrame, n_heads: int, width: int) -> DataFrame:
    """(node_id, r): message plus residual; a node without incoming edges gets a zero message."""
    zero = F.array_repeat(F.lit(0.0), n_heads * width)
    joined = proj.select("node_id", "res").join(msgs, "node_id", "left")
    return joined.select("node_id", arrays.add(F.coalesce(F.col("msg"), zero), F.col("res")).alias("r"))


# A destination whose shifted softmax sum falls below this is recomputed with its own maximum.
UNDERFLOW_GUARD = 1e-290


def shifted_messages(graph: Graph, proj: DataFrame, n_heads: int, width: int, slope: float) -> DataFrame:
    """(node_id, msg) for every node with an incoming edge, with one shuffle of the edges.

    Softmax is shift-invariant per destination, so any shift c[v] >= max e[u,v]
    is exact; c[v] = leaky(max over all nodes of el + er[v]) bounds every
    logit into v because leaky is increasing.  Weights exp(e - c) and weighted
    vectors are summed per destination where groups of edges meet their nodes
    (``plans.cells``).  Destinations whose shifted sums would underflow
    (logits hundreds apart) are recomputed with their own maximum.
    """
    top = proj.agg(*[F.max(F.col("el")[k]) for k in range(n_heads)]).first()
    names = [f"d{k}" for k in range(n_heads)] + [f"n{k}_{f}" for k in range(n_heads) for f in range(width)]
    sums = [F.sum(F.col("sums")[i]).alias(name) for i, name in enumerate(names)]
    agg = materialize(attention_sums(graph, proj, [x or 0.0 for x in top], n_heads, width, slope).groupBy("dst").agg(*sums),
                      "shifted-sums")
    ok = F.lit(True)
    for k in range(n_heads):
        ok = ok & (F.col(f"d{k}") >= F.lit(UNDERFLOW_GUARD))
    msg = F.array(*[F.col(f"n{k}_{f}") / F.col(f"d{k}") for k in range(n_heads) for f in range(width)])
    good = agg.where(ok).select(F.col("dst").alias("node_id"), msg.alias("msg"))
    redo = agg.where(~ok).select("dst")
    if not redo.take(1):
        return good
    edges = graph.edges.join(redo, "dst", "left_semi")
    sub = Graph(graph.nodes, edges, graph.hot_dst, graph.hot_src, graph.n_salts)
    exact = aggregate_messages(sub, softmax_weights(sub, edge_logits(sub, proj, slope), n_heads), proj, n_heads,
                               width)
    return good.unionByName(exact)


def layer_output(graph: Graph, hidden: DataFrame, params: ParamSet, layer: int, slope: float,
                 checkpoint: bool = True) -> DataFrame:
    """Apply layer ``layer`` to ``hidden(node_id, h)``.

    Non-final layers return ``(node_id, h)`` with ELU applied and heads
    concatenated in head order; the final layer returns ``(node_id, logits)``,
    the mean of its heads.  The projection is written once and read by the
    joins that use it.
    """
    shape = params.shape
    k, width = shape.n_heads, shape.width(layer)
    proj = project_nodes(hidden, params.layer(layer), k, width, keep_zd=False)
    if checkpoint:
        proj = materialize(proj, f"proj-{layer}")
    r = residual(proj, shifted_messages(graph, proj, k, width, slope), k, width)
    if layer < shape.n_layers - 1:
        return r.select("node_id", arrays.elu(F.col("r")).alias("h"))
    return mean_heads(r, k, width)


def infer_full(graph: Graph, params: ParamSet, slope: float, checkpoint: bool = True) -> DataFrame:
    """(node_id, log_probs): all layers over every incoming edge, no dropout.

    Each layer's output is written before the next layer starts, so the plan
    never grows beyond one layer and every node's state is computed once per
    layer.
    """
    last = params.shape.n_layers - 1
    out = layer_output(graph, last_input(graph, params, slope, checkpoint), params, last, slope, checkpoint)
    return out.select("node_id", arrays.log_softmax(F.col("logits")).alias("log_probs"))


def last_input(graph: Graph, params: ParamSet, slope: float, checkpoint: bool = True) -> DataFrame:
    """(node_id, h): what the output layer reads, after all layers below it."""
    hidden = graph.nodes.select("node_id", F.col("features").alias("h"))
    for layer in range(params.shape.n_layers - 1):
        out = layer_output(graph, hidden, params, layer, slope, checkpoint)
        hidden = materialize(out, f"hidden-{layer}") if checkpoint else out
    return hidden


def heaviest_neighbours(graph: Graph, hidden: DataFrame, params: ParamSet, slope: float, of: DataFrame,
                        k: int = 3) -> DataFrame:
    """(node_id, rank, src, weight): the ``k`` sources each node of ``of`` (``node_id``) attends to most in the output layer.

    A source's weight is its attention summed over parallel edges and averaged over the heads; ties go to the lower id.
    Only edges into the asked nodes are scored, and each task cuts its part of a node's sources to ``k`` before they meet.
    """
    shape, last = params.shape, params.shape.n_layers - 1
    proj = materialize(project_nodes(hidden, params.layer(last), shape.n_heads, shape.width(last), keep_zd=False),
                       "proj-last")
    edges = graph.edges.join(of.select(F.col("node_id").alias("dst")), "dst", "left_semi")
    asked = Graph(graph.nodes, edges, graph.hot_dst, graph.hot_src, graph.n_salts)
    attention = edge_attention(asked, softmax_weights(asked, edge_logits(asked, proj, slope), shape.n_heads), shape.n_heads)
    mean = sum(F.col("alpha")[h] for h in range(shape.n_heads)) / F.lit(float(shape.n_heads))
    weights = attention.groupBy(F.col("dst").alias("node_id"), "src").agg(F.sum(mean).alias("weight"))
    order = Window.partitionBy("node_id").orderBy(F.desc("weight"), "src")
    return weights.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "node_id", "rank", "src", "weight")


def predict(log_probs: DataFrame) -> DataFrame:
    """(node_id, log_probs, prediction) with the lowest class index on ties."""
    return log_probs.select("node_id", "log_probs", arrays.argmax(F.col("log_probs")).alias("prediction"))
