"""Full-batch training of the attention model: every update uses the whole graph, whatever its size.

Edges are cut once into blocks of bounded size: nodes are dealt to parts, hubs to several, and a block holds the edges from
one part to another, so that a node with many edges belongs to few blocks.  A pass over the graph sends each node's values to
the blocks that hold its edges, computes there for all edges of a block at once, and adds up what the blocks return for
each node.  A layer takes one such pass forward and one backward; only sums of weight gradients reach the driver.

Each node is one row: its id, the blocks it belongs to, its label and splits, and a vector that grows with every layer by
what the backward pass needs.  For layer ``l`` with input ``h``, dropout masks ``d`` and softmax weights ``alpha``::

    x = h d   zs = x W_src   t[u,v] = a_src·zs[u] + (x W_dst)[v]·a_dst   e = leaky(t)
    alpha[u,v] = exp(e - lse[v])     msg[v] = sum_u alpha d[u,v] zs[u]     r = msg + x W_res + bias

Backward, with g = dL/dr, the weights' sum over a node's edges is g·msg, so one pass is enough::

    dt[u,v] = alpha (d[u,v] g[v]·zs[u] - g[v]·msg[v]) leaky'(t)
    dzs[u]  = sum_v alpha d[u,v] g[v] + (sum_v dt) a_src

Dropout draws depend only on the seed, the update, the layer and the node or edge, so results do not depend on how the
graph is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import SPLITS, Graph
from graphloom.plans.kernels import NAMES, adam
from graphloom.plans.model import GatShape, ParamSet
from graphloom.session import discard, materialize, scratch_path, write_table

EDGES_PER_BLOCK = 1 << 20
MIN_EDGES = 1 << 16  # of a block, before tasks are worth their cost
BLOCK_BYTES = 128 << 20  # of the values that an edge block's nodes may send it; wide models get smaller blocks
TRAIN = 1  # bit of the train split in ``splits``
ROW = "node_id bigint, block int, blocks array<int>, label int, splits int, vec array<double>"
FIELDS = ["node_id", "block", "blocks", "label", "splits", "vec"]
OWN = -1  # the block of a node's own row, which sorts before what the blocks return for it


@dataclass(frozen=True)
class Dropout:
    """Rates at the layers' inputs, on attention weights and on hidden outputs."""

    feat: float = 0.0
    attn: float = 0.0
    hidden: float = 0.0
    seed: int = 42

    def __bool__(self) -> bool:
        return max(self.feat, self.attn, self.hidden) > 0


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits (finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def mask(keys: list[np.ndarray], width: int, rate: float, *site: int) -> np.ndarray | float:
    """Factors 0 or 1 / (1 - rate), one row per key and drawn from it and the site."""
    if rate <= 0:
        return 1.0
    state = np.zeros(len(keys[0]), np.uint64)
    for part in (*(np.full(1, s, np.uint64) for s in site), *(k.astype(np.int64).view(np.uint64) for k in keys)):
        state = scramble(state + part + np.uint64(0x9E3779B97F4A7C15))
    draws = scramble(state[:, None] + np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((draws >> np.uint64(11)) * 2.0 ** -53 >= rate) / (1 - rate)


class Layer:
    """One layer's weights and the formulas that tasks apply, for one update."""

    def __init__(self, params: ParamSet, layer: int, slope: float, drop: Dropout, step: int):
        shape = params.shape
        self.p, self.layer, self.slope, self.drop, self.step = params.layer(layer), layer, slope, drop, step
        self.k, self.f, self.last = shape.n_heads, shape.width(layer), layer == shape.n_layers - 1
        self.wide = self.k * self.f
        # Places in a node's vector: this layer's input, then what it appends.
        self.first = sum(2 * shape.n_heads * shape.width(x) + shape.n_heads for x in range(layer)) + (
            shape.in_feats if layer else 0) - (shape.in_width(layer) if layer else 0)
        self.input = slice(self.first, self.first + shape.in_width(layer))
        self.lse = slice(self.input.stop, self.input.stop + self.k)
        self.msg = slice(self.lse.stop, self.lse.stop + self.wide)
        w_dst = self.p["w_dst"].reshape(-1, self.k, self.f)
        self.c_dst = np.einsum("ikf,kf->ik", w_dst, self.p["a_dst"])

    def input_mask(self, ids: np.ndarray) -> np.ndarray | float:
        width, d = self.input.stop - self.input.start, self.drop
        hidden = mask([ids], width, d.hidden, d.seed, self.step, self.layer, 1) if self.layer else 1.0
        return hidden * mask([ids], width, d.feat, d.seed, self.step, self.layer, 2)

    def edge_mask(self, edges: np.ndarray) -> np.ndarray | float:
        return mask(list(edges), self.k, self.drop.attn, self.drop.seed, self.step, self.layer, 3)

    def project(self, ids: np.ndarray, vec: np.ndarray) -> tuple[np.ndarray, ...]:
        """Masked input, source vectors per head, and both parts of the logits."""
        x = vec[:, self.input] * self.input_mask(ids)
        zs = (x @ self.p["w_src"]).reshape(-1, self.k, self.f)
        return x, zs, np.einsum("nkf,kf->nk", zs, self.p["a_src"]), x @ self.c_dst

    # ---- forward

    def send(self, ids: np.ndarray, vec: np.ndarray) -> np.ndarray:
        _, zs, left, right = self.project(ids, vec)
        return np.hstack([left, right, zs.reshape(-1, self.wide)])

    def meet(self, sent: np.ndarray, s: np.ndarray, d: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each destination its largest logit, and sums of weights and weighted vectors relative to it."""
        k, first = self.k, np.flatnonzero(np.diff(d, prepend=-1))
        e = sent[s, :k] + sent[d, k:2 * k]
        e = np.where(e > 0, e, self.slope * e)
        most = np.maximum.reduceat(e, first)
        w = np.exp(e - np.repeat(most, np.diff(np.append(first, len(d))), axis=0))
        kept = w * self.edge_mask(edges)
        sums = [np.add.reduceat(kept[:, [h]] * sent[s, 2 * k + h * self.f:2 * k + (h + 1) * self.f], first)
                for h in range(k)]
        return d[first], np.hstack([most, np.add.reduceat(w, first), *sums])

    def merge(self, parts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One row for each run of rows that ``meet`` returned for the same node."""
        k, n = self.k, np.diff(np.append(first, len(parts)))
        most = np.maximum.reduceat(parts[:, :k], first)
        scale = np.exp(parts[:, :k] - np.repeat(most, n, axis=0))
        scale = np.hstack([scale, np.repeat(scale, self.f, axis=1)])
        return np.hstack([most, np.add.reduceat(parts[:, k:] * scale, first)])

    def receive(self, ids: np.ndarray, vec: np.ndarray, found: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """The nodes' vectors with this layer's softmax sums, messages and output; nodes without edges get no message."""
        k, n = self.k, len(ids)
        lse, msg = np.zeros((n, k)), np.zeros((n, k, self.f))
        lse[found] = merged[:, :k] + np.log(merged[:, k:2 * k])
        msg[found] = merged[:, 2 * k:].reshape(-1, k, self.f) / merged[:, k:2 * k, None]
        x = vec[:, self.input] * self.input_mask(ids)
        r = msg + (x @ self.p["w_res"]).reshape(-1, k, self.f) + self.p["bias"]
        if self.last:
            q = r.mean(axis=1)
            q -= q.max(axis=1, keepdims=True)
            out = q - np.log(np.exp(q).sum(axis=1, keepdims=True))
        else:
            out = np.where(r > 0, r, np.expm1(np.minimum(r, 0))).reshape(n, -1)
        return np.hstack([vec, lse, msg.reshape(n, -1), out])


class Backward(Layer):
    """The same layer's gradients; a node's vector ends with g = dL/dr."""

    def send(self, ids: np.ndarray, vec: np.ndarray) -> np.ndarray:
        _, zs, left, right = self.project(ids, vec)
        g = vec[:, -self.wide:]
        held = (g * vec[:, self.msg]).reshape(-1, self.k, self.f).sum(axis=2)
        return np.hstack([left, right, vec[:, self.lse], held, zs.reshape(-1, self.wide), g])

    def meet(self, sent: np.ndarray, s: np.ndarray, d: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each node of the block: sums of dt over its in- and out-edges, and of weighted g over its out-edges."""
        k, f = self.k, self.f
        left, right, lse, held = (sent[:, i * k:(i + 1) * k] for i in range(4))
        t = left[s] + right[d]
        alpha = np.exp(np.where(t > 0, t, self.slope * t) - lse[d])
        drop = np.broadcast_to(self.edge_mask(edges), alpha.shape)
        by = np.argsort(s, kind="stable")
        from_, to = np.flatnonzero(np.diff(s[by], prepend=-1)), np.flatnonzero(np.diff(d, prepend=-1))
        out, dt = np.zeros((len(sent), 2 * k + self.wide)), np.empty_like(alpha)
        for h in range(k):
            zs, g = (sent[:, 4 * k + i * self.wide + h * f:][:, :f] for i in (0, 1))
            theirs = g[d]
            dt[:, h] = alpha[:, h] * (drop[:, h] * (theirs * zs[s]).sum(axis=1) - held[d, h]) * np.where(
                t[:, h] > 0, 1.0, self.slope)
            out[s[by][from_], 2 * k + h * f:2 * k + (h + 1) * f] = np.add.reduceat(
                ((alpha[:, h] * drop[:, h])[:, None] * theirs)[by], from_)
        out[d[to], :k] = np.add.reduceat(dt, to)
        out[s[by][from_], k:2 * k] = np.add.reduceat(dt[by], from_)
        return np.arange(len(sent)), out

    def merge(self, parts: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.add.reduceat(parts, first)

    def receive(self, ids: np.ndarray, vec: np.ndarray, found: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """The vectors that the layer below needs, ending with its g; adds to ``grads`` on the way."""
        k, f = self.k, self.f
        sums = np.zeros((len(ids), 2 * k + self.wide))
        sums[found] = merged
        x, zs, _, _ = self.project(ids, vec)
        g, d_er, d_el = vec[:, -self.wide:], sums[:, :k], sums[:, k:2 * k]
        dzs = (sums[:, 2 * k:].reshape(-1, k, f) + d_el[:, :, None] * self.p["a_src"]).reshape(-1, self.wide)
        d_c = x.T @ d_er
        for name, grad in (
                ("w_src", x.T @ dzs), ("w_dst", (d_c[:, :, None] * self.p["a_dst"]).reshape(-1, self.wide)),
                ("w_res", x.T @ g), ("a_src", np.einsum("nk,nkf->kf", d_el, zs)),
                ("a_dst", np.einsum("ik,ikf->kf", d_c, self.p["w_dst"].reshape(-1, k, f))),
                ("bias", g.sum(axis=0).reshape(k, f))):
            self.grads[name] = self.grads.get(name, 0) + grad
        if not self.layer:
            return vec[:, :0]
        h = vec[:, self.input]
        dh = (dzs @ self.p["w_src"].T + d_er @ self.c_dst.T + g @ self.p["w_res"].T) * self.input_mask(ids)
        return np.hstack([vec[:, :self.input.stop], dh * np.where(h > 0, 1.0, h + 1)])


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def vectors(rows: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(rows.reshape(-1)))


def whole_runs(batches: Iterator[pa.RecordBatch], starts: Callable[[pa.Table], np.ndarray],
               squeeze: Callable[[pa.Table], pa.Table] = lambda rest: rest) -> Iterator[pa.Table]:
    """Tables that end where a run of rows ends; ``starts`` gives the rows where runs begin."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        last = int(starts(table)[-1])
        if last:
            yield table.slice(0, last).combine_chunks()
        rest = squeeze(table.slice(last))
    if rest is not None:
        yield rest.combine_chunks()


def block_starts(table: pa.Table) -> np.ndarray:
    return np.flatnonzero(np.diff(table.column("block").to_numpy(), prepend=-1))


def only(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: sources, destinations and numbers of its edges in one binary value."""
    for table in whole_runs(batches, block_starts):
        first = block_starts(table).tolist()
        edges = np.stack([table.column(c).to_numpy() for c in ("src", "dst", "dup")]).astype(np.int64)
        packed = [edges[:, a:b].tobytes() for a, b in zip(first, [*first[1:], len(table)])]
        yield pa.RecordBatch.from_arrays([table.column("block").take(first).combine_chunks().cast(pa.int32()),
                                          pa.array(packed, pa.binary())], names=["block", "edges"])


def count_parts(graph: Graph, shape: GatShape, n_edges: int) -> int:
    """Into how many parts nodes are dealt: enough to keep every task busy and each block within its bounds."""
    sent = 8 * shape.n_heads * (4 + 2 * max(shape.width(layer) for layer in range(shape.n_layers)))
    ends = 2 * min(graph.nodes.count(), n_edges)
    blocks = min(graph.spark.sparkContext.defaultParallelism, -(-n_edges // MIN_EDGES))
    return max(1, math.ceil(math.sqrt(max(blocks, n_edges / EDGES_PER_BLOCK))), -(-ends * sent // BLOCK_BYTES))


def dealt(edges: DataFrame, end: str, other: str, parts: int, most: int) -> DataFrame:
    """Edges with the part of one of their ends; a node with more than ``most`` edges at that end is in several parts."""
    hubs = edges.groupBy(end).agg(F.ceil(F.count("*") / most).alias("spread")).where("spread > 1")
    nth = F.coalesce(F.pmod(F.xxhash64(other, "dup"), F.col("spread")), F.lit(0))
    return edges.join(F.broadcast(hubs), end, "left").withColumn(
        f"{end}_part", F.pmod(F.xxhash64(end, nth), F.lit(parts)).cast("int")).drop("spread")


def cut_graph(graph: Graph, shape: GatShape) -> tuple[DataFrame, DataFrame, int]:
    """Edge blocks (``block``, ``edges``) and node rows, both written out, and how many blocks there may be."""
    nodes = graph.nodes
    worst = nodes.where("train_mask").agg(F.max("label")).first()[0]
    if worst is not None and worst >= shape.n_classes:
        raise ValueError(f"train label {worst} is above the model's {shape.n_classes} classes")
    n_edges = graph.edges.count()
    parts = count_parts(graph, shape, n_edges)
    most = max(1, n_edges // (2 * parts))
    placed = dealt(dealt(graph.edges, "dst", "src", parts, most), "src", "dst", parts, most)
    edges = materialize(placed.select((F.col("src_part") * parts + F.col("dst_part")).alias("block"), "src", "dst",
                                      F.col("dup").cast("bigint").alias("dup")), "placed-edges")
    blocks = materialize(edges.repartition("block").sortWithinPartitions("block", "dst", "src", "dup").mapInArrow(
        pack_edges, "block int, edges binary"), "edge-blocks")
    places = edges.select("block", F.explode(F.array("src", "dst")).alias("node_id")).distinct().groupBy("node_id").agg(
        F.collect_list("block").alias("blocks"))
    splits = sum((F.when(F.col(f"{s}_mask"), 1 << i).otherwise(0) for i, s in enumerate(SPLITS)), F.lit(0))
    rows = nodes.join(places, "node_id", "left").select(
        "node_id", F.lit(OWN).alias("block"), F.coalesce("blocks", F.array().cast("array<int>")).alias("blocks"),
        "label", splits.alias("splits"), F.col("features").cast("array<double>").alias("vec"))
    return blocks, materialize(rows, "node-rows"), parts * parts


def exchange(nodes: DataFrame, blocks: DataFrame, n_blocks: int, layer: Layer, finish: Callable | None = None) -> DataFrame:
    """One pass over the graph: nodes to blocks, blocks to nodes.

    Returns the nodes with their new vectors, and for a backward pass a row per task and tensor with its gradient
    (``label`` is the tensor's number, ``node_id`` null).  ``finish`` may change the new vectors.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sent = layer.send(batch.column(0).to_numpy(), matrix(batch.column(2)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], vectors(sent)], names=["node_id", "blocks", "vec"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, block_starts):
            first = block_starts(table).tolist()
            for a, b in zip(first, [*first[1:], len(table)]):
                rows = table.slice(a + 1, b - a - 1)  # the block's edges come first
                edges = np.frombuffer(table.column("edges")[a].as_py(), np.int64).reshape(3, -1)
                ids = rows.column("node_id").to_numpy()
                s, d = np.searchsorted(ids, edges[0]), np.searchsorted(ids, edges[1])
                at, sums = layer.meet(matrix(only(rows, "vec")), s, d, edges)
                none = [pa.nulls(len(at), t) for t in (pa.list_(pa.int32()), pa.int32(), pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), table.column("block").slice(a, 1).take([0] * len(at)).combine_chunks(), *none,
                     vectors(sums)], names=FIELDS)

    def node_starts(table: pa.Table) -> np.ndarray:
        return np.flatnonzero(table.column("block").to_numpy() == OWN)

    def squeeze(rest: pa.Table) -> pa.Table:
        if len(rest) < 4096:
            return rest
        merged = layer.merge(matrix(only(rest.slice(1), "vec")), np.array([0]))
        return pa.concat_tables([rest.slice(0, 1), rest.slice(1, 1).set_column(5, "vec", vectors(merged)).cast(rest.schema)])

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layer.grads = {}
        for table in whole_runs(batches, node_starts, squeeze):
            own = table.column("block").to_numpy() == OWN
            nodes, parts = table.filter(pa.array(own)), table.filter(pa.array(~own))
            of = np.cumsum(own)[~own] - 1
            first = np.flatnonzero(np.diff(of, prepend=-1))
            width = layer.k * 2 + layer.wide
            merged = layer.merge(matrix(only(parts, "vec")), first) if len(of) else np.zeros((0, width))
            ids = nodes.column("node_id").to_numpy()
            vec = layer.receive(ids, matrix(only(nodes, "vec")), of[first], merged)
            if finish:
                vec = finish(vec, *(nodes.column(c).fill_null(0).to_numpy() for c in ("label", "splits")))
            if vec.shape[1]:
                yield pa.RecordBatch.from_arrays([*(only(nodes, c) for c in FIELDS[:5]), vectors(vec)], names=FIELDS)
        for name, grad in layer.grads.items():
            yield pa.RecordBatch.from_pydict(
                {"node_id": [None], "block": [layer.layer], "blocks": [None], "label": [NAMES.index(name)], "splits": [0],
                 "vec": [grad.reshape(-1)]},
                schema=pa.schema(list(zip(FIELDS, (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.int32(), pa.int32(),
                                                   pa.list_(pa.float64()))))))

    sent = nodes.select("node_id", "blocks", "vec").mapInArrow(send, "node_id bigint, blocks array<int>, vec array<double>")
    rows = sent.select(F.explode("blocks").alias("block"), "node_id", "vec", F.lit(None).cast("binary").alias("edges"))
    rows = rows.union(blocks.select("block", F.lit(None), F.lit(None), "edges"))
    found = rows.repartitionById(n_blocks, "block").sortWithinPartitions("block", F.asc_nulls_first("node_id")).mapInArrow(
        meet, ROW)
    return nodes.union(found).repartition("node_id").sortWithinPartitions("node_id", "block").mapInArrow(receive, ROW)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for i, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            sums[key] = sums.get(key, 0) + batch.column(2)[i].values.to_numpy()
    for (layer, name), grad in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([layer], pa.int32()), pa.array([name], pa.int32()), vectors(grad[None])],
                                         names=["layer", "name", "grad"])


@dataclass
class FullBatch:
    """A graph cut for full-batch training of models of one shape."""

    shape: GatShape
    blocks: DataFrame
    nodes: DataFrame
    n_train: int
    n_blocks: int

    @classmethod
    def of(cls, graph: Graph, shape: GatShape) -> "FullBatch":
        blocks, nodes, n_blocks = cut_graph(graph, shape)
        return cls(shape, blocks, nodes, nodes.where(F.col("splits").bitwiseAND(TRAIN) > 0).count(), n_blocks)

    def forward(self, params: ParamSet, slope: float, drop: Dropout = Dropout(), step: int = 0) -> tuple[DataFrame, list[str]]:
        """Nodes whose vectors hold all layers' values, then log-probabilities and the loss's g; and what was written."""
        shape, n_train, paths, nodes = self.shape, max(1, self.n_train), [], self.nodes
        k, c = shape.n_heads, shape.n_classes

        def loss_gradient(vec: np.ndarray, label: np.ndarray, splits: np.ndarray) -> np.ndarray:
            train = (splits & TRAIN) > 0
            g = np.exp(vec[:, -c:])
            g[np.flatnonzero(train), label[train]] -= 1
            return np.hstack([vec, np.tile(g * train[:, None] / (n_train * k), k)])

        for layer in range(shape.n_layers):
            paths.append(scratch_path(nodes.sparkSession, f"forward-{layer}"))
            nodes = write_table(exchange(nodes, self.blocks, self.n_blocks, Layer(params, layer, slope, drop, step),
                                         loss_gradient if layer == shape.n_layers - 1 else None), paths[-1])
        return nodes, paths

    def log_probs(self, scored: DataFrame) -> DataFrame:
        """(node_id, label, splits, log_probs) from the nodes that ``forward`` returns."""
        c, k = self.shape.n_classes, self.shape.n_heads
        return scored.select("node_id", "label", "splits", F.slice("vec", -c * (k + 1), c).alias("log_probs"))

    def gradients(self, scored: DataFrame, params: ParamSet, slope: float, drop: Dropout = Dropout(),
                  step: int = 0) -> dict[tuple[int, str], np.ndarray]:
        """The exact gradient of the mean loss over all train nodes."""
        paths, tensors, nodes = [], None, scored
        for layer in range(self.shape.n_layers - 1, -1, -1):
            out = exchange(nodes, self.blocks, self.n_blocks, Backward(params, layer, slope, drop, step))
            if layer:
                paths.append(scratch_path(nodes.sparkSession, f"backward-{layer}"))
                out = write_table(out, paths[-1])
            found = out.where("node_id is null").select(F.col("block").alias("layer"), F.col("label").alias("name"), "vec")
            tensors, nodes = found if tensors is None else tensors.union(found), out.where("node_id is not null")
        rows = tensors.repartition("layer", "name").mapInArrow(add_up, "layer int, name int, grad array<double>").collect()
        discard(scored.sparkSession, paths)
        return {(r["layer"], NAMES[r["name"]]): np.array(r["grad"]).reshape(
            self.shape.tensor_shape(r["layer"], NAMES[r["name"]])) for r in rows}


def infer(graph: Graph, params: ParamSet, slope: float) -> DataFrame:
    """(node_id, log_probs) of every node over all its incoming edges, without dropout; suits wide models."""
    plan = FullBatch.of(graph, params.shape)
    return plan.log_probs(plan.forward(params, slope)[0]).select("node_id", "log_probs")


REPORT = "step int, loss double, val_acc double, test_acc double"


def train_full_batch(graph: Graph, params: ParamSet, steps: int, lr: float, slope: float,
                     drop: Dropout = Dropout()) -> tuple[ParamSet, list[tuple], DataFrame]:
    """``steps`` Adam updates from ``params``, each with the exact gradient of the loss over all train nodes.

    Returns the new parameters, a row (step, loss, val_acc, test_acc) for the weights before the first and after every
    update, and (node_id, log_probs) for the last ones.  The reports leave dropout out; a value is null when its split is
    empty.  Without train nodes the weights stay as they are.
    """
    spark, plan = graph.spark, FullBatch.of(graph, params.shape)
    values, m, v = (dict(x) for x in (params.values, params.m, params.v))
    log, best = [], F.expr("array_position(log_probs, array_max(log_probs)) - 1 = label")
    scored, paths = plan.forward(params, slope)
    for step in range(steps + 1):
        in_split = [F.col("splits").bitwiseAND(1 << i) > 0 for i in range(len(SPLITS))]
        log.append((step, *plan.log_probs(scored).agg(
            F.avg(F.when(in_split[0], -F.element_at("log_probs", F.col("label") + 1))),
            *[F.avg(F.when(x, best.cast("double"))) for x in in_split[1:]]).first()))
        if not plan.n_train:
            log += [(later, *log[0][1:]) for later in range(1, steps + 1)]
        if step == steps or not plan.n_train:
            break
        if drop:
            discard(spark, paths)
            scored, paths = plan.forward(params, slope, drop, step + 1)
        grads = plan.gradients(scored, params, slope, drop, step + 1)
        discard(spark, paths)
        values, m, v = adam(values, m, v, grads, step + 1, lr)
        params = ParamSet(params.shape, values, m, v)
        scored, paths = plan.forward(params, slope)
    return params, log, plan.log_probs(scored).select("node_id", "log_probs")
