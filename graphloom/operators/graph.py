"""The graph as a pair of DataFrames and the edge-table transformations on it.

``nodes(node_id, features, label, train_mask, val_mask, test_mask)``
``edges(src, dst, dup)`` where ``dup`` numbers parallel edges of a (dst, src)
pair from 0.  Parallel edges are identical rows, so numbering them is a count
per pair followed by ``explode(sequence(...))`` over chunked ranges: a
map-side-combined aggregate instead of a window over each pair's edges.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators import skew
from graphloom.session import scratch_path, write_table

SPLITS = ("train", "val", "test")
EDGES_PER_SALT = 2_000_000  # of the largest hub


def remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop every edge from a node to itself; all other rows stay as often as they occur."""
    return edges.where(F.col("src") != F.col("dst"))


def self_loops(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"))


def add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Append one (v, v) per node; the input is not deduplicated."""
    return edges.select("src", "dst").unionByName(self_loops(nodes))


PARALLEL_CHUNK = 1 << 20  # identical rows numbered by one generator row


def number_parallel_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) rows -> (src, dst, dup), dup = 0, 1, ... among identical rows.

    Identical rows are counted per pair (map-side partial counts, one
    shuffle).  Each count is cut into chunks of ``PARALLEL_CHUNK`` numbers and
    the chunk rows are spread over tasks before the numbers are generated, so
    even a pair holding a large share of all edges is numbered by many tasks.
    Edges that still carry the sub-key by which their last join dealt them to
    tasks are counted and numbered where they lie, without any shuffle: the
    join has already brought all rows of a pair to one task.
    """
    dealt_by = [c for c in edges.columns if c == skew.SALT]
    counts = edges.groupBy("src", "dst", *dealt_by).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counts.select("src", "dst", "_n", F.explode(
        F.sequence(F.lit(0), ((F.col("_n") - 1) / F.lit(PARALLEL_CHUNK)).cast("long"))).alias("_chunk"))
    spread = chunks if dealt_by else chunks.repartition("src", "dst", "_chunk")
    first = F.col("_chunk") * F.lit(PARALLEL_CHUNK)
    last = F.least(F.col("_n"), first + F.lit(PARALLEL_CHUNK)) - 1
    return spread.select("src", "dst", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("dup"))


def prepared_edges(kept_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Loops removed, exactly one loop per node added, parallel edges numbered."""
    numbered = number_parallel_edges(remove_self_loops(kept_edges))
    return numbered.unionByName(self_loops(nodes).withColumn("dup", F.lit(0)))


def split_nodes(nodes: DataFrame) -> DataFrame:
    """(split, node_id) for every mask that is set; a node may be in several splits or none."""
    return nodes.select(
        "node_id",
        F.explode(F.array(*[F.when(F.col(f"{s}_mask"), F.lit(s)) for s in SPLITS])).alias("split"),
    ).where(F.col("split").isNotNull()).select("split", "node_id")


def degrees(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node_id, in_degree, out_degree) counting every edge row.

    One aggregate over both endpoints of every edge (partial per task, so a
    hub costs one row per task before the shuffle); nodes without edges get 0
    when ``nodes`` is given.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("e"))
    both = ends.groupBy(F.col("e.node_id").alias("node_id")).agg(
        F.sum("e.i").alias("in_degree"), F.sum("e.o").alias("out_degree"))
    if nodes is not None:
        both = nodes.select("node_id").join(both, "node_id", "left")
    return both.select("node_id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                       F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"))


@dataclass
class Graph:
    """An immutable pair of node and edge tables plus the graph's hub lists.

    ``hot_dst`` / ``hot_src`` hold at most ``max_hot`` node ids whose in- or
    out-degree exceeds ``hot_share`` of all edges; joins keyed by an endpoint
    salt those ids (see ``graphloom.operators.skew``).
    """

    nodes: DataFrame
    edges: DataFrame
    hot_dst: list = field(default_factory=list)
    hot_src: list = field(default_factory=list)
    n_salts: int = 16
    n_edges: int = 0  # known once hubs were looked for

    @property
    def spark(self):
        return self.nodes.sparkSession

    @property
    def join_tasks(self) -> int | None:
        """Into how many tasks joins of the edges deal them, if they are many."""
        return skew.join_tasks(self.n_edges, self.spark.sparkContext.defaultParallelism) if self.n_edges else None

    def with_hubs(self, hot_share: float = 0.002, min_degree: int = 1000, max_hot: int = 1024) -> "Graph":
        """Find hubs from the degree table; the lists are bounded by ``max_hot``.

        A node is a hub when its in- or out-degree reaches ``hot_share`` of all
        edges (and at least ``min_degree``).  Only the top ``max_hot`` by degree
        come back to the driver.  The largest hub decides into how many parts
        each is split.
        """
        deg = degrees(self.edges).cache()
        n_edges, largest = deg.agg(F.sum("in_degree"), F.max(F.greatest("in_degree", "out_degree"))).first()
        self.n_edges = n_edges = n_edges or 0
        self.n_salts = max(self.n_salts, -(-(largest or 0) // EDGES_PER_SALT))
        threshold = max(min_degree, int(hot_share * n_edges))
        self.hot_dst = skew.hot_keys(deg, "node_id", "in_degree", threshold, max_hot)
        self.hot_src = skew.hot_keys(deg, "node_id", "out_degree", threshold, max_hot)
        deg.unpersist()
        return self


def build_graph(nodes: DataFrame, edges: DataFrame, nodes_path: str | None = None,
                edges_path: str | None = None, find_hubs: bool = True, validated: bool = True) -> Graph:
    """Prepare and write the graph's node and edge tables, then read them back.

    ``edges`` are (src, dst) rows whose endpoints are nodes (``validated``) or
    raw rows still to be checked against the written node table.  Writing both
    tables cuts the lineage: every layer of a model reads the edge table
    several times, and re-running validation each time would be wasted work.
    Paths default to fresh scratch folders under the shared checkpoint folder.
    """
    from graphloom.operators.ingest import kept_edges

    spark = nodes.sparkSession
    nodes_path = nodes_path or scratch_path(spark, "nodes")
    edges_path = edges_path or scratch_path(spark, "edges")
    n = write_table(nodes, nodes_path)
    kept = edges if validated else kept_edges(edges, n, keep_salt=True)
    e = write_table(prepared_edges(kept, n), edges_path)
    g = Graph(n, e)
    return g.with_hubs() if find_hubs else g
