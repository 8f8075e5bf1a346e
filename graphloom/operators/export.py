"""Number a prepared graph from 0 and write it as graph libraries load it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators import skew
from graphloom.operators.batching import dense_ordinal
from graphloom.operators.graph import Graph
from graphloom.session import write_table


def number_graph(graph: Graph, nodes_path: str, edges_path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the node table with ``node_ix`` and the edges (``edge_ix``, ``src_ix``, ``dst_ix``).

    Nodes are numbered in ascending ``node_id``, edges in ascending (``dst_ix``, ``src_ix``), so a node's incoming edges
    form one unbroken run.  Neither numbering has gaps; parallel edges take consecutive numbers.  Each task writes a range
    of numbers, and a hub's edges may span several.
    """
    columns = ["node_ix", *graph.nodes.columns]
    nodes = write_table(dense_ordinal(graph.nodes, ["node_id"], "node_ix").select(*columns), nodes_path)
    edges = graph.edges
    for end, other, hubs in (("src", "dst", graph.hot_src), ("dst", "src", graph.hot_dst)):
        edges = skew.salted_join(edges, nodes.select("node_id", F.col("node_ix").alias(f"{end}_ix")), end, "node_id", hubs,
                                 graph.n_salts, by=[other, "dup"], partitions=graph.join_tasks)
    numbered = dense_ordinal(edges.select("src_ix", "dst_ix", "dup"), ["dst_ix", "src_ix", "dup"], "edge_ix")
    return nodes, write_table(numbered.select("edge_ix", "src_ix", "dst_ix"), edges_path)
