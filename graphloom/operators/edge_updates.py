"""Fold additions and removals of edges into an edge table, whatever order they arrive in.

For the outcome of a pair of nodes only two times matter: when an edge was last added and when edges were last removed.
Both are maxima, so updates may come late, twice or out of order, and partial results can be merged at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["src", "dst"]


def latest_changes(updates: DataFrame) -> DataFrame:
    """(src, dst, last_added, last_removed) from updates (src, dst, removed, changed_at); self-loops never change."""
    return updates.where("src != dst").groupBy(*PAIR).agg(
        F.max(F.when(~F.col("removed"), F.col("changed_at"))).alias("last_added"),
        F.max(F.when(F.col("removed"), F.col("changed_at"))).alias("last_removed"))


def merge_changes(changes: DataFrame) -> DataFrame:
    """One row per pair from several tables of latest changes."""
    return changes.groupBy(*PAIR).agg(F.max("last_added").alias("last_added"), F.max("last_removed").alias("last_removed"))


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Edges (src, dst, dup) after the changes took effect in order of time, additions before removals on ties.

    A removal takes away every edge of its pair.  An addition gives a pair without edges one edge and changes nothing for
    others, so pairs that were only added to keep all their edges.
    """
    removed = changes.where("last_removed is not null")
    one = [*PAIR, F.lit(0).alias("dup")]
    return (edges.join(removed, PAIR, "left_anti").select(*PAIR, "dup")
            .union(removed.where("last_added > last_removed").select(*one))
            .union(changes.where("last_removed is null").join(edges, PAIR, "left_anti").select(*one)))
