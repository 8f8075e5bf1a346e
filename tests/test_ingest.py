"""Ingest and graph preparation against reference SQL, on the regular and the odd-rows tables."""

from __future__ import annotations

import pytest
from oracle import assert_same

from graphloom import jobs
from graphloom.operators import ingest_sql as q

CASES = [
    (jobs.ingest_nodes, q.VALIDATED_NODES),
    (jobs.validate_nodes, q.REJECTED_NODES),
    (jobs.ingest_edges, q.VALIDATED_EDGES),
    (jobs.validate_edges, q.REJECTED_EDGES),
    (jobs.remove_self_loops, q.EDGES_WITHOUT_LOOPS),
    (jobs.add_self_loops, q.EDGES_WITH_ONE_LOOP),
    (jobs.prepare_graph, q.PREPARED_EDGES),
    (jobs.split_nodes, q.SPLIT_MEMBERS),
    (jobs.gather_labels, q.SPLIT_LABELS),
    (jobs.preview_nodes, q.FIRST_EIGHT_NODES),
    (jobs.graph_profile, q.GRAPH_PROFILE),
    (jobs.in_degrees, q.NODE_DEGREES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_nodes_partition_ids(spark, odd):
    """Kept and rejected ids are disjoint and cover every non-null id."""
    kept = {r[0] for r in jobs.ingest_nodes(spark, odd).select("node_id").collect()}
    rejected = {r[0] for r in jobs.validate_nodes(spark, odd).select("node_id").collect()}
    raw = {r[0] for r in spark.read.parquet(f"{odd}/node_feats.parquet").select("node_id").collect()}
    assert not (kept & rejected)
    assert (kept | rejected) - {None} == raw - {None}


def test_one_loop_per_node(spark, sf):
    from pyspark.sql import functions as F
    edges = jobs.prepare_graph(spark, sf)
    loops = edges.where(F.col("src") == F.col("dst")).groupBy("src").count()
    assert loops.where(F.col("count") != 1).count() == 0
    assert loops.count() == jobs.ingest_nodes(spark, sf).count()
