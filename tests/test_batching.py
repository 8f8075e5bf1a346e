"""Batching, blocks and graph analytics against reference SQL, plus sampling laws."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from graphloom import jobs
from graphloom.operators import analytics_sql as a
from graphloom.operators import batching_sql as b

CASES = [
    (jobs.shard_node_batches, b.NODE_SHARDS),
    (jobs.shard_edge_batches, b.EDGE_SHARDS),
    (jobs.take_batches, b.FIRST_TWO_BATCHES),
    (jobs.rebatch_nodes, b.ONE_BATCH_PER_SHARD),
    (jobs.pack_batches, b.PACKED_BATCHES),
    (jobs.seed_batches, b.SEED_BATCHES),
    (jobs.full_neighbor_blocks, b.FULL_BLOCKS),
    (jobs.block_nodes, b.BLOCK_MEMBERS),
    (jobs.gather_features, b.BLOCK_FEATURES),
    (jobs.batch_two_hop_size, b.TWO_HOP_SIZES),
    (jobs.degree_profile, a.DEGREE_PROFILE),
    (jobs.degree_histogram, a.DEGREE_HISTOGRAM),
    (jobs.top_hubs, a.TOP_HUBS),
    (jobs.label_homophily, a.LABEL_HOMOPHILY),
    (jobs.same_label_graph, a.SAME_LABEL_EDGES),
    (jobs.one_way_edges, a.ONE_WAY_EDGES),
    (jobs.parallel_edges, a.PARALLEL_EDGES),
    (jobs.isolated_nodes, a.ISOLATED_NODES),
    (jobs.split_label_counts, a.SPLIT_LABEL_COUNTS),
    (jobs.feature_centroids, a.FEATURE_CENTROIDS),
    (jobs.nearest_centroid_baseline, a.NEAREST_CENTROID_ACCURACY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_small_batches_ignore_partitioning(spark, sf):
    """Batch numbering is the same with 1 or 13 range partitions."""
    from graphloom.operators import batching as bt
    ids = jobs.ingest_nodes(spark, sf).select("node_id")
    one = bt.dense_ordinal(ids, ["node_id"], "n", partitions=1)
    many = bt.dense_ordinal(ids, ["node_id"], "n", partitions=13)
    assert one.exceptAll(many).count() == 0
    assert sorted(r[0] for r in many.select("n").collect()) == list(range(ids.count()))


def test_approx_quantiles_within_rank_error(spark, sf):
    degs = sorted(r[0] for r in jobs.in_degrees(spark, sf).select("in_degree").collect())
    n = len(degs)
    for r in jobs.approx_degree_quantiles(spark, sf).collect():
        import math
        lo = max(1, math.ceil(r["q"] * n) - math.ceil(0.01 * n))
        hi = min(n, math.ceil(r["q"] * n) + math.ceil(0.01 * n))
        assert r["in_degree"] in degs[lo - 1:hi]
        assert r["exact_max"] == degs[-1]


def test_approx_two_hop_within_five_percent(spark, sf):
    exact = {r["batch_id"]: r for r in jobs.batch_two_hop_size(spark, sf).collect()}
    for r in jobs.approx_batch_two_hop_size(spark, sf).collect():
        e = exact[r["batch_id"]]
        assert r["n_seeds"] == e["n_seeds"]
        assert abs(r["est_one_hop"] - e["n_one_hop"]) <= 0.05 * e["n_one_hop"]
        assert abs(r["est_two_hop"] - e["n_two_hop"]) <= 0.05 * e["n_two_hop"]


def test_sample_neighbors_laws(spark, sf):
    sample = jobs.sample_neighbors(spark, sf)
    edges = jobs.prepare_graph(spark, sf)
    assert sample.join(edges, ["src", "dst", "dup"], "left_anti").count() == 0
    assert sample.groupBy("dst", "src", "dup").count().where("count > 1").count() == 0
    deg = edges.groupBy("dst").count()
    per = sample.groupBy("dst").agg(F.count(F.lit(1)).alias("k")).join(deg, "dst")
    assert per.where(F.col("k") != F.least(F.col("count"), F.lit(25))).count() == 0
    assert per.count() == deg.count()
    again = jobs.sample_neighbors(spark, sf)
    assert sample.exceptAll(again).count() == 0


def test_sample_blocks_laws(spark, sf):
    blocks = jobs.sample_blocks(spark, sf)
    edges = jobs.prepare_graph(spark, sf)
    assert blocks.join(edges, ["src", "dst", "dup"], "left_anti").count() == 0
    deg = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("deg"))
    per = blocks.groupBy("batch_id", "layer", "dst").agg(F.count(F.lit(1)).alias("k")).join(deg, "dst")
    cap = F.when(F.col("layer") == 1, 25).otherwise(10)
    assert per.where(F.col("k") != F.least(F.col("deg"), cap)).count() == 0
    seeds = jobs.seed_batches(spark, sf)
    last = blocks.where("layer = 1").select("batch_id", F.col("dst").alias("node_id")).distinct()
    assert last.exceptAll(seeds.select("batch_id", "node_id")).count() == 0
    assert seeds.select("batch_id", "node_id").exceptAll(last).count() == 0


def test_dropout_laws(spark, sf):
    nodes = {r["node_id"]: r["features"] for r in jobs.ingest_nodes(spark, sf).collect()}
    out = jobs.apply_dropout(spark, sf).collect()
    dropped = total = 0
    for r in out:
        for x, y in zip(nodes[r["node_id"]], r["features"]):
            assert y == 0.0 or y == 2 * x
            dropped += y == 0.0 and x != 0.0
            total += x != 0.0
    assert abs(dropped / total - 0.5) < 0.02


def test_init_params_bounds(spark, sf):
    import math
    p = jobs.init_params(spark, sf)
    assert p.count() == 2424
    shapes = {(r["layer"], r["name"]): (r["r"], r["c"]) for r in p.groupBy("layer", "name").agg(
        (F.max("i") + 1).alias("r"), (F.max("j") + 1).alias("c")).collect()}
    for r in p.collect():
        if r["name"] == "bias":
            assert r["value"] == 0.0
        else:
            rows, cols = shapes[(r["layer"], r["name"])]
            assert abs(r["value"]) <= math.sqrt(6 / (rows + cols))
    assert p.exceptAll(jobs.init_params(spark, sf)).count() == 0


def test_duckdb_sample_bound(sf):
    assert duck(sf, "SELECT count(*) FROM edge_list")[0][0] > 0


def test_a_large_group_is_numbered_in_many_tasks(spark):
    """Numbers have no gaps, and no shuffle puts a whole group into one task."""
    import re

    from graphloom.operators import batching as bt

    rows = spark.range(5000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(9).alias("g"), "id")
    numbered = bt.ordinal_within(rows, "g", ["id"])
    seen = {}
    for r in sorted(numbered.collect(), key=lambda r: (r["g"], r["id"])):
        assert r["number"] == seen.get(r["g"], 0)
        seen[r["g"]] = r["number"] + 1
    assert sum(seen.values()) == 5000
    slices = bt.range_numbered(rows, ["g", "id"]).where("g = 9").groupBy("_pid").count()
    assert slices.count() > 3
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = bt.ordinal_within(rows, "g", ["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("_pid" in k and re.search(r"\bg#", k) for k in keys)
