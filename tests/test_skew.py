"""Joins with frequent keys: how many tasks they use."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphloom.operators import skew


def test_both_sides_are_dealt_to_the_asked_number_of_tasks(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.range(5000).select((F.col("id") % 400).alias("dst"), F.col("id").alias("src"))
        sums = edges.groupBy("dst").agg(F.sum("src").alias("total"))  # lies in as many parts as a shuffle usually makes
        for hot in ([], [3]):
            joined = skew.salted_join(edges, sums, "dst", "dst", hot, 4, by=["src"], partitions=23)
            assert joined.rdd.getNumPartitions() == 23
            assert joined.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
