"""Reference SQL (DuckDB dialect) for shards, batches and blocks, used to test the Spark jobs."""

from __future__ import annotations

from graphloom.operators.ingest_sql import GRAPH_PREFIX, NODE_PREFIX

SHARDS_CTE = """,
node_shards AS (
  SELECT node_id, (((node_id % 3) + 3) % 3)::INTEGER AS shard_id,
         row_number() OVER (PARTITION BY ((node_id % 3) + 3) % 3 ORDER BY node_id) - 1 AS number
  FROM kept)"""

NODE_SHARDS = NODE_PREFIX + SHARDS_CTE + """
SELECT node_id, shard_id, (number // 1024)::BIGINT AS batch_id, (number % 1024)::INTEGER AS pos FROM node_shards"""

EDGE_SHARDS = GRAPH_PREFIX + """,
edge_shards AS (
  SELECT src, dst, (((src % 3) + 3) % 3)::INTEGER AS shard_id,
         row_number() OVER (PARTITION BY ((src % 3) + 3) % 3 ORDER BY src, dst) - 1 AS number
  FROM kept_edges)
SELECT src, dst, shard_id, (number // 1024)::BIGINT AS batch_id, (number % 1024)::INTEGER AS pos FROM edge_shards"""

FIRST_TWO_BATCHES = NODE_PREFIX + SHARDS_CTE + """,
batched AS (SELECT node_id, shard_id, (number // 1024)::BIGINT AS batch_id, (number % 1024)::INTEGER AS pos
            FROM node_shards),
firsts AS (SELECT DISTINCT batch_id, shard_id FROM batched ORDER BY batch_id, shard_id LIMIT 2)
SELECT b.* FROM batched b JOIN firsts USING (batch_id, shard_id)"""

ONE_BATCH_PER_SHARD = NODE_PREFIX + SHARDS_CTE + """
SELECT node_id, shard_id, (number // (SELECT count(*) FROM kept))::BIGINT AS batch_id,
       (number % (SELECT count(*) FROM kept))::INTEGER AS pos
FROM node_shards"""

PACKED_BATCHES = NODE_PREFIX + SHARDS_CTE + """,
batched AS (SELECT s.shard_id, (number // 1024)::BIGINT AS batch_id, (number % 1024)::INTEGER AS pos,
                   k.node_id, k.label, k.features
            FROM node_shards s JOIN kept k USING (node_id))
SELECT shard_id, batch_id, count(*)::INTEGER AS n_rows, list(node_id ORDER BY pos) AS node_ids,
       list(label ORDER BY pos) AS labels, list(features ORDER BY pos) AS features
FROM batched GROUP BY shard_id, batch_id"""

SEEDS_CTE = """,
seeds AS (
  SELECT ((row_number() OVER (ORDER BY node_id) - 1) // 1024)::BIGINT AS batch_id,
         ((row_number() OVER (ORDER BY node_id) - 1) % 1024)::INTEGER AS pos, node_id
  FROM kept WHERE train_mask)"""

SEED_BATCHES = NODE_PREFIX + SEEDS_CTE + "\nSELECT batch_id, pos, node_id FROM seeds"

NODE_BATCHES_CTE = """,
node_batches AS (
  SELECT node_id, ((row_number() OVER (ORDER BY node_id) - 1) // 1024)::BIGINT AS batch_id,
         ((row_number() OVER (ORDER BY node_id) - 1) % 1024)::INTEGER AS pos
  FROM kept),
blocks AS (SELECT b.batch_id, e.dst, e.src, e.dup FROM graph_edges e JOIN node_batches b ON e.dst = b.node_id),
members AS (
  SELECT batch_id, node_id, pos AS local_id, true AS is_dst FROM node_batches
  UNION ALL
  SELECT batch_id, node_id,
         (row_number() OVER (PARTITION BY batch_id ORDER BY node_id) - 1
          + (SELECT count(*) FROM node_batches n WHERE n.batch_id = o.batch_id)) AS local_id, false AS is_dst
  FROM (SELECT DISTINCT batch_id, src AS node_id FROM blocks b
        WHERE NOT EXISTS (SELECT 1 FROM node_batches n WHERE n.batch_id = b.batch_id AND n.node_id = b.src)) o)"""

FULL_BLOCKS = GRAPH_PREFIX + NODE_BATCHES_CTE + "\nSELECT batch_id, dst, src, dup FROM blocks"
BLOCK_MEMBERS = GRAPH_PREFIX + NODE_BATCHES_CTE + (
    "\nSELECT batch_id, node_id, local_id::INTEGER AS local_id, is_dst FROM members")
BLOCK_FEATURES = GRAPH_PREFIX + NODE_BATCHES_CTE + """
SELECT m.batch_id, m.local_id::INTEGER AS local_id, m.node_id, k.features FROM members m JOIN kept k USING (node_id)"""

TWO_HOP_SIZES = GRAPH_PREFIX + SEEDS_CTE + """,
one_hop AS (
  SELECT batch_id, node_id FROM seeds
  UNION SELECT s.batch_id, e.src FROM seeds s JOIN graph_edges e ON e.dst = s.node_id),
two_hop AS (
  SELECT batch_id, node_id FROM one_hop
  UNION SELECT o.batch_id, e.src FROM one_hop o JOIN graph_edges e ON e.dst = o.node_id)
SELECT batch_id, (SELECT count(*) FROM seeds s WHERE s.batch_id = b.batch_id)::BIGINT AS n_seeds,
       (SELECT count(*) FROM one_hop o WHERE o.batch_id = b.batch_id)::BIGINT AS n_one_hop,
       count(*)::BIGINT AS n_two_hop
FROM two_hop b GROUP BY batch_id"""
