"""Reference SQL (DuckDB dialect) for node and edge validation, used to test the Spark jobs.

Tables are read by name: ``node_feats`` and ``edge_list``.  The node rules are
stated row by row here, independently of the Spark plan's hashed aggregate.
"""

from __future__ import annotations


def _masks(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return ",\n".join(f"    coalesce(lower(trim({p}{m})) IN ('1', 'true'), false) AS {m}"
                      for m in ("train_mask", "val_mask", "test_mask"))


def node_checks_sql(n_features: int) -> str:
    """CTEs ``parsed``, ``checks`` (one row per node id with ``reason``) and ``kept``."""
    feats = ", ".join(f"feat_{i}" for i in range(1, n_features + 1))
    bad = " OR ".join(f"(feat_{i} IS NULL OR coalesce(isnan(feat_{i}) OR isinf(feat_{i}), false))"
                      for i in range(1, n_features + 1))
    return f"""WITH parsed AS (
  SELECT node_id, [{feats}]::DOUBLE[] AS features, label,
{_masks()},
    ({bad}) AS bad_feature
  FROM node_feats),
distinct_rows AS (SELECT DISTINCT * FROM parsed),
counts AS (SELECT node_id, count(*) AS n_rows FROM node_feats GROUP BY node_id),
per_id AS (
  SELECT node_id, count(*) AS n_distinct, any_value(features) AS features, any_value(label) AS label,
         any_value(train_mask) AS train_mask, any_value(val_mask) AS val_mask, any_value(test_mask) AS test_mask,
         bool_or(bad_feature) AS bad_feature
  FROM distinct_rows GROUP BY node_id),
checks AS (
  SELECT p.*, c.n_rows,
    CASE WHEN p.node_id IS NULL THEN 'null_id'
         WHEN n_distinct > 1 THEN 'conflicting_rows'
         WHEN bad_feature THEN 'bad_feature'
         WHEN label < 0 OR (label IS NULL AND (train_mask OR val_mask OR test_mask)) THEN 'bad_label'
    END AS reason
  FROM per_id p JOIN counts c ON p.node_id IS NOT DISTINCT FROM c.node_id),
kept AS (SELECT node_id, features, label, train_mask, val_mask, test_mask FROM checks WHERE reason IS NULL)"""


EDGES_CTE = """,
raw_edges AS (SELECT src_node_id AS src, dst_node_id AS dst FROM edge_list),
kept_edges AS (
  SELECT e.src, e.dst FROM raw_edges e
  WHERE e.src IN (SELECT node_id FROM kept) AND e.dst IN (SELECT node_id FROM kept)),
rejected_edges AS (
  SELECT src, dst,
    CASE WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint' ELSE 'unknown_endpoint' END AS reason
  FROM raw_edges
  WHERE src IS NULL OR dst IS NULL
     OR src NOT IN (SELECT node_id FROM kept) OR dst NOT IN (SELECT node_id FROM kept)),
graph_edges AS (
  SELECT src, dst, (row_number() OVER (PARTITION BY dst, src) - 1)::INTEGER AS dup
  FROM (SELECT src, dst FROM kept_edges WHERE src <> dst
        UNION ALL SELECT node_id, node_id FROM kept) e)"""

NODE_PREFIX = node_checks_sql(24)
GRAPH_PREFIX = NODE_PREFIX + EDGES_CTE

VALIDATED_NODES = NODE_PREFIX + "\nSELECT * FROM kept"
REJECTED_NODES = NODE_PREFIX + "\nSELECT node_id, reason, n_rows::BIGINT AS n_rows FROM checks WHERE reason IS NOT NULL"
VALIDATED_EDGES = GRAPH_PREFIX + "\nSELECT src, dst FROM kept_edges"
REJECTED_EDGES = GRAPH_PREFIX + ("\nSELECT src, dst, reason, count(*)::BIGINT AS n_rows FROM rejected_edges "
                                 "GROUP BY ALL")
EDGES_WITHOUT_LOOPS = GRAPH_PREFIX + "\nSELECT src, dst FROM kept_edges WHERE src <> dst"
EDGES_WITH_ONE_LOOP = GRAPH_PREFIX + ("\nSELECT src, dst FROM kept_edges WHERE src <> dst "
                                      "UNION ALL SELECT node_id, node_id FROM kept")
PREPARED_EDGES = GRAPH_PREFIX + "\nSELECT src, dst, dup FROM graph_edges"
SPLIT_MEMBERS = NODE_PREFIX + """,
splits AS (
  SELECT 'train' AS split, node_id FROM kept WHERE train_mask
  UNION ALL SELECT 'val', node_id FROM kept WHERE val_mask
  UNION ALL SELECT 'test', node_id FROM kept WHERE test_mask)
SELECT split, node_id FROM splits"""
SPLIT_LABELS = NODE_PREFIX + """,
splits AS (
  SELECT 'train' AS split, node_id FROM kept WHERE train_mask
  UNION ALL SELECT 'val', node_id FROM kept WHERE val_mask
  UNION ALL SELECT 'test', node_id FROM kept WHERE test_mask)
SELECT s.split, s.node_id, k.label FROM splits s JOIN kept k USING (node_id)"""
FIRST_EIGHT_NODES = NODE_PREFIX + "\nSELECT * FROM kept ORDER BY node_id LIMIT 8"
GRAPH_PROFILE = GRAPH_PREFIX + """
SELECT (SELECT count(*) FROM kept)::BIGINT AS n_nodes, (SELECT count(*) FROM graph_edges)::BIGINT AS n_edges,
       (SELECT max(len(features)) FROM kept)::INTEGER AS in_feats, (SELECT max(label) + 1 FROM kept)::INTEGER AS n_classes"""
NODE_DEGREES = GRAPH_PREFIX + """
SELECT k.node_id,
       (SELECT count(*) FROM graph_edges e WHERE e.dst = k.node_id)::BIGINT AS in_degree,
       (SELECT count(*) FROM graph_edges e WHERE e.src = k.node_id)::BIGINT AS out_degree
FROM kept k"""

RAW_NODE_ROWS = "SELECT * FROM node_feats"
RAW_EDGE_ROWS = "SELECT src_node_id AS src, dst_node_id AS dst FROM edge_list"
REJECTED_EDGE_ROWS = GRAPH_PREFIX + "\nSELECT src, dst, reason FROM rejected_edges"

NUMBERED_EDGES = GRAPH_PREFIX + """,
numbered AS (SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS ix FROM kept)
SELECT row_number() OVER (ORDER BY d.ix, s.ix) - 1 AS edge_ix, s.ix AS src_ix, d.ix AS dst_ix
FROM graph_edges e JOIN numbered s ON s.node_id = e.src JOIN numbered d ON d.node_id = e.dst"""

# Each pair's updates one after the other: a pair ends without edges, with one new edge, or with those it started with.
UPDATED_EDGES = GRAPH_PREFIX + """,
updates AS (
  SELECT src_node_id AS src, dst_node_id AS dst, removed,
         row_number() OVER (PARTITION BY src_node_id, dst_node_id ORDER BY changed_at DESC, removed DESC) AS from_last
  FROM edge_updates
  WHERE src_node_id <> dst_node_id AND src_node_id IN (SELECT node_id FROM kept)
    AND dst_node_id IN (SELECT node_id FROM kept)),
pairs AS (SELECT src, dst, bool_or(removed) AS ever_removed, bool_or(removed) FILTER (WHERE from_last = 1) AS gone
          FROM updates GROUP BY src, dst)
SELECT src, dst, dup FROM graph_edges e
WHERE NOT EXISTS (FROM pairs p WHERE p.src = e.src AND p.dst = e.dst AND p.ever_removed)
UNION ALL
SELECT src, dst, 0 FROM pairs p
WHERE NOT gone AND (ever_removed OR NOT EXISTS (FROM graph_edges e WHERE p.src = e.src AND p.dst = e.dst))"""

REJECTED_UPDATES = NODE_PREFIX + """
SELECT CASE WHEN src_node_id IS NULL OR dst_node_id IS NULL THEN 'null_endpoint' ELSE 'unknown_endpoint' END AS reason,
       count(*)::BIGINT AS n
FROM edge_updates
WHERE src_node_id IS NULL OR dst_node_id IS NULL OR src_node_id NOT IN (SELECT node_id FROM kept)
   OR dst_node_id NOT IN (SELECT node_id FROM kept) GROUP BY 1"""
