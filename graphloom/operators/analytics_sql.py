"""Reference SQL (DuckDB dialect) for graph analytics, used to test the Spark jobs."""

from __future__ import annotations

from graphloom.operators.ingest_sql import GRAPH_PREFIX, NODE_PREFIX

DEGREES_CTE = """,
degrees AS (
  SELECT k.node_id, (SELECT count(*) FROM graph_edges e WHERE e.dst = k.node_id) AS in_degree FROM kept k)"""

DEGREE_PROFILE = GRAPH_PREFIX + DEGREES_CTE + """,
ranked AS (SELECT in_degree, row_number() OVER (ORDER BY in_degree) AS r, count(*) OVER () AS n FROM degrees)
SELECT count(*)::BIGINT AS n_nodes, min(in_degree)::BIGINT AS min_in,
       (SELECT in_degree FROM ranked WHERE r = ceil(n / 2.0))::BIGINT AS median_in,
       max(in_degree)::BIGINT AS max_in, sum(in_degree)::DOUBLE / count(*) AS mean_in
FROM degrees"""

TOP_HUBS = GRAPH_PREFIX + DEGREES_CTE + """
SELECT (row_number() OVER (ORDER BY in_degree DESC, node_id))::INTEGER AS rank, node_id, in_degree::BIGINT AS in_degree,
       in_degree::DOUBLE / (SELECT count(*) FROM graph_edges) AS share
FROM degrees ORDER BY in_degree DESC, node_id LIMIT 10"""

LABELLED_EDGES_CTE = """,
labelled AS (
  SELECT e.src, e.dst, e.dup, s.label AS src_label, d.label AS dst_label
  FROM graph_edges e JOIN kept s ON e.src = s.node_id JOIN kept d ON e.dst = d.node_id
  WHERE e.src <> e.dst)"""

LABEL_HOMOPHILY = GRAPH_PREFIX + LABELLED_EDGES_CTE + """
SELECT dst_label AS label, count(*)::BIGINT AS n_edges,
       count(*) FILTER (WHERE src_label = dst_label)::BIGINT AS n_same,
       count(*) FILTER (WHERE src_label = dst_label)::DOUBLE / count(*) AS share
FROM labelled WHERE src_label IS NOT NULL AND dst_label IS NOT NULL GROUP BY dst_label"""

SAME_LABEL_EDGES = GRAPH_PREFIX + LABELLED_EDGES_CTE + """
SELECT src, dst, dup FROM labelled WHERE src_label = dst_label
UNION ALL SELECT node_id, node_id, 0 FROM kept"""

ONE_WAY_EDGES = GRAPH_PREFIX + """,
pairs AS (SELECT src, dst, count(*) AS n FROM kept_edges WHERE src <> dst GROUP BY src, dst)
SELECT p.src, p.dst, p.n::BIGINT AS n FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM pairs r WHERE r.src = p.dst AND r.dst = p.src)"""

PARALLEL_EDGES = GRAPH_PREFIX + """
SELECT src, dst, count(*)::BIGINT AS n FROM graph_edges GROUP BY src, dst HAVING count(*) >= 2"""

ISOLATED_NODES = GRAPH_PREFIX + """
SELECT node_id, label, (train_mask OR val_mask OR test_mask) AS in_split FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM kept_edges e WHERE e.src <> e.dst AND (e.src = k.node_id OR e.dst = k.node_id))"""

SPLITS_CTE = """,
splits AS (
  SELECT 'train' AS split, node_id, label FROM kept WHERE train_mask
  UNION ALL SELECT 'val', node_id, label FROM kept WHERE val_mask
  UNION ALL SELECT 'test', node_id, label FROM kept WHERE test_mask)"""

SPLIT_LABEL_COUNTS = NODE_PREFIX + SPLITS_CTE + """
SELECT split, label, count(*)::BIGINT AS n,
       count(*)::DOUBLE / (SELECT count(*) FROM splits t WHERE t.split = s.split) AS share
FROM splits s GROUP BY split, label"""

CENTROIDS_CTE = """,
train_entries AS (SELECT label, node_id, unnest(features) AS x, unnest(range(len(features))) AS i
                  FROM kept WHERE train_mask),
centroids AS (
  SELECT label, (SELECT count(*) FROM kept k WHERE k.train_mask AND k.label = c.label)::BIGINT AS n,
         list(x ORDER BY i) AS centroid
  FROM (SELECT label, i, avg(x) AS x FROM train_entries GROUP BY label, i) c GROUP BY label)"""

FEATURE_CENTROIDS = NODE_PREFIX + CENTROIDS_CTE + "\nSELECT label, n, centroid FROM centroids"

NEAREST_CENTROID_ACCURACY = NODE_PREFIX + CENTROIDS_CTE + SPLITS_CTE + """,
dist AS (
  SELECT k.node_id, c.label AS c_label,
         list_sum(list_transform(list_zip(k.features, c.centroid), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS d
  FROM kept k, centroids c),
pred AS (SELECT node_id, arg_min(c_label, (d, c_label)) AS prediction FROM dist GROUP BY node_id),
names AS (SELECT * FROM (VALUES ('train', 0), ('val', 1), ('test', 2)) t(split, o)),
per AS (SELECT s.split, count(*) AS n, count(*) FILTER (WHERE p.prediction = s.label) AS correct
        FROM splits s JOIN pred p USING (node_id) GROUP BY s.split)
SELECT names.split, coalesce(n, 0)::BIGINT AS n, coalesce(correct, 0)::BIGINT AS correct,
       CASE WHEN n > 0 THEN correct::DOUBLE / n END AS accuracy
FROM names LEFT JOIN per USING (split)"""

DEGREE_HISTOGRAM = GRAPH_PREFIX + DEGREES_CTE + """
SELECT in_degree::BIGINT AS in_degree, count(*)::BIGINT AS n_nodes FROM degrees GROUP BY in_degree"""
