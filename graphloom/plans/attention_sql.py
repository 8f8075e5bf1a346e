"""Reference SQL (DuckDB dialect) for scoring with a saved attention model, used to test the Spark jobs.

Vectors are rows ``(node_id, j, v)``; a matrix product is a join on the inner
index and a sum.  Head ``k`` of a layer owns columns ``k*F .. k*F+F-1``, where F
is the column count of the layer's ``a_src`` tensor.  Weights come from the
run's latest complete checkpoint, the slope from its settings.
"""

from __future__ import annotations

from graphloom.operators.checkpoints_sql import LATEST_CTE
from graphloom.operators.ingest_sql import node_checks_sql

SCORED_RUN = 103


def _layer(layer: int, h: str) -> str:
    """CTEs of one layer reading vector rows ``h(node_id, i, x)``; defines r{layer}(node_id, j, r)."""
    L = layer
    return f""",
w{L} AS (SELECT name, i, j, w FROM weights WHERE layer = {L}),
width{L} AS (SELECT any_value(n_cols) AS f FROM chosen WHERE layer = {L} AND name = 'a_src'),
z{L} AS (
  SELECT h.node_id, w.name, w.j, sum(h.x * w.w) AS v
  FROM {h} h JOIN w{L} w ON h.i = w.i WHERE w.name IN ('w_src', 'w_dst', 'w_res')
  GROUP BY h.node_id, w.name, w.j),
att{L} AS (
  SELECT z.node_id, z.j // (SELECT f FROM width{L}) AS head,
         sum(z.v * a.w) FILTER (WHERE z.name = 'w_src' AND a.name = 'a_src') AS el,
         sum(z.v * a.w) FILTER (WHERE z.name = 'w_dst' AND a.name = 'a_dst') AS er
  FROM z{L} z JOIN w{L} a ON a.i = z.j // (SELECT f FROM width{L}) AND a.j = z.j % (SELECT f FROM width{L})
  WHERE a.name IN ('a_src', 'a_dst')
  GROUP BY ALL),
score{L} AS (
  SELECT e.src, e.dst, e.dup, s.head,
         CASE WHEN s.el + d.er > 0 THEN s.el + d.er ELSE (SELECT slope FROM settings) * (s.el + d.er) END AS score
  FROM graph_edges e JOIN att{L} s ON s.node_id = e.src JOIN att{L} d ON d.node_id = e.dst AND d.head = s.head),
shifted{L} AS (
  SELECT src, dst, dup, head, exp(score - max(score) OVER (PARTITION BY dst, head)) AS w FROM score{L}),
soft{L} AS (
  SELECT src, dst, dup, head, w / sum(w) OVER (PARTITION BY dst, head) AS attention FROM shifted{L}),
msg{L} AS (
  SELECT a.dst AS node_id, z.j, sum(a.attention * z.v) AS v
  FROM soft{L} a JOIN z{L} z ON z.node_id = a.src AND z.name = 'w_src'
   AND z.j // (SELECT f FROM width{L}) = a.head
  GROUP BY a.dst, z.j),
res{L} AS (
  SELECT z.node_id, z.j, z.v + b.w AS v
  FROM z{L} z JOIN w{L} b ON b.name = 'bias' AND b.i = z.j // (SELECT f FROM width{L})
   AND b.j = z.j % (SELECT f FROM width{L})
  WHERE z.name = 'w_res'),
r{L} AS (
  SELECT s.node_id, s.j, s.v + coalesce(m.v, 0.0) AS r
  FROM res{L} s LEFT JOIN msg{L} m ON m.node_id = s.node_id AND m.j = s.j)"""


def _prefix(run_id: int = SCORED_RUN) -> str:
    return node_checks_sql(24) + """,
raw_edges AS (SELECT src_node_id AS src, dst_node_id AS dst FROM edge_list),
kept_edges AS (
  SELECT e.src, e.dst FROM raw_edges e
  WHERE e.src IN (SELECT node_id FROM kept) AND e.dst IN (SELECT node_id FROM kept)),
graph_edges AS (
  SELECT src, dst, (row_number() OVER (PARTITION BY dst, src) - 1)::INTEGER AS dup
  FROM (SELECT src, dst FROM kept_edges WHERE src <> dst UNION ALL SELECT node_id, node_id FROM kept) e),
""" + LATEST_CTE.replace("WITH layers AS", "layers AS", 1) + f""",
chosen AS (SELECT t.* FROM tensors t JOIN latest l USING (run_id, ckpt_step) WHERE t.run_id = {run_id}),
weights AS (
  SELECT layer, name, p // n_cols AS i, p % n_cols AS j, value[p + 1] AS w
  FROM (SELECT *, unnest(range(n_rows * n_cols)) AS p FROM chosen)),
settings AS (SELECT negative_slope::DOUBLE AS slope FROM run_config WHERE run_id = {run_id}),
h0 AS (SELECT node_id, unnest(range(len(features))) AS i, unnest(features) AS x FROM kept)""" + _layer(0, "h0") + """,
h1 AS (SELECT node_id, j AS i, CASE WHEN r > 0 THEN r ELSE exp(r) - 1 END AS x FROM r0)""" + _layer(1, "h1") + """,
q AS (
  SELECT node_id, j % (SELECT f FROM width1) AS c, avg(r) AS q FROM r1 GROUP BY node_id, j % (SELECT f FROM width1)),
qs AS (SELECT node_id, c, q - max(q) OVER (PARTITION BY node_id) AS q FROM q),
lp AS (SELECT node_id, c, q - ln(sum(exp(q)) OVER (PARTITION BY node_id)) AS lp FROM qs),
scored AS (
  SELECT node_id, list(lp ORDER BY c) AS log_probs, arg_max(c, (lp, -c))::INTEGER AS prediction
  FROM lp GROUP BY node_id),
splits AS (
  SELECT 'train' AS split, node_id, label FROM kept WHERE train_mask
  UNION ALL SELECT 'val', node_id, label FROM kept WHERE val_mask
  UNION ALL SELECT 'test', node_id, label FROM kept WHERE test_mask),
names AS (SELECT * FROM (VALUES ('train', 0), ('val', 1), ('test', 2)) t(split, o))"""


PREFIX = _prefix()

FIRST_LAYER_PROJECTIONS = PREFIX + """,
zs_h AS (SELECT node_id, j // (SELECT f FROM width0) AS head, list(v ORDER BY j) AS zs
         FROM z0 WHERE name = 'w_src' GROUP BY ALL),
zd_h AS (SELECT node_id, j // (SELECT f FROM width0) AS head, list(v ORDER BY j) AS zd
         FROM z0 WHERE name = 'w_dst' GROUP BY ALL),
res_h AS (SELECT node_id, j // (SELECT f FROM width0) AS head, list(v ORDER BY j) AS res FROM res0 GROUP BY ALL)
SELECT node_id, head::INTEGER AS head, zs, zd, res FROM zs_h JOIN zd_h USING (node_id, head) JOIN res_h USING (node_id, head)"""

FIRST_LAYER_SCORES = PREFIX + "\nSELECT src, dst, dup, head::INTEGER AS head, score FROM score0"
FIRST_LAYER_ATTENTION = PREFIX + "\nSELECT src, dst, dup, head::INTEGER AS head, attention FROM soft0"
FIRST_LAYER_MESSAGES = PREFIX + """
SELECT k.node_id, h.head::INTEGER AS head,
       list(coalesce(m.v, 0.0) ORDER BY r.j) AS msg
FROM kept k CROSS JOIN (SELECT DISTINCT head FROM att0) h
JOIN r0 r ON r.node_id = k.node_id AND r.j // (SELECT f FROM width0) = h.head
LEFT JOIN msg0 m ON m.node_id = r.node_id AND m.j = r.j
GROUP BY k.node_id, h.head"""
FIRST_LAYER_OUTPUT_PER_HEAD = PREFIX + """
SELECT node_id, (j // (SELECT f FROM width0))::INTEGER AS head,
       list(CASE WHEN r > 0 THEN r ELSE exp(r) - 1 END ORDER BY j) AS out
FROM r0 GROUP BY node_id, j // (SELECT f FROM width0)"""
FIRST_LAYER_OUTPUT = PREFIX + "\nSELECT node_id, list(x ORDER BY i) AS hidden FROM h1 GROUP BY node_id"
CLASS_LOGITS = PREFIX + "\nSELECT node_id, list(q ORDER BY c) AS logits FROM q GROUP BY node_id"
LOG_PROBABILITIES = PREFIX + "\nSELECT node_id, log_probs FROM scored"
NODE_PREDICTIONS = PREFIX + "\nSELECT node_id, log_probs, prediction FROM scored"
SPLIT_ACCURACY = PREFIX + """,
per AS (SELECT s.split, count(*) AS n, count(*) FILTER (WHERE p.prediction = s.label) AS correct
        FROM splits s JOIN scored p USING (node_id) GROUP BY s.split)
SELECT names.split, coalesce(n, 0)::BIGINT AS n, coalesce(correct, 0)::BIGINT AS correct,
       CASE WHEN n > 0 THEN correct::DOUBLE / n END AS accuracy
FROM names LEFT JOIN per USING (split) ORDER BY o"""
SPLIT_NLL = PREFIX + """,
per AS (SELECT s.split, count(*) AS n, avg(-p.log_probs[s.label + 1]) AS loss
        FROM splits s JOIN scored p USING (node_id) GROUP BY s.split)
SELECT names.split, coalesce(n, 0)::BIGINT AS n, loss FROM names LEFT JOIN per USING (split) ORDER BY o"""

CONFUSION_COUNTS = PREFIX + """
SELECT s.split, s.label, p.prediction, count(*)::BIGINT AS n
FROM splits s JOIN scored p USING (node_id) GROUP BY s.split, s.label, p.prediction"""

ERROR_NEIGHBOURS = PREFIX + """,
wrong AS (SELECT k.node_id, k.label, p.prediction FROM kept k JOIN scored p USING (node_id)
          WHERE k.test_mask AND p.prediction <> k.label),
pair_weights AS (SELECT dst AS node_id, src, sum(attention) / (SELECT count(DISTINCT head) FROM soft1) AS weight
            FROM soft1 WHERE dst IN (SELECT node_id FROM wrong) GROUP BY dst, src),
ranked AS (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY weight DESC, src) AS rank FROM pair_weights)
SELECT r.node_id, r.rank::INTEGER AS rank, r.src, r.weight, k.label AS src_label, w.label, w.prediction
FROM ranked r JOIN wrong w USING (node_id) JOIN kept k ON k.node_id = r.src WHERE r.rank <= 3"""
