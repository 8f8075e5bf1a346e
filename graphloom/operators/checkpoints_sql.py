"""Reference SQL (DuckDB dialect) for run settings, checkpoints and gradients, used to test the Spark jobs."""

from __future__ import annotations

RUN_VALIDITY_CTE = """WITH parts AS (
  SELECT *, list_transform(string_split(fan_out, ','), lambda p: trim(p)) AS ps FROM run_config),
parsed AS (
  SELECT *, CASE WHEN fan_out IS NULL OR len(list_filter(ps, lambda p:
                    NOT regexp_full_match(p, '[0-9]+') OR TRY_CAST(p AS INTEGER) IS NULL
                    OR TRY_CAST(p AS INTEGER) <= 0)) > 0 THEN NULL
                 ELSE list_transform(ps, lambda p: CAST(p AS INTEGER)) END AS fan_outs
  FROM parts),
validity AS (
  SELECT run_id, fan_outs,
    CASE WHEN n_layers < 2 THEN 'n_layers_below_2'
         WHEN fan_outs IS NULL THEN 'bad_fan_out'
         WHEN len(fan_outs) <> n_layers THEN 'fan_out_length'
         WHEN num_epochs < 1 OR batch_size < 1 OR n_hidden < 1 OR n_heads < 1 OR NOT (lr > 0) THEN 'bad_setting'
    END AS reason
  FROM parsed)"""

RUN_VALIDITY = RUN_VALIDITY_CTE + "\nSELECT run_id, reason IS NULL AS valid, reason, fan_outs FROM validity"

EXPECTED_CTE = """WITH layers AS (
  SELECT run_id, n_heads, n_hidden, n_layers, unnest(range(n_layers)) AS layer FROM run_config),
expected AS (
  SELECT run_id, layer::INTEGER AS layer, name,
    CASE WHEN name LIKE 'w_%' THEN (CASE WHEN layer = 0 THEN {in_feats} ELSE n_heads * n_hidden END)
         ELSE n_heads END AS exp_rows,
    CASE WHEN name LIKE 'w_%' THEN n_heads * (CASE WHEN layer = n_layers - 1 THEN {n_classes} ELSE n_hidden END)
         ELSE (CASE WHEN layer = n_layers - 1 THEN {n_classes} ELSE n_hidden END) END AS exp_cols
  FROM layers, (SELECT unnest(['w_src', 'w_dst', 'w_res', 'a_src', 'a_dst', 'bias']) AS name) names),
tensors AS (SELECT DISTINCT ON (run_id, ckpt_step, layer, name) * FROM model_ckpt)"""

LATEST_CTE = EXPECTED_CTE.format(in_feats=24, n_classes=12) + """,
present AS (
  SELECT t.run_id, t.ckpt_step, count(*) AS n_tensors, max(t.saved_at) AS saved_at
  FROM tensors t JOIN expected e USING (run_id, layer, name) GROUP BY t.run_id, t.ckpt_step),
complete AS (
  SELECT p.* FROM present p JOIN (SELECT run_id, count(*) AS n FROM expected GROUP BY run_id) x USING (run_id)
  WHERE p.n_tensors = x.n),
latest AS (
  SELECT run_id, max(ckpt_step) AS ckpt_step FROM complete GROUP BY run_id)"""

LATEST_COMPLETE = LATEST_CTE + """
SELECT c.run_id, c.ckpt_step, c.n_tensors::INTEGER AS n_tensors, c.saved_at
FROM complete c JOIN latest l USING (run_id, ckpt_step)"""

SHAPE_CHECK = EXPECTED_CTE.format(in_feats=24, n_classes=12) + """
SELECT t.run_id, t.ckpt_step, (rc.n_layers * 6)::INTEGER AS n_expected,
       count(e.name)::INTEGER AS n_present, (rc.n_layers * 6 - count(e.name))::INTEGER AS n_missing,
       count(*) FILTER (WHERE e.name IS NOT NULL AND (t.n_rows <> e.exp_rows OR t.n_cols <> e.exp_cols
                                                     OR len(t.value) <> t.n_rows * t.n_cols))::INTEGER AS n_bad_shape,
       (count(e.name) = rc.n_layers * 6 AND count(*) FILTER (WHERE e.name IS NOT NULL AND (
          t.n_rows <> e.exp_rows OR t.n_cols <> e.exp_cols OR len(t.value) <> t.n_rows * t.n_cols)) = 0) AS complete
FROM tensors t LEFT JOIN expected e USING (run_id, layer, name) LEFT JOIN run_config rc USING (run_id)
GROUP BY t.run_id, t.ckpt_step, rc.n_layers"""

CHECKPOINT_ENTRIES = LATEST_CTE + """,
chosen AS (SELECT t.* FROM tensors t JOIN latest l USING (run_id, ckpt_step)),
entries AS (SELECT *, unnest(range(len(value))) AS p FROM chosen)
SELECT run_id, layer, name, (p // n_cols)::INTEGER AS i, (p % n_cols)::INTEGER AS j, value[p + 1] AS value,
       adam_m[p + 1] AS m, adam_v[p + 1] AS v
FROM entries"""

AVERAGED_GRADIENTS = """WITH deliveries AS (
  SELECT DISTINCT ON (run_id, step, worker_id, layer, name) * FROM worker_grads),
meta AS (
  SELECT run_id, step, layer, name, any_value(n_rows) AS n_rows, any_value(n_cols) AS n_cols,
         count(*)::INTEGER AS n_workers, sum(n_seeds)::BIGINT AS n_seeds
  FROM deliveries GROUP BY ALL),
entries AS (SELECT run_id, step, layer, name, n_seeds, unnest(range(len(grad))) AS p, grad FROM deliveries),
sums AS (
  SELECT run_id, step, layer, name, p, sum(n_seeds * grad[p + 1]) AS s FROM entries GROUP BY ALL)
SELECT m.run_id, m.step, m.layer, m.name, m.n_rows, m.n_cols, m.n_workers, m.n_seeds,
       list(s.s / m.n_seeds ORDER BY s.p) AS grad
FROM sums s JOIN meta m USING (run_id, step, layer, name)
GROUP BY ALL"""

GRADIENT_ENTRIES_CTE = """,
deliveries AS (SELECT DISTINCT ON (run_id, step, worker_id, layer, name) * FROM worker_grads),
grad_entries AS (
  SELECT run_id, step, layer, name, p, sum(n_seeds * grad[p + 1]) / sum(n_seeds) AS g
  FROM (SELECT *, unnest(range(len(grad))) AS p FROM deliveries) GROUP BY ALL)"""

STATE_CTE = LATEST_CTE + GRADIENT_ENTRIES_CTE + """,
start AS (
  SELECT t.run_id, t.ckpt_step AS step, t.layer, t.name, t.n_rows, t.n_cols, p, t.value[p + 1] AS x,
         coalesce(t.adam_m[p + 1], 0.0) AS m, coalesce(t.adam_v[p + 1], 0.0) AS v
  FROM (SELECT *, unnest(range(len(value))) AS p FROM tensors) t JOIN latest USING (run_id, ckpt_step)
  WHERE t.run_id = {run_id}),
lr AS (SELECT lr FROM run_config WHERE run_id = {run_id})"""

_ADAM_STEP = """
  SELECT s.run_id, s.step + 1 AS step, s.layer, s.name, s.n_rows, s.n_cols, s.p,
         s.x - (SELECT lr FROM lr) * ((0.9 * s.m + 0.1 * g.g) / (1 - pow(0.9, s.step + 1)))
           / (sqrt((0.999 * s.v + 0.001 * g.g * g.g) / (1 - pow(0.999, s.step + 1))) + 1e-8) AS x,
         0.9 * s.m + 0.1 * g.g AS m, 0.999 * s.v + 0.001 * g.g * g.g AS v
  FROM {state} s JOIN grad_entries g
    ON g.run_id = s.run_id AND g.step = s.step + 1 AND g.layer = s.layer AND g.name = s.name AND g.p = s.p"""

_AS_TENSORS = """
SELECT run_id, step, layer, name, n_rows, n_cols, list(x ORDER BY p) AS value, list(m ORDER BY p) AS adam_m,
       list(v ORDER BY p) AS adam_v
FROM {state} GROUP BY run_id, step, layer, name, n_rows, n_cols"""

ONE_ADAM_STEP = (STATE_CTE.format(run_id=103) + ",\nupdated AS (" + _ADAM_STEP.format(state="start") + ")"
                 + _AS_TENSORS.format(state="updated"))

REPLAYED_STATE = (STATE_CTE.format(run_id=103).replace("WITH layers AS", "WITH RECURSIVE layers AS", 1)
                  + ",\nreplay AS (SELECT * FROM start UNION ALL" + _ADAM_STEP.format(state="replay") + ")"
                  + ",\nfinal AS (SELECT * FROM replay WHERE step = (SELECT max(step) FROM replay))"
                  + _AS_TENSORS.format(state="final"))
