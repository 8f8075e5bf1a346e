"""Reference SQL (DuckDB dialect) for the step-log and metric reports, used to test the Spark jobs."""

from __future__ import annotations

from graphloom.operators.checkpoints_sql import LATEST_CTE, RUN_VALIDITY_CTE

STEPS_CTE = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, worker_id, epoch, step
                               ORDER BY logged_at DESC, received_at DESC) AS rn
  FROM step_log),
steps AS (
  SELECT run_id, worker_id, epoch, step, n_seeds, loss, n_correct, step_seconds, sample_seconds, gpu_mem_mb, logged_at
  FROM ranked WHERE rn = 1)"""

CURRENT_STEPS = STEPS_CTE + "\nSELECT * FROM steps"

TWENTIETH_STEP_REPORT = STEPS_CTE + """,
report AS (
  SELECT run_id, worker_id, (epoch + 1)::INTEGER AS epoch_no, step, loss,
         CASE WHEN n_seeds > 0 THEN n_correct::DOUBLE / n_seeds END AS batch_acc,
         avg(CASE WHEN step >= 3 AND step_seconds > 0 THEN n_seeds / step_seconds END) OVER (
           PARTITION BY run_id, worker_id, epoch ORDER BY step
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seeds_per_sec
  FROM steps)
SELECT * FROM report WHERE step % 20 = 0"""

EPOCH_ACCURACY = STEPS_CTE + """
SELECT run_id, epoch, count(*)::BIGINT AS n_steps, sum(n_seeds)::BIGINT AS n_seeds,
       sum(n_correct)::BIGINT AS n_correct,
       CASE WHEN sum(n_seeds) > 0 THEN sum(n_correct)::DOUBLE / sum(n_seeds) END AS accuracy
FROM steps GROUP BY run_id, epoch"""

EPOCH_LOSS = STEPS_CTE + """
SELECT run_id, epoch, count(*)::BIGINT AS n_steps, count(*) FILTER (WHERE loss IS NULL)::BIGINT AS n_null_loss,
       CASE WHEN sum(n_seeds) FILTER (WHERE loss IS NOT NULL) > 0
            THEN sum(n_seeds * loss) FILTER (WHERE loss IS NOT NULL) / sum(n_seeds) FILTER (WHERE loss IS NOT NULL)
       END AS loss
FROM steps GROUP BY run_id, epoch"""

THROUGHPUT = STEPS_CTE + """
SELECT run_id, count(*)::BIGINT AS n_steps, sum(n_seeds)::BIGINT AS n_seeds,
       CASE WHEN sum(step_seconds) FILTER (WHERE step >= 3) > 0
            THEN sum(n_seeds) FILTER (WHERE step >= 3) / sum(step_seconds) FILTER (WHERE step >= 3) END
         AS train_seeds_per_sec,
       CASE WHEN sum(step_seconds + sample_seconds) FILTER (WHERE step >= 3) > 0
            THEN sum(n_seeds) FILTER (WHERE step >= 3) / sum(step_seconds + sample_seconds) FILTER (WHERE step >= 3)
       END AS total_seeds_per_sec,
       max(gpu_mem_mb) AS peak_gpu_mem_mb
FROM steps GROUP BY run_id"""

METRICS_CTE = """WITH reports AS (SELECT DISTINCT * FROM eval_reports),
merged AS (
  SELECT run_id, lower(trim(metric)) AS metric, count(*)::BIGINT AS n_reports,
         sum(num_samples)::BIGINT AS num_samples,
         CASE WHEN sum(num_samples) FILTER (WHERE num_samples > 0 AND value IS NOT NULL) > 0
              THEN sum(value * num_samples) FILTER (WHERE num_samples > 0 AND value IS NOT NULL)
                   / sum(num_samples) FILTER (WHERE num_samples > 0 AND value IS NOT NULL) END AS value
  FROM reports GROUP BY run_id, lower(trim(metric)))"""

MERGED_METRICS = METRICS_CTE + "\nSELECT * FROM merged"

RUN_REPORT = STEPS_CTE + """,
reports AS (SELECT DISTINCT * FROM eval_reports),
merged AS (
  SELECT run_id, lower(trim(metric)) AS metric,
         CASE WHEN sum(num_samples) FILTER (WHERE num_samples > 0 AND value IS NOT NULL) > 0
              THEN sum(value * num_samples) FILTER (WHERE num_samples > 0 AND value IS NOT NULL)
                   / sum(num_samples) FILTER (WHERE num_samples > 0 AND value IS NOT NULL) END AS value
  FROM reports GROUP BY run_id, lower(trim(metric))),
progress AS (SELECT run_id, count(DISTINCT worker_id) AS n_workers, max(epoch) AS last_epoch FROM steps GROUP BY run_id),
curve AS (
  SELECT run_id, epoch,
         CASE WHEN sum(n_seeds) FILTER (WHERE loss IS NOT NULL) > 0
              THEN sum(n_seeds * loss) FILTER (WHERE loss IS NOT NULL) / sum(n_seeds) FILTER (WHERE loss IS NOT NULL)
         END AS loss
  FROM steps GROUP BY run_id, epoch),
""" + RUN_VALIDITY_CTE[len("WITH "):] + """,
""" + LATEST_CTE[len("WITH "):] + """
SELECT rc.run_id, v.reason IS NULL AS valid, coalesce(p.n_workers, 0)::BIGINT AS n_workers,
       coalesce(p.last_epoch + 1, 0)::INTEGER AS epochs_logged, c.loss AS final_loss,
       (SELECT value FROM merged m WHERE m.run_id = rc.run_id AND m.metric = 'val_acc') AS val_acc,
       (SELECT value FROM merged m WHERE m.run_id = rc.run_id AND m.metric = 'test_acc') AS test_acc,
       l.ckpt_step
FROM run_config rc JOIN validity v USING (run_id) LEFT JOIN progress p USING (run_id)
LEFT JOIN curve c ON c.run_id = rc.run_id AND c.epoch = p.last_epoch LEFT JOIN latest l ON l.run_id = rc.run_id"""
