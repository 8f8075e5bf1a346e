"""Step-log, metric, run-setting and checkpoint jobs against reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from graphloom import jobs
from graphloom.operators import checkpoints_sql as c
from graphloom.operators import steplog_sql as s

CASES = [
    (jobs.step_log_upsert, s.CURRENT_STEPS),
    (jobs.training_log, s.TWENTIETH_STEP_REPORT),
    (jobs.epoch_accuracy, s.EPOCH_ACCURACY),
    (jobs.epoch_loss_curve, s.EPOCH_LOSS),
    (jobs.throughput_summary, s.THROUGHPUT),
    (jobs.merge_metrics, s.MERGED_METRICS),
    (jobs.validate_run_config, c.RUN_VALIDITY),
    (jobs.latest_complete_checkpoint, c.LATEST_COMPLETE),
    (jobs.checkpoint_shape_check, c.SHAPE_CHECK),
    (jobs.checkpoint_params, c.CHECKPOINT_ENTRIES),
    (jobs.average_gradients, c.AVERAGED_GRADIENTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_upsert_is_idempotent(spark, sf):
    first = jobs.step_log_upsert(spark, sf).collect()
    again = jobs.step_log_upsert(spark, sf).collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)


MORE = [
    (jobs.adam_step, c.ONE_ADAM_STEP),
    (jobs.replay_worker_updates, c.REPLAYED_STATE),
    (jobs.run_report, s.RUN_REPORT),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[x[0].__name__ for x in MORE])
def test_updates_and_report_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", MORE, ids=[x[0].__name__ for x in MORE])
def test_updates_and_report_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
