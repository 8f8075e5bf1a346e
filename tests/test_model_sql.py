"""Scoring jobs with a saved model against reference SQL of the forward pass."""

from __future__ import annotations

import pytest
from oracle import assert_same

from graphloom import jobs
from graphloom.plans import attention_sql as a

CASES = [
    (jobs.project_heads, a.FIRST_LAYER_PROJECTIONS),
    (jobs.edge_scores, a.FIRST_LAYER_SCORES),
    (jobs.edge_softmax, a.FIRST_LAYER_ATTENTION),
    (jobs.aggregate_messages, a.FIRST_LAYER_MESSAGES),
    (jobs.residual_activation, a.FIRST_LAYER_OUTPUT_PER_HEAD),
    (jobs.gat_layer, a.FIRST_LAYER_OUTPUT),
    (jobs.mean_heads, a.CLASS_LOGITS),
    (jobs.log_softmax, a.LOG_PROBABILITIES),
    (jobs.infer_full_graph, a.LOG_PROBABILITIES),
    (jobs.score_nodes, a.NODE_PREDICTIONS),
    (jobs.evaluate_checkpoint, a.SPLIT_ACCURACY),
    (jobs.nll_loss, a.SPLIT_NLL),
    (jobs.confusion_counts, a.CONFUSION_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql, tol=1e-6)
