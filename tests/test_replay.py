"""Replayed gradients against a plain loop over whole tensors."""

from __future__ import annotations

import numpy as np
import pytest

from graphloom.operators.replay import SLICE, replay_adam

STATE = "run_id long, layer int, name string, n_rows int, n_cols int, value array<double>, adam_m array<double>, adam_v array<double>"
GRADS = "step long, worker_id int, layer int, name string, n_seeds int, grad array<double>"


def made(spark, steps=range(5, 12)):
    """A tensor of several slices without moments and a small one with them; one gradient in five is sent twice."""
    draw = np.random.default_rng(4)
    sizes = {(0, "w_src"): 2 * SLICE + 7, (1, "bias"): 3}
    state = {k: [draw.normal(size=n), np.zeros(n), np.zeros(n)] for k, n in sizes.items()}
    state[1, "bias"][1:] = [draw.normal(size=3), draw.random(3)]
    grads = [(t, w, *k, 10 + w, draw.normal(size=n).tolist()) for t in steps for w in range(3) for k, n in sizes.items()]
    rows = [(7, *k, 1, len(x), x.tolist(), *((None, None) if k[0] == 0 else (m.tolist(), v.tolist())))
            for k, (x, m, v) in state.items()]
    other = (5, 0, 3, "w_src", 1, [1.0])  # a tensor that the state does not have
    return state, grads, spark.createDataFrame(rows, STATE), spark.createDataFrame([*grads, *grads[::5], other], GRADS)


def test_replay_equals_a_loop_over_steps(spark):
    state, grads, saved, sent = made(spark)
    for t in range(5, 12):
        for k, (x, m, v) in state.items():
            own = [g for g in grads if g[0] == t and g[2:4] == k]
            g = np.average([g[5] for g in own], axis=0, weights=[g[4] for g in own])
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            state[k] = [x - 0.01 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8), m, v]
    found = {(r["layer"], r["name"]): r for r in replay_adam(saved, sent.repartition(5), 4, 11, 0.01).collect()}
    assert found.keys() == state.keys()
    for k, want in state.items():
        assert (found[k]["run_id"], found[k]["step"], found[k]["n_cols"]) == (7, 11, len(want[0]))
        for c, a in zip(("value", "adam_m", "adam_v"), want):
            np.testing.assert_allclose(found[k][c], a, rtol=1e-9, atol=1e-12)
    same = {(r["layer"], r["name"]): r["value"] for r in replay_adam(saved, sent, 4, 4, 0.01).collect()}
    assert same == {(r["layer"], r["name"]): r["value"] for r in saved.collect()}  # nothing to replay


@pytest.mark.parametrize("fault", ["step = 8", "step = 11 and name = 'bias'", "step = 5"])
def test_a_missing_gradient_fails_the_replay(spark, fault):
    _, _, saved, sent = made(spark)
    with pytest.raises(Exception, match="no gradient of matching size"):
        replay_adam(saved, sent.where(f"not ({fault})"), 4, 11, 0.01).collect()


@pytest.mark.parametrize("size", [1, SLICE + 1])
def test_a_gradient_of_another_size_fails_the_replay(spark, size):
    _, _, saved, sent = made(spark)
    wrong = spark.createDataFrame([(12, 0, 1, "bias", 5, [1.0] * size), (12, 0, 0, "w_src", 5, [1.0] * (2 * SLICE + 7))], GRADS)
    with pytest.raises(Exception, match="no gradient of matching size|larger than tensor"):
        replay_adam(saved, sent.union(wrong), 4, 12, 0.01).collect()
