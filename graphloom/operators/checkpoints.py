"""Saved model checkpoints, worker gradients and optimizer updates.

A checkpoint is ``(run_id, ckpt_step)`` with one row per tensor holding the
row-major ``value`` and the Adam moments.  All work here is keyed by tensor or
by tensor entry; a group never exceeds one tensor, which the model shape
bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.plans.model import TENSOR_NAMES

CKPT_KEY = ["run_id", "ckpt_step", "layer", "name"]
TENSOR_KEY = ["run_id", "layer", "name"]


def expected_tensors(run_config: DataFrame, in_feats: int, n_classes: int) -> DataFrame:
    """(run_id, layer, name, exp_rows, exp_cols) implied by each run's settings."""
    names = F.array(*[F.lit(n) for n in TENSOR_NAMES])
    per_layer = run_config.select(
        "run_id", "n_heads", "n_hidden", "n_layers",
        F.explode(F.sequence(F.lit(0), F.col("n_layers") - 1)).alias("layer"))
    t = per_layer.select("*", F.explode(names).alias("name"))
    width = F.when(F.col("layer") == F.col("n_layers") - 1, F.lit(n_classes)).otherwise(F.col("n_hidden"))
    in_width = F.when(F.col("layer") == 0, F.lit(in_feats)).otherwise(F.col("n_heads") * F.col("n_hidden"))
    is_w = F.col("name").startswith("w_")
    return t.select(
        "run_id", F.col("layer").cast("int").alias("layer"), "name",
        F.when(is_w, in_width).otherwise(F.col("n_heads")).cast("int").alias("exp_rows"),
        F.when(is_w, F.col("n_heads") * width).otherwise(width).cast("int").alias("exp_cols"))


def distinct_tensors(ckpt: DataFrame) -> DataFrame:
    """One row per (run_id, ckpt_step, layer, name); rows sharing that key are copies."""
    return ckpt.dropDuplicates(CKPT_KEY)


def checkpoint_shape_check(ckpt: DataFrame, run_config: DataFrame, in_feats: int, n_classes: int) -> DataFrame:
    """Per saved checkpoint: expected, present, missing and misshapen tensor counts."""
    exp = expected_tensors(run_config, in_feats, n_classes)
    n_expected = run_config.select("run_id", (F.col("n_layers") * len(TENSOR_NAMES)).cast("int").alias("n_expected"))
    tensors = distinct_tensors(ckpt).join(exp, ["run_id", "layer", "name"], "left")
    bad = (F.col("exp_rows").isNotNull()
           & ((F.col("n_rows") != F.col("exp_rows")) | (F.col("n_cols") != F.col("exp_cols"))
              | (F.size("value") != F.col("n_rows") * F.col("n_cols"))))
    stats = tensors.groupBy("run_id", "ckpt_step").agg(
        F.count(F.when(F.col("exp_rows").isNotNull(), 1)).cast("int").alias("n_present"),
        F.count(F.when(bad, 1)).cast("int").alias("n_bad_shape"))
    out = stats.join(n_expected, "run_id", "left")
    return out.select(
        "run_id", "ckpt_step", "n_expected", "n_present",
        (F.col("n_expected") - F.col("n_present")).alias("n_missing"), "n_bad_shape",
        ((F.col("n_expected") == F.col("n_present")) & (F.col("n_bad_shape") == 0)).alias("complete"))


def latest_complete_checkpoint(ckpt: DataFrame, run_config: DataFrame) -> DataFrame:
    """Per run: the largest ckpt_step holding every tensor the run's settings imply."""
    exp = expected_tensors(run_config, 1, 1).select("run_id", "layer", "name")
    n_expected = exp.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_expected"))
    present = distinct_tensors(ckpt).join(exp, ["run_id", "layer", "name"], "left_semi")
    per_ckpt = present.groupBy("run_id", "ckpt_step").agg(
        F.count(F.lit(1)).alias("n_tensors"), F.max("saved_at").alias("saved_at"))
    complete = per_ckpt.join(n_expected, "run_id").where(F.col("n_tensors") == F.col("n_expected"))
    best = complete.groupBy("run_id").agg(F.max_by(F.struct("ckpt_step", "n_tensors", "saved_at"),
                                                   F.col("ckpt_step")).alias("b"))
    return best.select("run_id", F.col("b.ckpt_step").alias("ckpt_step"),
                       F.col("b.n_tensors").cast("int").alias("n_tensors"), F.col("b.saved_at").alias("saved_at"))


def latest_tensors(ckpt: DataFrame, run_config: DataFrame) -> DataFrame:
    """Tensors of each run's latest complete checkpoint (one row per tensor)."""
    latest = latest_complete_checkpoint(ckpt, run_config).select("run_id", "ckpt_step")
    return distinct_tensors(ckpt).join(latest, ["run_id", "ckpt_step"], "left_semi")


def explode_tensors(tensors: DataFrame) -> DataFrame:
    """One row per tensor entry: i = p div n_cols, j = p mod n_cols, value, m, v."""
    e = tensors.select("run_id", "layer", "name", "n_cols", "adam_m", "adam_v",
                       F.posexplode("value").alias("p", "value"))
    return e.select(
        "run_id", "layer", "name",
        (F.col("p") / F.col("n_cols")).cast("int").alias("i"),
        F.pmod(F.col("p"), F.col("n_cols")).cast("int").alias("j"),
        "value",
        F.when(F.col("adam_m").isNotNull(), F.col("adam_m")[F.col("p")]).alias("m"),
        F.when(F.col("adam_v").isNotNull(), F.col("adam_v")[F.col("p")]).alias("v"))


def average_gradients(worker_grads: DataFrame) -> DataFrame:
    """Seed-weighted mean gradient per (run_id, step, layer, name).

    Repeated deliveries count once.  Element sums run as a grouped aggregate
    over exploded entries, so a large tensor is summed in parallel; the final
    re-assembly groups one tensor's entries.
    """
    key = ["run_id", "step", "layer", "name"]
    deliveries = worker_grads.dropDuplicates(["run_id", "step", "worker_id", "layer", "name"])
    meta = deliveries.groupBy(*key).agg(
        F.first("n_rows").alias("n_rows"), F.first("n_cols").alias("n_cols"),
        F.count(F.lit(1)).cast("int").alias("n_workers"), F.sum("n_seeds").cast("long").alias("n_seeds"))
    entries = deliveries.select(*key, "n_seeds", F.posexplode("grad").alias("p", "g"))
    sums = entries.groupBy(*key, "p").agg(F.sum(F.col("n_seeds") * F.col("g")).alias("s"))
    arrays_ = sums.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("p", "s"))).alias("cells"))
    out = arrays_.join(meta, key)
    return out.select(*key, "n_rows", "n_cols", "n_workers", "n_seeds",
                      F.transform("cells", lambda c: c["s"] / F.col("n_seeds")).alias("grad"))


def adam_update(state: DataFrame, grads: DataFrame, t: int, lr: float,
                beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> DataFrame:
    """One Adam step on tensor rows.

    ``state``: run_id, layer, name, n_rows, n_cols, value, adam_m, adam_v (null
    moments read as zeros); ``grads``: run_id, layer, name, grad.  Fails when a
    tensor has no gradient.
    """
    zeros = F.array_repeat(F.lit(0.0), F.size("value"))
    s = state.select("run_id", "layer", "name", "n_rows", "n_cols", "value",
                     F.coalesce("adam_m", zeros).alias("m0"), F.coalesce("adam_v", zeros).alias("v0"))
    g = grads.select("run_id", "layer", "name", "grad")
    j = s.join(g, TENSOR_KEY, "left")
    c1, c2 = 1.0 - beta1 ** t, 1.0 - beta2 ** t
    zipped = F.arrays_zip(F.col("value").alias("x"), F.col("m0").alias("m"), F.col("v0").alias("v"),
                          F.col("grad").alias("g"))
    upd = F.transform(zipped, lambda z: F.struct(
        (z["m"] * beta1 + z["g"] * (1 - beta1)).alias("m"),
        (z["v"] * beta2 + z["g"] * z["g"] * (1 - beta2)).alias("v"),
        z["x"].alias("x")))
    new = F.transform(upd, lambda u: F.struct(
        (u["x"] - F.lit(lr) * (u["m"] / c1) / (F.sqrt(u["v"] / c2) + eps)).alias("x"),
        u["m"].alias("m"), u["v"].alias("v")))
    bad = F.col("grad").isNull() | (F.size("grad") != F.size("value"))
    error = F.raise_error(F.concat(F.lit("no gradient of matching size for tensor "), F.col("name"),
                                   F.lit(" of layer "), F.col("layer").cast("string")))
    out = j.select("run_id", "layer", "name", "n_rows", "n_cols",
                   F.when(~bad, new).otherwise(error).alias("u"))
    return out.select("run_id", F.lit(t).cast("long").alias("step"), "layer", "name", "n_rows", "n_cols",
                      F.col("u.x").alias("value"), F.col("u.m").alias("adam_m"), F.col("u.v").alias("adam_v"))
