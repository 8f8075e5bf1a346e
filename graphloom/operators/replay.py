"""Replay logged worker gradients on a saved model, in one pass whatever the number of steps.

Adam treats every entry of a tensor alone, so tensors are cut into slices of ``SLICE`` entries that different tasks take
through all steps.  Rows of a slice arrive in order of step and worker, and a task holds one slice's state at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 12
RESULT = "layer int, name string, part int, value array<double>, adam_m array<double>, adam_v array<double>"


def cut(df: DataFrame, columns: dict[str, Column], whole: str) -> DataFrame:
    """One row per slice of the arrays, the longest being ``whole``; ``columns`` are added first."""
    last = F.floor((F.greatest(F.size(whole), F.lit(1)) - 1) / SLICE).cast("int")
    parts = df.withColumns(columns).withColumn("part", F.explode(F.sequence(F.lit(0), last)))
    arrays = [F.slice(c, F.col("part") * SLICE + 1, F.lit(SLICE)).alias(c) for c in ("value", "adam_m", "adam_v")]
    return parts.select(F.col("layer").cast("int"), "name", "part", F.col("step").cast("long"),
                        F.col("worker_id").cast("int"), F.col("n_seeds").cast("long"), *arrays)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(layer, name, part), step, worker, seeds and the three arrays of each row."""
    for batch in batches:
        plain = [batch.column(k).to_pylist() for k in range(6)]
        for i, (layer, name, part, step, worker, seeds) in enumerate(zip(*plain)):
            arrays = [batch.column(k)[i].values for k in range(6, 9)]
            yield (layer, name, part), step, worker, seeds, *[
                None if a is None else a.to_numpy(zero_copy_only=False) for a in arrays]


def mean_gradient(rows: Iterator[tuple], size: int) -> np.ndarray | None:
    """Mean of one step's gradients over all seeds; what a worker sent again counts once."""
    total, n, seen = np.zeros(size), 0, None
    for _, _, worker, seeds, gradient, *_ in rows:
        if worker == seen:
            continue
        if len(gradient) != size:
            return None
        total, n, seen = total + seeds * gradient, n + seeds, worker
    return total / n if n else None


def replay_adam(state: DataFrame, grads: DataFrame, first: int, last: int, lr: float,
                beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> DataFrame:
    """``state`` of one run after steps ``first + 1`` to ``last``.

    ``state``: run_id, layer, name, n_rows, n_cols, value, adam_m, adam_v (null moments read as zeros); ``grads``: step,
    worker_id, layer, name, n_seeds, grad.  Fails when a tensor lacks a gradient of its size for any step;
    gradients of tensors that the state does not have are left out.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            _, t, worker, _, x, m, v = next(rows)
            if worker is not None:
                raise ValueError(f"a gradient is larger than tensor {key[1]} of layer {key[0]}")
            for step, same in groupby(rows, key=lambda row: row[1]):
                g = mean_gradient(same, len(x)) if step == t + 1 else None
                if g is None:
                    break
                t = step
                m, v = beta1 * m + (1 - beta1) * g, beta2 * v + (1 - beta2) * g * g
                x = x - lr * (m / (1 - beta1 ** t)) / (np.sqrt(v / (1 - beta2 ** t)) + eps)
            if t != last:
                raise ValueError(f"no gradient of matching size for tensor {key[1]} of layer {key[0]} at step {t + 1}")
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0]], pa.int32()), pa.array([key[1]]), pa.array([key[2]], pa.int32()),
                 *[pa.array([a], pa.list_(pa.float64())) for a in (x, m, v)]],
                names=["layer", "name", "part", "value", "adam_m", "adam_v"])

    zeros = F.array_repeat(F.lit(0.0), F.size("value"))
    starts = cut(state, {"step": F.lit(first), "worker_id": F.lit(None), "n_seeds": F.lit(0),
                         "adam_m": F.coalesce("adam_m", zeros), "adam_v": F.coalesce("adam_v", zeros)}, "value")
    none = F.lit(None).cast("array<double>")
    known = grads.where(F.col("step").between(first + 1, last)).join(
        F.broadcast(state.select("layer", "name")), ["layer", "name"], "left_semi")  # a few rows per layer
    changes = cut(known, {"value": F.col("grad"), "adam_m": none, "adam_v": none}, "grad")
    slices = starts.union(changes).repartition("layer", "name", "part").sortWithinPartitions(
        "layer", "name", "part", "step", F.col("worker_id").asc_nulls_first())
    whole = slices.mapInArrow(fold, RESULT).groupBy("layer", "name").agg(
        F.array_sort(F.collect_list(F.struct("part", "value", "adam_m", "adam_v"))).alias("parts"))
    return state.select("run_id", "layer", "name", "n_rows", "n_cols").join(whole, ["layer", "name"]).select(
        "run_id", F.lit(last).cast("long").alias("step"), "layer", "name", "n_rows", "n_cols",
        *[F.flatten(f"parts.{c}").alias(c) for c in ("value", "adam_m", "adam_v")])
