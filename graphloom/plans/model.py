"""Model shape, parameter tables and their driver-side form.

A model is a list of attention layers.  Layer ``l`` has tensors

* ``w_src``, ``w_dst``, ``w_res``: (input width) x (heads * F)
* ``a_src``, ``a_dst``, ``bias``:  heads x F

where the input width is the feature width for layer 0 and ``heads * n_hidden``
after it, and F is ``n_hidden`` except the class count in the last layer.  Head
``k`` owns columns ``k*F .. k*F+F-1`` of the ``w_*`` tensors and row ``k`` of the
others.

Parameters live in DataFrames ``(layer, name, i, j, value)`` or, as in a saved
checkpoint, one row-major array per tensor.  They are bounded by the model
size, never by the data, so the driver may hold them (``ParamSet``) and ship
them to tasks inside a UDF closure; ``check_shipping_size`` enforces a bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.hashing import uniform

TENSOR_NAMES = ("w_src", "w_dst", "w_res", "a_src", "a_dst", "bias")

# Parameters shipped to tasks with a closure must stay below this many bytes.
MAX_SHIPPED_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class GatShape:
    in_feats: int
    n_hidden: int
    n_heads: int
    n_layers: int
    n_classes: int

    def __post_init__(self):
        if self.n_layers < 2:
            raise ValueError("an attention model needs at least 2 layers")

    def width(self, layer: int) -> int:
        """Width per head (F) of a layer."""
        return self.n_classes if layer == self.n_layers - 1 else self.n_hidden

    def in_width(self, layer: int) -> int:
        return self.in_feats if layer == 0 else self.n_heads * self.n_hidden

    def tensor_shape(self, layer: int, name: str) -> tuple[int, int]:
        f = self.width(layer)
        if name.startswith("w_"):
            return self.in_width(layer), self.n_heads * f
        return self.n_heads, f

    def tensors(self):
        for layer in range(self.n_layers):
            for name in TENSOR_NAMES:
                yield layer, name, self.tensor_shape(layer, name)

    def n_params(self) -> int:
        return sum(r * c for _, _, (r, c) in self.tensors())


def shape_table(spark: SparkSession, shape: GatShape) -> DataFrame:
    """(layer, name, n_rows, n_cols) of every tensor of ``shape``."""
    rows = [(layer, name, r, c) for layer, name, (r, c) in shape.tensors()]
    return spark.createDataFrame(rows, "layer int, name string, n_rows int, n_cols int")


def init_params(spark: SparkSession, shape: GatShape, seed: int) -> DataFrame:
    """Seeded Glorot-uniform weights, one row per tensor entry; ``bias`` starts at 0.

    Value ``(2u - 1) * sqrt(6 / (rows + cols))`` with ``u`` drawn from the key
    ``init:seed:layer:name:i:j``, so the same seed always gives the same model
    whatever the partitioning.
    """
    tensors = shape_table(spark, shape)
    entries = tensors.select(
        "layer", "name", "n_rows", "n_cols",
        F.explode(F.sequence(F.lit(0), F.col("n_rows") * F.col("n_cols") - 1)).alias("p"))
    i = (F.col("p") / F.col("n_cols")).cast("int")
    j = F.pmod(F.col("p"), F.col("n_cols")).cast("int")
    bound = F.sqrt(F.lit(6.0) / (F.col("n_rows") + F.col("n_cols")).cast("double"))
    u = uniform(F.lit("init"), F.lit(seed), F.col("layer"), F.col("name"), i, j)
    value = F.when(F.col("name") == "bias", F.lit(0.0)).otherwise((u * 2.0 - 1.0) * bound)
    return entries.select("layer", "name", i.alias("i"), j.alias("j"), value.cast("double").alias("value"))


def entries_to_tensors(entries: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(…keys, layer, name, i, j, value[, m, v]) -> one row-major array per tensor.

    A group is one tensor, bounded by the model shape.
    """
    has_moments = "m" in entries.columns
    fields = [F.col("i"), F.col("j"), F.col("value")] + ([F.col("m"), F.col("v")] if has_moments else [])
    grouped = entries.groupBy(*keys, "layer", "name").agg(
        (F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"),
        F.array_sort(F.collect_list(F.struct(*fields))).alias("cells"))
    out = [*keys, "layer", "name", "n_rows", "n_cols", F.col("cells.value").alias("value")]
    if has_moments:
        out += [F.col("cells.m").alias("adam_m"), F.col("cells.v").alias("adam_v")]
    return grouped.select(*out)


class ParamSet:
    """Driver-side copy of one model's tensors: {(layer, name): ndarray (rows, cols)}."""

    def __init__(self, shape: GatShape, values: dict, m: dict | None = None, v: dict | None = None):
        self.shape = shape
        self.values = values
        self.m = m
        self.v = v
        check_shipping_size(self)

    def layer(self, layer: int) -> dict:
        return {name: self.values[(layer, name)] for name in TENSOR_NAMES}

    @classmethod
    def from_tensor_rows(cls, shape: GatShape, rows: list) -> "ParamSet":
        """Rows with layer, name, n_rows, n_cols, value[, adam_m, adam_v]."""
        values, ms, vs = {}, {}, {}
        for r in rows:
            d = r.asDict()
            key = (d["layer"], d["name"])
            want = shape.tensor_shape(*key)
            if (d["n_rows"], d["n_cols"]) != want or len(d["value"]) != want[0] * want[1]:
                raise ValueError(f"tensor {key} has shape {(d['n_rows'], d['n_cols'])}, expected {want}")
            values[key] = np.asarray(d["value"], dtype=np.float64).reshape(want)
            zero = np.zeros(want)
            ms[key] = np.asarray(d["adam_m"], dtype=np.float64).reshape(want) if d.get("adam_m") is not None else zero
            vs[key] = np.asarray(d["adam_v"], dtype=np.float64).reshape(want) if d.get("adam_v") is not None else zero
        missing = [(layer, n) for layer, n, _ in shape.tensors() if (layer, n) not in values]
        if missing:
            raise ValueError(f"missing tensors {missing}")
        return cls(shape, values, ms, vs)

    @classmethod
    def from_tensors(cls, shape: GatShape, tensors: DataFrame) -> "ParamSet":
        return cls.from_tensor_rows(shape, tensors.collect())

    @classmethod
    def from_entries(cls, shape: GatShape, entries: DataFrame) -> "ParamSet":
        return cls.from_tensors(shape, entries_to_tensors(entries))

    def to_tensor_rows(self) -> list[tuple]:
        rows = []
        for layer, name, (r, c) in self.shape.tensors():
            key = (layer, name)
            m = self.m[key] if self.m else np.zeros((r, c))
            v = self.v[key] if self.v else np.zeros((r, c))
            rows.append((layer, name, r, c, self.values[key].reshape(-1).tolist(),
                         m.reshape(-1).tolist(), v.reshape(-1).tolist()))
        return rows


TENSOR_ROW_SCHEMA = T.StructType([
    T.StructField("layer", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("n_rows", T.IntegerType()), T.StructField("n_cols", T.IntegerType()),
    T.StructField("value", T.ArrayType(T.DoubleType())),
    T.StructField("adam_m", T.ArrayType(T.DoubleType())),
    T.StructField("adam_v", T.ArrayType(T.DoubleType())),
])


def params_frame(spark: SparkSession, params: ParamSet) -> DataFrame:
    """The tensors of a ParamSet as a DataFrame, one row per tensor."""
    return spark.createDataFrame(params.to_tensor_rows(), TENSOR_ROW_SCHEMA)


def check_shipping_size(params: ParamSet) -> None:
    n = sum(a.size for a in params.values.values()) * 8 * 3
    if n > MAX_SHIPPED_BYTES:
        raise ValueError(f"model too large to ship with tasks: {n} bytes")
