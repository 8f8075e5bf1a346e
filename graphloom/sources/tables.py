"""Parquet readers with explicit schemas.

Every reader names its schema up front: no inference scan, and a file whose
columns disagree fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MASK_COLUMNS = ("train_mask", "val_mask", "test_mask")


def feature_names(n_features: int) -> list[str]:
    return [f"feat_{i}" for i in range(1, n_features + 1)]


def node_schema(n_features: int, masks_as=T.StringType()) -> T.StructType:
    """Positional node row: id, features, label, three split masks."""
    fields = [T.StructField("node_id", T.LongType())]
    fields += [T.StructField(n, T.DoubleType()) for n in feature_names(n_features)]
    fields += [T.StructField("label", T.IntegerType())]
    fields += [T.StructField(m, masks_as) for m in MASK_COLUMNS]
    return T.StructType(fields)


RAW_EDGE_SCHEMA = T.StructType([
    T.StructField("src_node_id", T.LongType()),
    T.StructField("dst_node_id", T.LongType()),
])

EDGE_UPDATES_SCHEMA = T.StructType([
    *RAW_EDGE_SCHEMA.fields,
    T.StructField("removed", T.BooleanType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

RUN_CONFIG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("num_epochs", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("n_hidden", T.IntegerType()),
    T.StructField("n_layers", T.IntegerType()),
    T.StructField("n_heads", T.IntegerType()),
    T.StructField("fan_out", T.StringType()),
    T.StructField("feat_drop", T.DoubleType()),
    T.StructField("attn_drop", T.DoubleType()),
    T.StructField("negative_slope", T.DoubleType()),
    T.StructField("hidden_drop", T.DoubleType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("num_workers", T.IntegerType()),
    T.StructField("batches_per_step", T.IntegerType()),
    T.StructField("num_shards", T.IntegerType()),
    T.StructField("write_batch_size", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

_DOUBLES = T.ArrayType(T.DoubleType())

MODEL_CKPT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("ckpt_step", T.LongType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("value", _DOUBLES),
    T.StructField("adam_m", _DOUBLES),
    T.StructField("adam_v", _DOUBLES),
    T.StructField("saved_at", T.TimestampType()),
])

STEP_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("n_seeds", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("n_correct", T.IntegerType()),
    T.StructField("step_seconds", T.DoubleType()),
    T.StructField("sample_seconds", T.DoubleType()),
    T.StructField("gpu_mem_mb", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

WORKER_GRADS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("n_seeds", T.IntegerType()),
    T.StructField("grad", _DOUBLES),
    T.StructField("sent_at", T.TimestampType()),
])

EVAL_REPORTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("num_samples", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])


def _read(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw_nodes(spark: SparkSession, path: str, n_features: int = 24) -> DataFrame:
    """Raw node rows: node_id, feat_1..feat_D, label, masks as spelled (strings)."""
    return _read(spark, node_schema(n_features), path)


def read_raw_edges(spark: SparkSession, path: str) -> DataFrame:
    """Raw edge rows renamed to (src, dst)."""
    return _read(spark, RAW_EDGE_SCHEMA, path).select(
        F.col("src_node_id").alias("src"), F.col("dst_node_id").alias("dst"))


def read_run_config(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, RUN_CONFIG_SCHEMA, path)


def read_model_ckpt(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, MODEL_CKPT_SCHEMA, path)


def read_step_log(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, STEP_LOG_SCHEMA, path)


def read_worker_grads(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, WORKER_GRADS_SCHEMA, path)


def read_eval_reports(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, EVAL_REPORTS_SCHEMA, path)


def feature_width(columns: list[str]) -> int:
    """How many features a node table has; a gap in feat_1, feat_2... raises."""
    found = {int(c[5:]) for c in columns if c.startswith("feat_") and c[5:].isdigit()}
    missing = sorted(set(range(1, max(found, default=1) + 1)) - found)
    if missing:
        raise ValueError(f"the node table lacks the feature columns {', '.join(f'feat_{i}' for i in missing)}")
    return len(found)


class Tables:
    """Locations of the workload's tables under one folder (``<dir>/<name>.parquet``).

    The feature width is that of the node table, unless ``n_features`` names it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, n_features: int | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._n_features = n_features

    @property
    def n_features(self) -> int:
        if self._n_features is None:
            self._n_features = feature_width(self.spark.read.parquet(self.path("node_feats")).columns)
        return self._n_features

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def raw_nodes(self) -> DataFrame:
        return read_raw_nodes(self.spark, self.path("node_feats"), self.n_features)

    def raw_edges(self) -> DataFrame:
        return read_raw_edges(self.spark, self.path("edge_list"))

    def run_config(self) -> DataFrame:
        return read_run_config(self.spark, self.path("run_config"))

    def model_ckpt(self) -> DataFrame:
        return read_model_ckpt(self.spark, self.path("model_ckpt"))

    def step_log(self) -> DataFrame:
        return read_step_log(self.spark, self.path("step_log"))

    def worker_grads(self) -> DataFrame:
        return read_worker_grads(self.spark, self.path("worker_grads"))

    def eval_reports(self) -> DataFrame:
        return read_eval_reports(self.spark, self.path("eval_reports"))


def node_column_names(n_features: int) -> list[str]:
    """Positional names of a node row: node_id, feat_1..feat_D, label, three masks."""
    return ["node_id", *feature_names(n_features), "label", *MASK_COLUMNS]


def name_columns(df: DataFrame, n_features: int) -> DataFrame:
    """Name a positional node table's columns; a wrong column count raises."""
    names = node_column_names(n_features)
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns for {n_features} features, found {len(df.columns)}")
    return df.toDF(*names)


# The value types a model input may have; anything else is rejected before a job starts.
MODEL_TYPES = {
    "double": T.DoubleType(), "float": T.FloatType(), "long": T.LongType(),
    "int": T.IntegerType(), "byte": T.ByteType(), "boolean": T.BooleanType(),
}


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to model types (double, float, long, int, byte, boolean).

    Unknown type names and source columns of other kinds (strings excepted, so
    text files can be typed) raise instead of producing nulls later.
    """
    bad = {c: t for c, t in types.items() if t not in MODEL_TYPES}
    if bad:
        raise ValueError(f"unsupported model types: {bad}")
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    allowed = (T.NumericType, T.BooleanType, T.StringType)
    wrong = [f.name for f in df.schema.fields if f.name in types and not isinstance(f.dataType, allowed)]
    if wrong:
        raise ValueError(f"columns of an unsupported kind: {wrong}")
    return df.select(*[F.col(c).cast(MODEL_TYPES[types[c]]).alias(c) if c in types else F.col(c) for c in df.columns])
