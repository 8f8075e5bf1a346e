"""Streaming jobs: edge ingest, step-table upsert, training report and metric merge."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.operators import edge_updates as eu
from graphloom.operators import graph as gr
from graphloom.operators import ingest
from graphloom.operators import steplog as sl
from graphloom.session import table_path, write_table
from graphloom.sources.tables import (EDGE_UPDATES_SCHEMA, EVAL_REPORTS_SCHEMA, RAW_EDGE_SCHEMA, STEP_LOG_SCHEMA,
                                      Tables)
from graphloom.streaming.runner import (bucket_versions, is_written, read_buckets, read_latest, run_available,
                                        write_buckets, write_version)


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a table maintained from one source (stream output, checkpoint, versions)."""
    tag = hashlib.md5(source.encode()).hexdigest()[:10]
    return table_path(spark, f"streams/{name}-{tag}")


MAX_FILES_PER_TRIGGER = 64


def _read_stream(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Stream the parquet files at ``path`` (a folder of arriving files, or one file)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    # A glob lets the file source take a single file as well as a folder of files; this one matches that name only.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


EDGE_OUT = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
QUARANTINE_OUT = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
                               T.StructField("reason", T.StringType())])


def stream_ingest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate arriving edges against the node table; append kept ones, quarantine the rest.

    Each micro-batch writes into folders named by its batch id, replacing
    them when the batch is replayed after a stop: appends are exactly once.
    """
    t = Tables(spark, data_dir)
    root = stream_root(spark, "ingest_edges", t.path("edge_list"))
    nodes = write_table(ingest.kept_nodes(ingest.node_checks(t.raw_nodes(), t.n_features)),
                        f"{root}/nodes").select("node_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        edges = batch.select(F.col("src_node_id").alias("src"), F.col("dst_node_id").alias("dst"))
        classified = ingest.classify_edges(edges, nodes).cache()
        classified.where(F.col("reason").isNull()).select("src", "dst").write.mode("overwrite").parquet(
            f"{root}/edges/batch={batch_id:012d}")
        classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id:012d}")
        classified.unpersist()

    run_available(_read_stream(spark, RAW_EDGE_SCHEMA, t.path("edge_list")).writeStream.foreachBatch(sink),
                  f"{root}/_checkpoint")
    return spark.read.schema(EDGE_OUT).parquet(f"{root}/edges").select("src", "dst")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected edges the edge stream quarantined, with their reason (runs the stream first)."""
    stream_ingest_edges(spark, data_dir)
    root = stream_root(spark, "ingest_edges", Tables(spark, data_dir).path("edge_list"))
    return spark.read.schema(QUARANTINE_OUT).parquet(f"{root}/quarantine").select("src", "dst", "reason")


GRAPH_EDGES = T.StructType([*EDGE_OUT.fields, T.StructField("dup", T.IntegerType())])
CHANGES = T.StructType([*EDGE_OUT.fields, T.StructField("last_added", T.TimestampType()),
                        T.StructField("last_removed", T.TimestampType())])


def current_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edge table kept below ``root`` with all changes that have arrived so far."""
    edges = spark.read.schema(GRAPH_EDGES).parquet(f"{root}/start")
    return eu.apply_changes(edges, eu.merge_changes(spark.read.schema(CHANGES).parquet(f"{root}/changes")))


def stream_edge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the prepared graph's edges current while additions and removals stream in; returns the edges (src, dst, dup).

    A trigger writes the latest change of each pair it touches, and nothing of the graph itself; ``current_edges`` merges
    them with the edges the stream started from.  No update is too late, and repeated ones change nothing.  Updates
    whose endpoint is null or no valid node are quarantined with their reason.  Folders are named by batch, so a batch that
    is replayed after a stop replaces what it wrote before.  When the input is consumed, the merged table is written.
    """
    t = Tables(spark, data_dir)
    root = stream_root(spark, "edge_updates", t.path("edge_updates"))
    if not is_written(spark, f"{root}/start"):  # later runs go on from the same nodes and edges
        graph = gr.build_graph(ingest.kept_nodes(ingest.node_checks(t.raw_nodes(), t.n_features)), t.raw_edges(),
                               f"{root}/nodes", f"{root}/start", find_hubs=False, validated=False)
        nodes = graph.nodes
    else:
        nodes = spark.read.parquet(f"{root}/nodes")
    nodes = nodes.select("node_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumnsRenamed({"src_node_id": "src", "dst_node_id": "dst"})
        classified = ingest.classify_edges(updates, nodes).cache()
        write_table(eu.latest_changes(classified.where("reason is null")), f"{root}/changes/batch={batch_id:012d}")
        write_table(classified.where("reason is not null"), f"{root}/quarantine/batch={batch_id:012d}")
        classified.unpersist()

    run_available(_read_stream(spark, EDGE_UPDATES_SCHEMA, t.path("edge_updates")).writeStream.foreachBatch(sink),
                  f"{root}/_checkpoint")
    return write_table(current_edges(spark, root), f"{root}/edges")


STEP_OUT = T.StructType([f for f in STEP_LOG_SCHEMA.fields if f.name != "received_at"])

TRAINING_LOG_OUT = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("worker_id", T.IntegerType()),
    T.StructField("epoch_no", T.IntegerType()), T.StructField("step", T.IntegerType()),
    T.StructField("loss", T.DoubleType()), T.StructField("batch_acc", T.DoubleType()),
    T.StructField("seeds_per_sec", T.DoubleType())])

N_BUCKETS = 32


def _bucket(df: DataFrame) -> DataFrame:
    """Bucket of a step row: by (run, worker, epoch), the groups the training report is computed over."""
    return df.withColumn("b", F.pmod(F.xxhash64("run_id", "worker_id", "epoch"), F.lit(N_BUCKETS)).cast("int"))


def _changed_reports(spark: SparkSession, path: str) -> DataFrame:
    """Per step key, the latest report so far; update mode emits only keys a batch changed.

    A stateful aggregation with no watermark, so late reports are never
    dropped; the state store holds one row per key and is checkpointed.
    """
    return sl.latest_reports(_read_stream(spark, STEP_LOG_SCHEMA, path))


def _maintain_steps(spark: SparkSession, data_dir: str, with_report: bool) -> str:
    """Run the step stream; each trigger rewrites only the buckets its changed keys fall in."""
    t = Tables(spark, data_dir)
    root = stream_root(spark, "step_tables", t.path("step_log"))
    steps_root, report_root = f"{root}/steps", f"{root}/training_log"

    def sink(changed: DataFrame, batch_id: int) -> None:
        changed = _bucket(changed).cache()
        touched = sorted(r[0] for r in changed.select("b").distinct().collect())
        if touched:
            current = bucket_versions(spark, steps_root, below=batch_id)
            old = read_buckets(spark, [current[b] for b in touched if b in current],
                               STEP_LOG_SCHEMA).withColumn("b", F.lit(0))
            merged = _bucket(sl.merge_into(old.drop("b"), changed.drop("b")))
            merged = merged.where(F.col("b").isin(touched)).cache()
            write_buckets(merged, steps_root, batch_id)
            if with_report:
                report = sl.training_log(merged.drop("received_at")).withColumn(
                    "b", F.pmod(F.xxhash64("run_id", "worker_id", F.col("epoch_no") - 1), F.lit(N_BUCKETS)).cast("int"))
                write_buckets(report, report_root, batch_id)
            merged.unpersist()
        changed.unpersist()

    run_available(_changed_reports(spark, t.path("step_log")).writeStream.outputMode("update").foreachBatch(sink),
                  f"{root}/_checkpoint")
    return root


def stream_step_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the step table current while reports stream in; returns the final table."""
    root = _maintain_steps(spark, data_dir, with_report=True)
    paths = list(bucket_versions(spark, f"{root}/steps").values())
    return read_buckets(spark, paths, STEP_LOG_SCHEMA).select(*[f.name for f in STEP_OUT.fields])


def stream_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the every-20th-step report while reports stream in.

    A trigger recomputes the report only for the (run, worker, epoch) buckets
    its reports touched, so a late or re-logged step updates every reported
    step whose running mean it enters.
    """
    root = _maintain_steps(spark, data_dir, with_report=True)
    paths = list(bucket_versions(spark, f"{root}/training_log").values())
    return read_buckets(spark, paths, TRAINING_LOG_OUT).select(*[f.name for f in TRAINING_LOG_OUT.fields])


METRICS_OUT = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("n_reports", T.LongType()), T.StructField("num_samples", T.LongType()),
    T.StructField("value", T.DoubleType())])


def stream_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep merged evaluation metrics current while worker reports stream in.

    Streaming deduplication drops a repeated report however late it comes;
    the additive partials (counts and weighted sums) are aggregated in state.
    """
    t = Tables(spark, data_dir)
    root = stream_root(spark, "merge_metrics", t.path("eval_reports"))
    reports = _read_stream(spark, EVAL_REPORTS_SCHEMA, t.path("eval_reports"))
    partials = sl.merge_metric_partials(sl.normalize_reports(reports))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(sl.finish_metrics(batch), f"{root}/table", batch_id)

    run_available(partials.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/_checkpoint")
    return read_latest(spark, f"{root}/table", METRICS_OUT)
