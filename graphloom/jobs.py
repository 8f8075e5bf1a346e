"""Ready-to-run jobs over a folder of the workload's parquet tables.

Every job takes ``(spark, data_dir)`` plus keyword settings, reads the tables
it needs from ``data_dir/<table>.parquet`` and returns a DataFrame.  Jobs that
produce a durable table (validated nodes and edges, the prepared graph,
predictions, checkpoints) write it below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions import arrays
from graphloom.functions.hashing import dropout
from graphloom.operators import analytics as an
from graphloom.operators import batching as bt
from graphloom.operators import checkpoints as ck
from graphloom.operators import graph as gr
from graphloom.operators import ingest, metrics, runs
from graphloom.operators import sampling as smp
from graphloom.operators import steplog as sl
from graphloom.operators.export import number_graph
from graphloom.operators.replay import replay_adam
from graphloom.plans import attention as att
from graphloom.plans import fullbatch as fb
from graphloom.plans import training as tr
from graphloom.plans.model import GatShape, ParamSet, params_frame
from graphloom.plans.model import init_params as _init_params
from graphloom.session import materialize, table_path, write_table
from graphloom.sources import csv
from graphloom.sources.tables import Tables

SCORED_RUN = 103         # the run whose saved checkpoint the scoring jobs load


# ---------------------------------------------------------------- ingest

def _node_checks(t: Tables) -> DataFrame:
    return ingest.node_checks(t.raw_nodes(), t.n_features)


def _nodes(t: Tables) -> DataFrame:
    return ingest.kept_nodes(_node_checks(t))


def _node_ids(t: Tables) -> DataFrame:
    """Ids of the validated nodes, written first: adaptive execution can split a hub's edges in joins with a stored
    table, but not in joins with the aggregate that validates nodes."""
    return materialize(_nodes(t).select("node_id"), "node-ids")


def _kept_edges(t: Tables, nodes: DataFrame) -> DataFrame:
    return ingest.kept_edges(t.raw_edges(), nodes)


def ingest_nodes(spark: SparkSession, data_dir: str, n_features: int | None = None) -> DataFrame:
    """Validate raw node rows and write the typed node table (rejects go to a quarantine table)."""
    t = Tables(spark, data_dir, n_features)
    checks = _node_checks(t).cache()
    write_table(ingest.rejected_node_rows(t.raw_nodes(), checks), table_path(spark, "nodes_quarantine"))
    out = write_table(ingest.kept_nodes(checks), table_path(spark, "nodes"))
    checks.unpersist()
    return out


def validate_nodes(spark: SparkSession, data_dir: str, n_features: int | None = None) -> DataFrame:
    """Every rejected node id with the first rule it breaks and its input row count."""
    return ingest.rejected_nodes(_node_checks(Tables(spark, data_dir, n_features)))


def ingest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep edges whose endpoints are valid nodes and write the edge table (rejects quarantined)."""
    t = Tables(spark, data_dir)
    nodes = write_table(_nodes(t), table_path(spark, "nodes"))
    classified = ingest.classify_edges(t.raw_edges(), nodes)
    write_table(classified.where(F.col("reason").isNotNull()), table_path(spark, "edges_quarantine"))
    return write_table(classified.where(F.col("reason").isNull()).select("src", "dst"),
                       table_path(spark, "edges"))


def validate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected edges grouped by (src, dst, reason) with their input row count."""
    t = Tables(spark, data_dir)
    return ingest.rejected_edges(t.raw_edges(), _node_ids(t))


def remove_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated edges without any edge from a node to itself."""
    t = Tables(spark, data_dir)
    return gr.remove_self_loops(_kept_edges(t, _node_ids(t)))


def add_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated edges, loops removed, plus exactly one loop per node."""
    t = Tables(spark, data_dir)
    nodes = _node_ids(t)
    return gr.add_self_loops(gr.remove_self_loops(_kept_edges(t, nodes)), nodes)


def _graph(spark: SparkSession, data_dir: str, stable: bool = False) -> gr.Graph:
    """Validated nodes and the prepared edge table, both written once and read back."""
    t = Tables(spark, data_dir)
    paths = (table_path(spark, "graph_nodes"), table_path(spark, "graph_edges")) if stable else (None, None)
    return gr.build_graph(_nodes(t), t.raw_edges(), *paths, validated=False)


def _lazy_graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    """The prepared graph as a plan, for single-pass jobs that join no table on an edge endpoint."""
    t = Tables(spark, data_dir)
    ids = _node_ids(t)
    return gr.Graph(_nodes(t), gr.prepared_edges(ingest.kept_edges(t.raw_edges(), ids, keep_salt=True), ids))


def prepare_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training graph's node and edge tables; returns the edges (src, dst, dup)."""
    return _graph(spark, data_dir, stable=True).edges


def split_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, node_id) for every split a validated node belongs to."""
    return gr.split_nodes(_nodes(Tables(spark, data_dir)))


def gather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, node_id, label) for every split membership."""
    return metrics.gather_labels(_nodes(Tables(spark, data_dir)))


def preview_nodes(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The n validated nodes with the smallest ids."""
    return bt.preview(_nodes(Tables(spark, data_dir)), "node_id", n)


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count, edge count, feature width and class count of the prepared graph."""
    g = _lazy_graph(spark, data_dir)
    rows = g.nodes.select(F.lit(1).alias("is_node"), F.size("features").alias("width"), "label",
                          F.lit(0).alias("is_edge"))
    rows = rows.unionByName(g.edges.select(F.lit(0).alias("is_node"), F.lit(None).cast("int").alias("width"),
                                           F.lit(None).cast("int").alias("label"), F.lit(1).alias("is_edge")))
    return rows.agg(F.sum("is_node").cast("long").alias("n_nodes"), F.sum("is_edge").cast("long").alias("n_edges"),
                    F.max("width").cast("int").alias("in_feats"), (F.max("label") + 1).cast("int").alias("n_classes"))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every node of the prepared graph."""
    g = _lazy_graph(spark, data_dir)
    return gr.degrees(g.edges, g.nodes)


# ---------------------------------------------------------------- saved models

def load_checkpoint(t: Tables, run_id: int) -> tuple[dict, ParamSet, int]:
    """Settings, parameters and step of a run's latest complete checkpoint."""
    settings = runs.run_settings(t.run_config(), run_id)
    tensors = ck.latest_tensors(t.model_ckpt(), t.run_config()).where(F.col("run_id") == run_id)
    rows = tensors.collect()
    if not rows:
        raise ValueError(f"run {run_id} has no complete checkpoint")
    by_key = {(r["layer"], r["name"]): r for r in rows}
    n_layers = settings["n_layers"]
    shape = GatShape(in_feats=by_key[(0, "w_src")]["n_rows"], n_hidden=settings["n_hidden"],
                     n_heads=settings["n_heads"], n_layers=n_layers,
                     n_classes=by_key[(n_layers - 1, "a_src")]["n_cols"])
    return settings, ParamSet.from_tensor_rows(shape, rows), rows[0]["ckpt_step"]


def infer_full_graph(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Class log-probabilities of every node from a saved model, layer by layer over all edges."""
    t = Tables(spark, data_dir)
    settings, params, _ = load_checkpoint(t, run_id)
    return att.infer_full(_graph(spark, data_dir), params, settings["negative_slope"])


def score_nodes(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Predict every node's class with a saved model and write the predictions table."""
    preds = att.predict(infer_full_graph(spark, data_dir, run_id))
    return write_table(preds, table_path(spark, "predictions"))


def evaluate_checkpoint(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Accuracy per split (train, val, test) of a saved model on the prepared graph."""
    t = Tables(spark, data_dir)
    settings, params, _ = load_checkpoint(t, run_id)
    g = _graph(spark, data_dir)
    preds = write_table(att.predict(att.infer_full(g, params, settings["negative_slope"])),
                        table_path(spark, "predictions"))
    return metrics.split_accuracy(preds, g.nodes)


def nll_loss(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Mean negative log-likelihood of the true class per split for a saved model."""
    t = Tables(spark, data_dir)
    settings, params, _ = load_checkpoint(t, run_id)
    g = _graph(spark, data_dir)
    return metrics.split_nll(att.infer_full(g, params, settings["negative_slope"]), g.nodes)


def explain_errors(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN, k: int = 3) -> DataFrame:
    """For every test node a saved model gets wrong, the ``k`` neighbours its prediction drew on most."""
    t = Tables(spark, data_dir)
    settings, params, _ = load_checkpoint(t, run_id)
    slope, last = settings["negative_slope"], params.shape.n_layers - 1
    g = _graph(spark, data_dir)
    hidden = att.last_input(g, params, slope)
    scored = att.layer_output(g, hidden, params, last, slope).select("node_id", arrays.argmax(
        arrays.log_softmax(F.col("logits"))).alias("prediction"))
    wrong = materialize(g.nodes.where("test_mask").select("node_id", "label").join(scored, "node_id").where(
        "label != prediction"), "wrong-nodes")
    found = att.heaviest_neighbours(g, hidden, params, slope, wrong, k)
    labels = g.nodes.select(F.col("node_id").alias("src"), F.col("label").alias("src_label"))
    return found.join(labels, "src").join(wrong, "node_id").select(
        "node_id", "rank", "src", "weight", "src_label", "label", "prediction")


# ---------------------------------------------------------------- one attention layer, stage by stage

def _layer_inputs(spark, data_dir, run_id):
    t = Tables(spark, data_dir)
    settings, params, _ = load_checkpoint(t, run_id)
    g = _graph(spark, data_dir)
    hidden = g.nodes.select("node_id", F.col("features").alias("h"))
    return settings, params, g, hidden


def _first_layer(spark, data_dir, run_id):
    settings, params, g, hidden = _layer_inputs(spark, data_dir, run_id)
    k, width = params.shape.n_heads, params.shape.width(0)
    proj = att.project_nodes(hidden, params.layer(0), k, width)
    return settings, params, g, materialize(proj, "proj-0"), k, width


def project_heads(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Per (node, head) source, destination and residual projections of the first layer."""
    _, _, _, proj, k, width = _first_layer(spark, data_dir, run_id)
    return att.per_head(proj, ["node_id"], ["zs", "zd", "res"], k, width)


def edge_scores(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Leaky attention logit of every edge and head of the first layer."""
    settings, _, g, proj, _, _ = _first_layer(spark, data_dir, run_id)
    logits = att.edge_logits(g, proj, settings["negative_slope"])
    return logits.select("src", "dst", "dup", F.posexplode("e").alias("head", "score")).select(
        "src", "dst", "dup", F.col("head").cast("int"), "score")


def edge_softmax(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Attention of every edge and head: softmax over each destination's incoming edges."""
    settings, _, g, proj, k, _ = _first_layer(spark, data_dir, run_id)
    w = att.softmax_weights(g, att.edge_logits(g, proj, settings["negative_slope"]), k)
    alpha = att.edge_attention(g, w, k)
    return alpha.select("src", "dst", "dup", F.posexplode("alpha").alias("head", "attention")).select(
        "src", "dst", "dup", F.col("head").cast("int"), "attention")


def _first_layer_messages(spark, data_dir, run_id):
    settings, params, g, proj, k, width = _first_layer(spark, data_dir, run_id)
    return att.shifted_messages(g, proj, k, width, settings["negative_slope"]), proj, k, width


def aggregate_messages(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Attention-weighted sum of source vectors per (node, head) of the first layer."""
    msg, _, k, width = _first_layer_messages(spark, data_dir, run_id)
    return att.per_head(msg, ["node_id"], ["msg"], k, width)


def residual_activation(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """ELU(message + residual) per (node, head) of the first layer."""
    msg, proj, k, width = _first_layer_messages(spark, data_dir, run_id)
    out = att.residual(proj, msg, k, width).select("node_id", arrays.elu(F.col("r")).alias("out"))
    return att.per_head(out, ["node_id"], ["out"], k, width)


def gat_layer(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """The first attention layer applied to all nodes, heads concatenated."""
    settings, params, g, hidden = _layer_inputs(spark, data_dir, run_id)
    out = att.layer_output(g, hidden, params, 0, settings["negative_slope"])
    return out.select("node_id", F.col("h").alias("hidden"))


def mean_heads(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Class logits of every node: the output layer's heads averaged."""
    settings, params, g, hidden = _layer_inputs(spark, data_dir, run_id)
    slope = settings["negative_slope"]
    h = hidden
    for layer in range(params.shape.n_layers - 1):
        h = materialize(att.layer_output(g, h, params, layer, slope), f"hidden-{layer}")
    return att.layer_output(g, h, params, params.shape.n_layers - 1, slope)


def log_softmax(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Log-probabilities from each node's class logits."""
    return mean_heads(spark, data_dir, run_id).select(
        "node_id", arrays.log_softmax(F.col("logits")).alias("log_probs"))


def init_params(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Seeded initial weights of a run's model; width and classes come from the node table."""
    t = Tables(spark, data_dir)
    settings = runs.run_settings(t.run_config(), run_id)
    prof = _nodes(t).agg(F.max(F.size("features")).alias("w"), (F.max("label") + 1).alias("c")).first()
    shape = GatShape(prof["w"], settings["n_hidden"], settings["n_heads"], settings["n_layers"], prof["c"])
    return _init_params(spark, shape, settings["seed"])


def apply_dropout(spark: SparkSession, data_dir: str, p: float = 0.5, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Training dropout on node features: each value zeroed with probability p, else scaled by 1/(1-p)."""
    nodes = _nodes(Tables(spark, data_dir))
    return nodes.select("node_id", dropout(F.col("features"), p, "feat", seed, epoch, F.col("node_id")).alias("features"))


# ---------------------------------------------------------------- run settings and checkpoints

IN_FEATS = 24            # input width the saved models expect
N_CLASSES = 12           # classes the saved models predict


def validate_run_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's validity, first failing rule and parsed per-layer fan-outs."""
    return runs.validate_run_config(Tables(spark, data_dir).run_config())


def latest_complete_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the newest checkpoint holding every tensor its settings imply."""
    t = Tables(spark, data_dir)
    return ck.latest_complete_checkpoint(t.model_ckpt(), t.run_config())


def checkpoint_shape_check(spark: SparkSession, data_dir: str, in_feats: int = IN_FEATS,
                           n_classes: int = N_CLASSES) -> DataFrame:
    """Per saved checkpoint: missing and misshapen tensors against the run's model shape."""
    t = Tables(spark, data_dir)
    return ck.checkpoint_shape_check(t.model_ckpt(), t.run_config(), in_feats, n_classes)


def checkpoint_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's latest complete checkpoint, one row per parameter entry with its moments."""
    t = Tables(spark, data_dir)
    return ck.explode_tensors(ck.latest_tensors(t.model_ckpt(), t.run_config()))


def average_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed-weighted mean of the workers' gradients per optimizer step and tensor."""
    return ck.average_gradients(Tables(spark, data_dir).worker_grads())


def adam_step(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """One Adam update of a run's latest complete checkpoint with the next step's combined gradient."""
    t = Tables(spark, data_dir)
    settings = runs.run_settings(t.run_config(), run_id)
    latest = ck.latest_complete_checkpoint(t.model_ckpt(), t.run_config()).where(F.col("run_id") == run_id).first()
    if latest is None:
        raise ValueError(f"run {run_id} has no complete checkpoint")
    step = latest["ckpt_step"] + 1
    state = ck.latest_tensors(t.model_ckpt(), t.run_config()).where(F.col("run_id") == run_id)
    grads = materialize(ck.average_gradients(
        t.worker_grads().where((F.col("run_id") == run_id) & (F.col("step") == step))), "adam-grads")
    missing = state.join(grads, ["run_id", "layer", "name"], "left_anti").select("layer", "name").take(1)
    if missing:
        raise ValueError(f"step {step} of run {run_id} has no gradient for tensor {tuple(missing[0])}")
    return ck.adam_update(state, grads, step, settings["lr"])


def replay_worker_updates(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Restart a run from its last complete checkpoint by replaying every logged worker gradient.

    All steps run in one pass over the gradients; the final state is saved as a complete checkpoint.
    """
    t = Tables(spark, data_dir)
    settings = runs.run_settings(t.run_config(), run_id)
    latest = ck.latest_complete_checkpoint(t.model_ckpt(), t.run_config()).where(F.col("run_id") == run_id).first()
    if latest is None:
        raise ValueError(f"run {run_id} has no complete checkpoint")
    saved = latest["ckpt_step"]
    grads = t.worker_grads().where((F.col("run_id") == run_id) & (F.col("step") > saved))
    last = grads.agg(F.max("step")).first()[0] or saved
    state = ck.latest_tensors(t.model_ckpt(), t.run_config()).where(F.col("run_id") == run_id)
    final = materialize(replay_adam(state, grads, saved, last, settings["lr"]), "replayed")
    ckpt = final.withColumnRenamed("step", "ckpt_step").withColumn("saved_at", F.current_timestamp())
    write_table(ckpt, table_path(spark, f"checkpoints/run_id={run_id}/ckpt_step={last}"))
    return final


# ---------------------------------------------------------------- training step reports

def step_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the step reports into the step table by key, the latest report winning.

    The table is kept as numbered versions: the merge reads the newest one,
    upserts the reports and writes the next, so a rerun or a restart after a
    stop leaves one row per key and never reads a folder it is replacing.
    """
    from graphloom.streaming.jobs import stream_root
    from graphloom.streaming.runner import read_latest, write_version
    t = Tables(spark, data_dir)
    root = stream_root(spark, "steps", t.path("step_log"))
    schema = t.step_log().schema
    current = read_latest(spark, root, schema)
    version = _next_version(spark, root)
    merged = sl.merge_into(current, t.step_log())
    write_version(merged, root, version)
    return read_latest(spark, root, schema).drop("received_at")


def _next_version(spark: SparkSession, root: str) -> int:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return 1 + max([int(n[2:]) for n in names if n.startswith("v=")], default=-1)


def _steps(spark, data_dir, values):
    return sl.upsert_steps(Tables(spark, data_dir).step_log(), values)


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 20th step of each epoch with loss, batch accuracy and running throughput."""
    return sl.training_log(_steps(spark, data_dir, ["n_seeds", "loss", "n_correct", "step_seconds"]))


def epoch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy per run and epoch."""
    return sl.epoch_accuracy(_steps(spark, data_dir, ["n_seeds", "n_correct"]))


def epoch_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed-weighted mean training loss per run and epoch."""
    return sl.epoch_loss_curve(_steps(spark, data_dir, ["n_seeds", "loss"]))


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds per second per run, with and without sampling time, after warm-up."""
    return sl.throughput_summary(_steps(spark, data_dir, ["n_seeds", "step_seconds", "sample_seconds", "gpu_mem_mb"]))


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample-weighted value per run and metric from the workers' partial reports."""
    return sl.merge_metrics(Tables(spark, data_dir).eval_reports())


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured run: validity, progress, final loss, held-out accuracy and restart point."""
    t = Tables(spark, data_dir)
    valid = runs.validate_run_config(t.run_config()).select("run_id", "valid")
    steps = _steps(spark, data_dir, ["n_seeds", "loss"])
    prog = steps.groupBy("run_id").agg(F.countDistinct("worker_id").alias("n_workers"),
                                       F.max("epoch").alias("last_epoch"))
    curve = sl.epoch_loss_curve(steps).select("run_id", F.col("epoch").alias("last_epoch"),
                                              F.col("loss").alias("final_loss"))
    m = sl.merge_metrics(t.eval_reports())
    accs = m.groupBy("run_id").agg(F.max(F.when(F.col("metric") == "val_acc", F.col("value"))).alias("val_acc"),
                                   F.max(F.when(F.col("metric") == "test_acc", F.col("value"))).alias("test_acc"))
    latest = ck.latest_complete_checkpoint(t.model_ckpt(), t.run_config()).select("run_id", "ckpt_step")
    out = (valid.join(prog, "run_id", "left").join(curve, ["run_id", "last_epoch"], "left")
           .join(accs, "run_id", "left").join(latest, "run_id", "left"))
    return out.select(
        "run_id", "valid", F.coalesce("n_workers", F.lit(0)).cast("long").alias("n_workers"),
        F.coalesce(F.col("last_epoch") + 1, F.lit(0)).cast("int").alias("epochs_logged"),
        "final_loss", "val_acc", "test_acc", "ckpt_step")


# ---------------------------------------------------------------- shards and batches



def shard_node_batches(spark: SparkSession, data_dir: str, num_shards: int = 3, batch_size: int = 1024) -> DataFrame:
    """Every validated node in a shard (id mod shards) and a batch within it; written as a table."""
    nodes = _nodes(Tables(spark, data_dir)).select("node_id")
    out = bt.shard_batches(nodes, "node_id", ["node_id"], num_shards, batch_size)
    return write_table(out.select("node_id", "shard_id", "batch_id", "pos"), table_path(spark, "node_shards"))


def shard_edge_batches(spark: SparkSession, data_dir: str, num_shards: int = 3, batch_size: int = 1024) -> DataFrame:
    """Every validated edge in a shard (src mod shards) and a batch within it; written as a table."""
    t = Tables(spark, data_dir)
    edges = _kept_edges(t, _node_ids(t))
    out = bt.shard_batches(edges, "src", ["src", "dst"], num_shards, batch_size)
    return write_table(out.select("src", "dst", "shard_id", "batch_id", "pos"), table_path(spark, "edge_shards"))


def _node_shards(spark, data_dir, batch_size=1024):
    nodes = _nodes(Tables(spark, data_dir)).select("node_id")
    return bt.shard_batches(nodes, "node_id", ["node_id"], 3, batch_size).select("node_id", "shard_id", "batch_id", "pos")


def take_batches(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every row of the first n batches of the sharded node dataset."""
    return bt.take_batches(_node_shards(spark, data_dir), n).select("node_id", "shard_id", "batch_id", "pos")


def rebatch_nodes(spark: SparkSession, data_dir: str, batch_size: int | None = None) -> DataFrame:
    """The sharded node dataset with a new batch size (default: one batch per shard)."""
    shards = _node_shards(spark, data_dir)
    if batch_size is None:
        batch_size = max(1, shards.count())
    return bt.rebatch(shards, 1024, batch_size).select("node_id", "shard_id", "batch_id", "pos")


def pack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch with node ids, labels and features as aligned arrays."""
    t = Tables(spark, data_dir)
    return bt.pack_batches(_node_shards(spark, data_dir), _nodes(t))


def _train_seeds(nodes: DataFrame, batch_size: int) -> DataFrame:
    ids = gr.split_nodes(nodes).where(F.col("split") == "train").select("node_id")
    return bt.seed_batches(ids, batch_size)


def seed_batches(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """Training node ids cut into consecutive batches in ascending id order."""
    return _train_seeds(_nodes(Tables(spark, data_dir)), batch_size)


def export_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the prepared graph's nodes and edges from 0 and write both tables; returns the edges."""
    return number_graph(_graph(spark, data_dir), table_path(spark, "export/nodes"), table_path(spark, "export/edges"))[1]


# ---------------------------------------------------------------- sampling and blocks

def sample_neighbors(spark: SparkSession, data_dir: str, k: int = 25, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Up to k uniformly drawn incoming edges of every node of the prepared graph."""
    g = _lazy_graph(spark, data_dir)
    return smp.sample_in_edges(g.edges, k, seed, epoch, 0)


def sample_blocks(spark: SparkSession, data_dir: str, fan_outs=(10, 25), seed: int = 42, epoch: int = 0,
                  batch_size: int = 1024) -> DataFrame:
    """One sampled block per layer for every training seed batch."""
    g = _graph(spark, data_dir)
    return smp.sample_blocks(g, _train_seeds(g.nodes, batch_size), list(fan_outs), seed, epoch)


def _full_blocks(spark, data_dir, batch_size):
    g = _graph(spark, data_dir)
    batches = materialize(smp.node_batches(g.nodes, batch_size), "node-batches")
    return g, batches, smp.full_neighbor_blocks(g, batches)


def full_neighbor_blocks(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """Every edge once, in the batch (of 1024 destinations) holding its destination."""
    return _full_blocks(spark, data_dir, batch_size)[2]


def block_nodes(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """Each full-neighbour block's nodes numbered from 0, destinations first."""
    _, batches, blocks = _full_blocks(spark, data_dir, batch_size)
    return smp.block_nodes(blocks, batches)


def gather_features(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """Input feature vectors of every node of every full-neighbour block."""
    g, batches, blocks = _full_blocks(spark, data_dir, batch_size)
    members = smp.block_nodes(blocks, batches)
    return members.join(g.nodes.select("node_id", "features"), "node_id").select(
        "batch_id", "local_id", "node_id", "features")


def batch_two_hop_size(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """Exact size of each training seed batch's full two-hop incoming neighbourhood."""
    g = _graph(spark, data_dir)
    return smp.two_hop_sizes(g, _train_seeds(g.nodes, batch_size))


def approx_batch_two_hop_size(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """Sketch-based estimate of each training seed batch's neighbourhood sizes."""
    g = _graph(spark, data_dir)
    return smp.approx_two_hop_sizes(g, _train_seeds(g.nodes, batch_size))


# ---------------------------------------------------------------- graph analytics

def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count and min / median / max / mean in-degree of the prepared graph."""
    return an.degree_profile(an.graph_degrees(_lazy_graph(spark, data_dir)))


def top_hubs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k nodes with most incoming edges and their share of all edges."""
    g = _graph(spark, data_dir)
    return an.top_hubs(an.graph_degrees(g), g.edges.count(), k)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile in-degree within a bounded rank error, and the exact maximum."""
    return an.approx_degree_quantiles(an.graph_degrees(_lazy_graph(spark, data_dir)))


def label_homophily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination class: edges in and the share coming from the same class."""
    return an.label_homophily(_graph(spark, data_dir))


def same_label_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning-test graph: edges between equal labels only, plus one loop per node."""
    return an.same_label_graph(_graph(spark, data_dir))


def one_way_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated non-loop edges whose reverse is missing, with their multiplicity."""
    t = Tables(spark, data_dir)
    return an.one_way_edges(_kept_edges(t, _node_ids(t)))


def parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node pairs joined by more than one edge in the prepared graph."""
    return an.parallel_edges(_lazy_graph(spark, data_dir).edges)


def isolated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with no edge to or from another node."""
    t = Tables(spark, data_dir)
    return an.isolated_nodes(_nodes(t), _kept_edges(t, _node_ids(t)))


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes per split and class with their share of the split."""
    return an.split_label_counts(metrics.gather_labels(_nodes(Tables(spark, data_dir))))


def feature_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature vector of the training nodes of each class."""
    return an.feature_centroids(_nodes(Tables(spark, data_dir)))


def nearest_centroid_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per split of predicting each node's nearest training-class centroid."""
    nodes = materialize(_nodes(Tables(spark, data_dir)), "nodes")
    preds = an.nearest_centroid(nodes, an.feature_centroids(nodes))
    return metrics.split_accuracy(preds, nodes)


# ---------------------------------------------------------------- training


TRAINED_RUN = 101        # the run train_gat trains from scratch
FULL_BATCH_RUN = 109     # the run train_gat_full_batch trains
LEARNING_TEST_SEED = 42  # weight seed of the same-label learning test


def _shape_from_data(nodes: DataFrame, settings: dict) -> GatShape:
    prof = nodes.agg(F.max(F.size("features")).alias("w"), (F.max("label") + 1).alias("c")).first()
    return GatShape(prof["w"], settings["n_hidden"], settings["n_heads"], settings["n_layers"], prof["c"])


def _train_config(settings: dict) -> tr.TrainConfig:
    return tr.TrainConfig(
        num_epochs=settings["num_epochs"], lr=settings["lr"], batch_size=settings["batch_size"],
        fan_outs=tuple(settings["fan_outs"]), batches_per_step=settings["batches_per_step"],
        negative_slope=settings["negative_slope"], feat_drop=settings["feat_drop"],
        attn_drop=settings["attn_drop"], hidden_drop=settings["hidden_drop"], seed=settings["seed"])


def _fresh_params(spark, shape: GatShape, seed: int) -> ParamSet:
    return ParamSet.from_entries(shape, _init_params(spark, shape, seed))


def _write_checkpoint(spark, run_id: int, step: int, params: ParamSet) -> DataFrame:
    rows = params_frame(spark, params).select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit(step).cast("long").alias("ckpt_step"),
        "layer", "name", "n_rows", "n_cols", "value", "adam_m", "adam_v",
        F.current_timestamp().alias("saved_at"))
    return write_table(rows, table_path(spark, f"checkpoints/run_id={run_id}/ckpt_step={step}"))


def _write_log(spark, run_id: int, log: list, start: int = 0) -> DataFrame:
    """One row per step trained after ``start``; training the same steps again replaces their rows."""
    return write_table(spark.createDataFrame(log, tr.LOG_SCHEMA),
                       table_path(spark, f"train_steps/run_id={run_id}/after_step={start}"))


def _state_folder(graph: gr.Graph, state: tr.TrainState, cfg: tr.TrainConfig) -> str:
    """Where training from ``state`` keeps its progress: other tables, settings or weights give another name."""
    name = hashlib.md5(repr((cfg, state.step)).encode())
    for table in (graph.nodes, graph.edges):
        name.update(str(table.agg(F.bit_xor(F.xxhash64(*table.columns)), F.count(F.lit(1))).first()).encode())
    for key in sorted(state.params.values):
        name.update(state.params.values[key].tobytes())
    return f"training/{name.hexdigest()}"


def _saved_state(spark, folder: str, state: tr.TrainState) -> tr.TrainState:
    """The newest complete state below ``folder``, or ``state`` if there is none."""
    try:
        tensors = spark.read.parquet(table_path(spark, f"{folder}/state"))
        log = spark.read.parquet(table_path(spark, f"{folder}/log"))
    except AnalysisException:  # nothing saved yet
        return state
    whole = sum(1 for _ in state.params.shape.tensors())
    step = tensors.groupBy("saved_step").count().where(F.col("count") == whole).agg(F.max("saved_step")).first()[0]
    if step is None:
        return state
    params = ParamSet.from_tensors(state.params.shape, tensors.where(F.col("saved_step") == step))
    columns = [c.split()[0] for c in tr.LOG_SCHEMA.split(", ")]
    rows = log.where(F.col("saved_step") == step).select(*columns).orderBy("global_step").collect()
    return tr.TrainState(params, step, [tuple(r) for r in rows])


def _train_saved(spark, graph: gr.Graph, state: tr.TrainState, cfg: tr.TrainConfig,
                 total_steps: int | None = None) -> tr.TrainState:
    """Train from ``state``, saving after every epoch; a call repeated after a stop goes on from the last save."""
    folder = _state_folder(graph, state, cfg)

    def save(done: tr.TrainState) -> None:
        write_table(spark.createDataFrame(done.log, tr.LOG_SCHEMA).coalesce(1),
                    table_path(spark, f"{folder}/log/saved_step={done.step}"))
        write_table(params_frame(spark, done.params), table_path(spark, f"{folder}/state/saved_step={done.step}"))

    return tr.train(graph, _saved_state(spark, folder, state), cfg, total_steps, on_epoch_end=save)


def _score_and_report(spark, graph, params: ParamSet, slope: float, name: str) -> DataFrame:
    preds = write_table(att.predict(att.infer_full(graph, params, slope)), table_path(spark, name))
    return metrics.split_accuracy(preds, graph.nodes)


def train_gat(spark: SparkSession, data_dir: str, run_id: int = TRAINED_RUN) -> DataFrame:
    """Train a run's attention model from fresh weights on sampled blocks, then report accuracy per split.

    A stopped run goes on from its last whole epoch when it is called again.
    Writes one log row per step, the final weights and optimizer state as a complete
    checkpoint, and predictions for every node.
    """
    settings = runs.run_settings(Tables(spark, data_dir).run_config(), run_id)
    g = _graph(spark, data_dir)
    params, _ = _train_fresh(spark, g, settings, run_id)
    return _score_and_report(spark, g, params, settings["negative_slope"], f"predictions_run_{run_id}")


def _train_fresh(spark, graph: gr.Graph, settings: dict, run_id: int) -> tuple[ParamSet, DataFrame]:
    """Train from fresh weights; writes the step log and the final checkpoint, returns the weights and the log."""
    shape = _shape_from_data(graph.nodes, settings)
    start = tr.TrainState(_fresh_params(spark, shape, settings["seed"]), 0, [])
    state = _train_saved(spark, graph, start, _train_config(settings))
    _write_checkpoint(spark, run_id, state.step, state.params)
    return state.params, _write_log(spark, run_id, state.log)


def training_progress(spark: SparkSession, data_dir: str, run_id: int = TRAINED_RUN) -> DataFrame:
    """Loss, batch accuracy and speed at every twentieth step of a run's training, which goes on from its saves if any."""
    settings = runs.run_settings(Tables(spark, data_dir).run_config(), run_id)
    nodes = _nodes(Tables(spark, data_dir))
    if nodes.where("train_mask").isEmpty():
        return spark.createDataFrame([], PROGRESS)
    _, log = _train_fresh(spark, _graph(spark, data_dir), settings, run_id)
    log = log.withColumn("run_id", F.lit(run_id).cast("long"))
    seeds = log.select((F.col("epoch") + 1).alias("epoch_no"), "step", F.col("n_seeds").cast("long").alias("n_seeds"))
    return sl.training_log(log).join(seeds, ["epoch_no", "step"]).select(
        "epoch_no", "step", "n_seeds", "loss", "batch_acc", "seeds_per_sec")


PROGRESS = "epoch_no int, step int, n_seeds long, loss double, batch_acc double, seeds_per_sec double"

# Settings of a training run that has no row in the table of runs.
DEFAULT_SETTINGS = {
    "num_epochs": 10, "lr": 0.001, "batch_size": 1024, "batches_per_step": 3, "n_layers": 2, "n_heads": 4,
    "n_hidden": 128, "fan_outs": (10, 25), "negative_slope": 0.2, "feat_drop": 0.0, "attn_drop": 0.0, "hidden_drop": 0.5,
    "seed": 42}


def train_from_csv(spark: SparkSession, node_csv: str, edge_csv: str, n_features: int = 602, run_id: int = 0,
                   **settings) -> DataFrame:
    """From a headerless node and edge file to a trained model; returns accuracy per split.

    A line of ``node_csv`` is a node id, its features, its label and three split masks; one of ``edge_csv`` a source and a
    destination.  A line with another field count fails the job; rows that break a validation rule are left out.  Each
    file is scanned once.  ``settings`` change single ones of ``DEFAULT_SETTINGS``.  Writes the node and edge tables, a log
    row per step, the final checkpoint and predictions for every node, all named by ``run_id``.
    """
    unknown = settings.keys() - DEFAULT_SETTINGS
    if unknown:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
    settings = DEFAULT_SETTINGS | settings
    nodes = ingest.kept_nodes(ingest.node_checks(csv.read_node_csv(spark, node_csv, n_features), n_features))
    graph = gr.build_graph(nodes, csv.read_edge_csv(spark, edge_csv), table_path(spark, f"csv_nodes_run_{run_id}"),
                           table_path(spark, f"csv_edges_run_{run_id}"), validated=False)
    params, _ = _train_fresh(spark, graph, settings, run_id)
    preds = write_table(att.predict(fb.infer(graph, params, settings["negative_slope"])),
                        table_path(spark, f"predictions_run_{run_id}"))
    return metrics.split_accuracy(preds, graph.nodes)


def train_gat_same_label(spark: SparkSession, data_dir: str, steps: int = 30, lr: float = 0.05) -> DataFrame:
    """Learning test: full-batch training on the same-label graph, then accuracy per split.

    2 layers, 2 heads of width 8, no dropout; every step uses all train
    nodes with all their incoming edges.
    """
    g = _graph(spark, data_dir)
    graph = gr.Graph(g.nodes, materialize(an.same_label_graph(g), "same-label-edges"))
    shape = _shape_from_data(g.nodes, {"n_hidden": 8, "n_heads": 2, "n_layers": 2})
    _, _, log_probs = fb.train_full_batch(graph, _fresh_params(spark, shape, LEARNING_TEST_SEED), steps, lr, 0.2)
    preds = write_table(att.predict(log_probs), table_path(spark, "predictions_same_label"))
    return metrics.split_accuracy(preds, graph.nodes)


def _checkpoint_at(t: Tables, run_id: int, step: int) -> tuple[dict, ParamSet]:
    """Settings and parameters of a run's checkpoint at a given step."""
    settings = runs.run_settings(t.run_config(), run_id)
    rows = t.model_ckpt().where((F.col("run_id") == run_id) & (F.col("ckpt_step") == step)).collect()
    sizes = {(r["layer"], r["name"]): (r["n_rows"], r["n_cols"]) for r in rows}
    if (0, "w_src") not in sizes or (settings["n_layers"] - 1, "a_src") not in sizes:
        raise ValueError(f"run {run_id} has no complete checkpoint at step {step}")
    shape = GatShape(sizes[(0, "w_src")][0], settings["n_hidden"], settings["n_heads"], settings["n_layers"],
                     sizes[(settings["n_layers"] - 1, "a_src")][1])
    return settings, ParamSet.from_tensor_rows(shape, rows)


def train_gat_full_batch(spark: SparkSession, data_dir: str, run_id: int = FULL_BATCH_RUN, steps: int = 30,
                         lr: float = 0.05) -> DataFrame:
    """Train a run's initial weights on the whole graph at once; one row per update, the start included.

    Every update takes the exact gradient over all train nodes and all their neighbours, with the run's dropout.
    Loss and accuracy are those of the weights after the update, without dropout.  Writes the final weights and optimizer
    state as a complete checkpoint, and predictions for every node.
    """
    t = Tables(spark, data_dir)
    settings, params = _checkpoint_at(t, run_id, 0)
    drop = fb.Dropout(settings["feat_drop"], settings["attn_drop"], settings["hidden_drop"], settings["seed"])
    params, log, log_probs = fb.train_full_batch(_graph(spark, data_dir), params, steps, lr, settings["negative_slope"],
                                                 drop)
    _write_checkpoint(spark, run_id, steps, params)
    write_table(att.predict(log_probs), table_path(spark, f"predictions_run_{run_id}"))
    return spark.createDataFrame(log, fb.REPORT)


def resume_training(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Continue a stopped run from its latest complete checkpoint to its configured epochs.

    Never restarts from step 0, and goes on from its own last save if it was
    stopped itself; writes the final checkpoint and step log rows only for
    steps after the checkpoint.
    """
    t = Tables(spark, data_dir)
    settings, params, s = load_checkpoint(t, run_id)
    g = _graph(spark, data_dir)
    cfg = _train_config(settings)
    _, n_batches = tr.training_seeds(g, cfg.batch_size)
    total = cfg.num_epochs * tr.steps_per_epoch(n_batches, cfg.batches_per_step)
    state = tr.TrainState(params, s, [])
    if s < total:
        state = _train_saved(spark, g, state, cfg, total)
        _write_log(spark, run_id, state.log, start=s)
    step = max(s, total)
    return _write_checkpoint(spark, run_id, step, state.params).drop("saved_at")


def _sampled_epoch(spark, data_dir, run_id):
    t = Tables(spark, data_dir)
    settings, params, s = load_checkpoint(t, run_id)
    g = _graph(spark, data_dir)
    cfg = _train_config(settings)
    seeds, n_batches = tr.training_seeds(g, cfg.batch_size)
    epoch = s // tr.steps_per_epoch(n_batches, cfg.batches_per_step)
    return settings, params, tr.epoch_inputs(g, seeds, params.shape.n_layers, cfg, epoch, n_batches)


def batch_gradients(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Each sampled training batch's loss gradient for every tensor of a saved model."""
    _, params, inputs = _sampled_epoch(spark, data_dir, run_id)
    return tr.epoch_gradients(inputs, params)


def forward_sampled(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Log-probabilities and predictions of each training batch's seeds over its sampled blocks."""
    settings, params, inputs = _sampled_epoch(spark, data_dir, run_id)
    return tr.forward_sampled(inputs, params, settings["negative_slope"])


def train_epoch(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """As many steps as one pass over the training seeds takes, from a run's latest checkpoint on; one log row per step."""
    t = Tables(spark, data_dir)
    settings, params, s = load_checkpoint(t, run_id)
    g = _graph(spark, data_dir)
    cfg = _train_config(settings)
    _, n_batches = tr.training_seeds(g, cfg.batch_size)
    per_epoch = tr.steps_per_epoch(n_batches, cfg.batches_per_step)
    state = tr.train(g, tr.TrainState(params, s, []), cfg, s + per_epoch)
    return spark.createDataFrame(state.log, tr.LOG_SCHEMA)


# ---------------------------------------------------------------- further reports

def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes per in-degree value of the prepared graph."""
    return an.degree_histogram(an.graph_degrees(_lazy_graph(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str, run_id: int = SCORED_RUN) -> DataFrame:
    """Per split, how many nodes of each true class a saved model predicts as each class."""
    t = Tables(spark, data_dir)
    settings, params, _ = load_checkpoint(t, run_id)
    g = _graph(spark, data_dir)
    preds = att.predict(att.infer_full(g, params, settings["negative_slope"]))
    return metrics.confusion_counts(preds, g.nodes)
