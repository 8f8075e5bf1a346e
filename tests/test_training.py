"""Training: learning on the same-label graph, sampled versus full forward, resume rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom import jobs
from graphloom.sources.tables import Tables


def test_same_label_graph_is_learned(spark, sf):
    rows = {r["split"]: r for r in jobs.train_gat_same_label(spark, sf).collect()}
    assert rows["train"]["n"] >= 500
    assert rows["test"]["accuracy"] >= 0.8


def test_resume_returns_checkpoint_when_done(spark, sf):
    """At this size the configured steps are below the checkpoint's, so nothing is trained."""
    out = jobs.resume_training(spark, sf)
    t = Tables(spark, sf)
    _, params, s = jobs.load_checkpoint(t, 103)
    assert {r["ckpt_step"] for r in out.collect()} == {s}
    for r in out.collect():
        assert np.allclose(np.array(r["value"]).reshape(r["n_rows"], r["n_cols"]), params.values[(r["layer"], r["name"])])


def test_training_steps_continue_from_checkpoint(spark, sf):
    log = jobs.train_epoch(spark, sf).orderBy("global_step").collect()
    _, _, s = jobs.load_checkpoint(Tables(spark, sf), 103)
    assert log[0]["global_step"] == s + 1 and all(np.isfinite(r["loss"]) for r in log)
    assert [r["global_step"] for r in log] == list(range(log[0]["global_step"], log[0]["global_step"] + len(log)))


def test_batch_gradients_cover_every_tensor(spark, sf):
    g = jobs.batch_gradients(spark, sf)
    per = g.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per and all(r["n"] == 12 for r in per)
    assert g.where(F.exists("grad", lambda x: F.isnan(x))).count() == 0


def _wide_graph(spark, n=200, n_features=602):
    """A ring with chords whose nodes' labels show in their features (made up for the test)."""
    from graphloom.operators import graph as gr

    nodes = spark.range(n).select(
        F.col("id").alias("node_id"),
        F.transform(F.sequence(F.lit(1), F.lit(n_features)), lambda j: F.sin(j * (F.col("id") % 3 + 1))).alias("features"),
        (F.col("id") % 3).cast("int").alias("label"), (F.col("id") % 4 != 0).alias("train_mask"),
        F.lit(False).alias("val_mask"), (F.col("id") % 4 == 0).alias("test_mask"))
    edges = spark.range(n).select("id", F.explode(F.array(F.lit(3), F.lit(6), F.lit(31))).alias("hop")).select(
        F.col("id").alias("src"), ((F.col("id") + F.col("hop")) % n).alias("dst"))
    return gr.build_graph(nodes, edges)


def test_training_from_csv_files(spark, sf, tmp_path):
    """24 features and a small model; a line with a missing field fails the job."""
    from graphloom.session import table_path

    t = Tables(spark, sf)
    for name, table in (("nodes", t.raw_nodes()), ("edges", t.raw_edges())):
        table.write.option("nullValue", "").option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false").csv(
            f"{tmp_path}/{name}")
    found = jobs.train_from_csv(spark, f"{tmp_path}/nodes", f"{tmp_path}/edges", 24, run_id=7, n_hidden=8, num_epochs=40,
                                lr=0.02, fan_outs=(5, 5))
    rows = {r["split"]: r for r in found.collect()}
    assert [rows[s]["n"] for s in rows] == [jobs.split_nodes(spark, sf).where(F.col("split") == s).count() for s in rows]
    labels = jobs.gather_labels(spark, sf).where("split = 'test'").groupBy("label").count()
    assert rows["test"]["accuracy"] > labels.agg(F.max("count") / F.sum("count")).first()[0]
    assert spark.read.parquet(table_path(spark, "csv_nodes_run_7")).where("size(features) != 24").isEmpty()
    (tmp_path / "bad.csv").write_text("1,2\n3\n")
    with pytest.raises(Exception, match="malformed line"):
        jobs.train_from_csv(spark, f"{tmp_path}/nodes", f"{tmp_path}/bad.csv", 24)


def test_progress_of_our_own_training(spark, data_root):
    found = jobs.training_progress(spark, f"{data_root}/sf0.001").orderBy("epoch_no").collect()
    assert [(r["epoch_no"], r["step"]) for r in found] == [(k, 0) for k in range(1, 11)]
    for r in found:
        assert r["loss"] >= 0 and r["seeds_per_sec"] is None and abs(r["batch_acc"] * r["n_seeds"] % 1) < 1e-9
