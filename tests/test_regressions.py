"""Cases in which a table's shape or the order of its rows once changed a result."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from graphloom import jobs
from graphloom.operators import ingest
from graphloom.session import clear_scratch, materialize, table_path
from graphloom.sources.tables import Tables, feature_width
from graphloom.streaming import jobs as streaming


def test_feature_width_follows_the_table(spark, sf, tmp_path):
    wide = spark.read.parquet(f"{sf}/node_feats.parquet").withColumns({f"feat_{i}": F.lit(1.0) for i in range(25, 31)})
    wide.write.parquet(str(tmp_path / "node_feats.parquet"))
    assert Tables(spark, str(tmp_path)).n_features == 30
    assert len(jobs.preview_nodes(spark, str(tmp_path)).first()["features"]) == 30
    with pytest.raises(ValueError, match="feat_2"):
        feature_width(["node_id", "feat_1", "feat_3"])


def test_rows_that_differ_in_the_place_of_a_null_conflict(spark):
    raw = spark.createDataFrame([(1, None, 1.0, 0, "1", "0", "0"), (1, 1.0, None, 0, "1", "0", "0")],
                                "node_id long, feat_1 double, feat_2 double, label int, "
                                "train_mask string, val_mask string, test_mask string")
    assert ingest.rejected_nodes(ingest.node_checks(raw, 2)).first()["reason"] == "conflicting_rows"


def test_rejected_node_rows_are_quarantined_whole(spark, sf):
    jobs.ingest_nodes(spark, sf)
    kept = spark.read.parquet(table_path(spark, "nodes_quarantine"))
    assert {"feat_1", "train_mask", "reason"} <= set(kept.columns)
    assert kept.count() == jobs.validate_nodes(spark, sf).agg(F.sum("n_rows")).first()[0]


def test_stream_reads_only_the_named_table(spark, sf, tmp_path):
    for name in ("node_feats.parquet", "edge_list.parquet"):
        shutil.copyfile(f"{sf}/{name}", tmp_path / name)
    shutil.copyfile(f"{sf}/edge_list.parquet", tmp_path / "edge_list.parquet.bak")
    assert streaming.stream_ingest_edges(spark, str(tmp_path)).count() == jobs.ingest_edges(spark, sf).count()


def test_scratch_tables_can_be_cleared(spark):
    table = materialize(spark.range(3), "numbers")
    path = spark._jvm.org.apache.hadoop.fs.Path(table.inputFiles()[0])
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert files.exists(path)
    clear_scratch(spark)
    assert not files.exists(path)
