"""Session helpers: where shared intermediate tables live, recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment should carry; tests apply them to local sessions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every intermediate table this package writes goes below it, so on a
    cluster it must be a location all executors can reach (HDFS, object
    store, shared mount) and an unset value is an error.  A local-mode session
    without the setting gets a fresh folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named output table (reruns replace it)."""
    return f"{shared_dir(spark)}/graphloom/tables/{name}"


_scratch: list[str] = []  # locations this process made up and may delete


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location for an intermediate result of one run; ``clear_scratch`` deletes it."""
    path = f"{shared_dir(spark)}/graphloom/scratch/{name}-{uuid.uuid4().hex}"
    _scratch.append(path)
    return path


def clear_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written.

    Call it once the results that were built on them are written or no longer needed.
    """
    discard(spark, list(_scratch))


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Delete intermediate tables of this process that nothing reads any more."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in paths:
        _scratch.remove(name)  # fails for a location that this process did not make up
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(conf).delete(path, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet, replacing earlier output, and read it back.

    Reading back cuts the lineage: later stages scan the written files instead
    of recomputing the plan, and a lost executor only costs re-reading files.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_and_clean(df: DataFrame, path: str) -> DataFrame:
    """``write_table`` that also deletes the shuffle files of the write, for large tables written again and again."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return write_table(df, path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a unique scratch table and read it back."""
    return write_table(df, scratch_path(df.sparkSession, name))
