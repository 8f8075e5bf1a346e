"""Running a stream to the end of its input and reading versioned sink tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_available(writer, checkpoint: str) -> None:
    """Process everything the source holds now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely."""
    jvm, folder, fs = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's complete result as version ``batch_id`` (a replay overwrites it)."""
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id:012d}")


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete version below ``root`` (empty with ``schema`` when none exists)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    versions = sorted(s.getPath().getName() for s in fs.listStatus(path)
                      if s.isDirectory() and s.getPath().getName().startswith("v=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{versions[-1]}")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def bucket_versions(spark: SparkSession, root: str, below: int | None = None) -> dict[int, str]:
    """{bucket: folder of its newest complete version}, versions below ``below`` only when given.

    Layout: ``root/v=<batch>/b=<bucket>/``; a version folder counts once its
    ``_SUCCESS`` marker exists.
    """
    jvm, path, fs = _fs(spark, root)
    latest: dict[int, tuple[int, str]] = {}
    if not fs.exists(path):
        return {}
    for vs in fs.listStatus(path):
        name = vs.getPath().getName()
        if not (vs.isDirectory() and name.startswith("v=")):
            continue
        v = int(name[2:])
        if below is not None and v >= below:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(vs.getPath(), "_SUCCESS")):
            continue
        for bs in fs.listStatus(vs.getPath()):
            bname = bs.getPath().getName()
            if bs.isDirectory() and bname.startswith("b="):
                b = int(bname[2:])
                if b not in latest or latest[b][0] < v:
                    latest[b] = (v, bs.getPath().toString())
    return {b: p for b, (_, p) in latest.items()}


def read_buckets(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_buckets(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the rewritten buckets of one micro-batch as version ``batch_id`` (a replay overwrites it)."""
    df.write.mode("overwrite").partitionBy("b").parquet(f"{root}/v={batch_id:012d}")
