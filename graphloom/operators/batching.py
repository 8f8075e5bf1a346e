"""Shards, batches, seed batches and full-neighbour blocks.

Numbering rows 0, 1, 2, ... in key order is the heart of batching.  A global
``row_number()`` window runs in a single task, so ``dense_ordinal`` instead
range-partitions the rows, sorts each partition, numbers rows inside it,
writes them and adds the partition's offset (a running sum over one count per
partition - a table bounded by the partition count, broadcast to the numbering
stage).  The rows are written first because a second evaluation could draw
other range bounds and with them other numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import materialize

_LOCAL_BITS = (1 << 33) - 1  # lower bits of monotonically_increasing_id: row number inside a partition


def range_numbered(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Write ``df`` in ascending ``order`` with its range partition ``_pid`` and each row's place ``_local`` there."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return materialize(ranged.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)).alias("_local")), "numbered")


def dense_ordinal(df: DataFrame, order: list[str], name: str = "ordinal",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ascending ``order``.

    Rows equal in ``order`` get consecutive numbers in an unspecified order.
    """
    numbered = range_numbered(df, order, partitions)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_local", "_offset")


def ordinal_within(df: DataFrame, group: str, order: list[str], name: str = "number",
                   few_groups: bool = False) -> DataFrame:
    """Add ``name`` = 0-based position of each row within its ``group``, by ``order``.

    Rows are range-partitioned by (group, order), so a large group lies in many partitions.  Each such slice gets its
    own offset, and rows meet their offset by slice: no task receives a whole group.  With ``few_groups`` (their number
    does not grow with the data) the offsets are broadcast, so the rows are not shuffled again.
    """
    numbered = range_numbered(df, [group, *order])
    slices = numbered.groupBy("_pid", group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = slices.select("_pid", group, (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_first")).alias("_shift"))
    joined = numbered.join(F.broadcast(shifts) if few_groups else shifts, ["_pid", group])
    return joined.withColumn(name, (F.col("_local") + F.col("_shift")).cast("long")).drop("_pid", "_local", "_shift")


def shard_batches(df: DataFrame, shard_key: str, order: list[str], num_shards: int = 3,
                  batch_size: int = 1024) -> DataFrame:
    """shard_id = key mod num_shards (non-negative); rows numbered per shard by ``order``.

    batch_id = number div batch_size, pos = number mod batch_size.
    """
    sharded = df.withColumn("shard_id", F.pmod(F.col(shard_key), F.lit(num_shards)).cast("int"))
    numbered = ordinal_within(sharded, "shard_id", order, "number", few_groups=True)
    return with_batches(numbered, "number", batch_size)


def with_batches(df: DataFrame, number: str, batch_size: int) -> DataFrame:
    return df.withColumn("batch_id", F.floor(F.col(number) / F.lit(batch_size)).cast("long")) \
        .withColumn("pos", F.pmod(F.col(number), F.lit(batch_size)).cast("int")).drop(number)


def rebatch(batched: DataFrame, old_batch_size: int, batch_size: int) -> DataFrame:
    """Change the batch size inside each shard; a projection, no shuffle."""
    number = F.col("batch_id") * F.lit(old_batch_size) + F.col("pos")
    return with_batches(batched.withColumn("_number", number).drop("batch_id", "pos"), "_number", batch_size)


def take_batches(batched: DataFrame, n: int = 2) -> DataFrame:
    """Every row of the first ``n`` (batch_id, shard_id) pairs."""
    first = batched.select("batch_id", "shard_id").distinct().orderBy("batch_id", "shard_id").limit(n)
    return batched.join(F.broadcast(first), ["batch_id", "shard_id"], "left_semi")


def pack_batches(batched: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per (shard_id, batch_id) with node_ids, labels and features aligned by pos.

    A group is one batch, bounded by the batch size.
    """
    j = batched.join(nodes.select("node_id", "label", "features"), "node_id")
    g = j.groupBy("shard_id", "batch_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "node_id", "label", "features"))).alias("rows"))
    return g.select("shard_id", "batch_id", F.size("rows").cast("int").alias("n_rows"),
                    F.col("rows.node_id").alias("node_ids"), F.col("rows.label").alias("labels"),
                    F.col("rows.features").alias("features"))


def seed_batches(seed_ids: DataFrame, batch_size: int = 1024) -> DataFrame:
    """(batch_id, pos, node_id): seeds in ascending node_id cut into consecutive batches."""
    numbered = dense_ordinal(seed_ids.select("node_id"), ["node_id"], "number")
    return with_batches(numbered, "number", batch_size).select("batch_id", "pos", "node_id")


def preview(df: DataFrame, key: str, n: int = 8) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-n: one bounded heap per partition)."""
    return df.orderBy(key).limit(n)
