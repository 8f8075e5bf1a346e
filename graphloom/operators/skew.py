"""Skew-safe equi-joins for keys that hold a large share of the rows.

Graphs have hubs: one node can be the endpoint of a third of all edges.  A
plain shuffle join puts all of a hub's edges into one task.  ``salted_join``
spreads a hot key's rows on the large side over ``n_salts`` sub-keys (chosen by
a hash of other columns, so it is reproducible) and replicates only the hot
keys' rows of the small side, one copy per sub-key.  Cold keys keep sub-key 0.

Hot keys are found by a top-k over a count table, so the list shipped inside
the plan is bounded by ``max_hot`` whatever the data size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(counts: DataFrame, key: str, count_col: str, min_count: int, max_hot: int = 1024) -> list:
    """Keys whose count is at least ``min_count``: at most ``max_hot`` of them, largest first."""
    rows = (counts.where(F.col(count_col) >= F.lit(min_count))
            .orderBy(F.col(count_col).desc(), F.col(key)).limit(max_hot).select(key).collect())
    return [r[0] for r in rows]


ROWS_PER_SALT = 2_000_000
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Frequent values per column, into how many parts each is to be split, and how many rows there are in all."""

    values: dict[str, list]
    n_salts: int = 16
    n_rows: int = 0


def heavy_hitters(df: DataFrame, columns: list[str], share: float = 0.002, min_count: int = 1000,
                  tracked: int = 8192) -> HotKeys:
    """Values that hold at least ``share`` of the rows of ``df``, by one frequent-items sketch a column.

    The sketch has a fixed size and takes one pass without a shuffle of rows; it may add a value that is a little
    rarer, but misses none.  There are at most ``1 / share`` of them, whatever the data size.
    """
    most = int(1 / share)
    row = df.agg(F.count(F.lit(1)), *[F.expr(f"approx_top_k({c}, {most}, {tracked})") for c in columns]).first()
    least = max(min_count, share * row[0])
    hot = {c: [x for x in found or [] if x["item"] is not None and x["count"] >= least] for c, found in zip(columns, row[1:])}
    largest = max((x["count"] for found in hot.values() for x in found), default=0)
    return HotKeys({c: [x["item"] for x in found] for c, found in hot.items()}, max(16, -(-largest // ROWS_PER_SALT)), row[0])


def join_tasks(n_rows: int, parallelism: int) -> int | None:
    """Into how many tasks a join is to deal that many narrow rows; None where tasks of the usual size will do."""
    return -(-n_rows // ROWS_PER_TASK) if n_rows > parallelism * ROWS_PER_TASK else None


def salt_large(df: DataFrame, key: str, hot: list, n_salts: int, by: list[str]) -> DataFrame:
    """Add the sub-key column to the large side: a hash of ``by`` for hot keys, else 0."""
    if not hot:
        return df.withColumn(SALT, F.lit(0))
    return df.withColumn(
        SALT, F.when(F.col(key).isin(hot), F.pmod(F.xxhash64(*by), F.lit(n_salts))).otherwise(F.lit(0)).cast("int"))


def salt_small(df: DataFrame, key: str, hot: list, n_salts: int) -> DataFrame:
    """Add the sub-key column to the small side: hot keys replicated once per sub-key."""
    if not hot:
        return df.withColumn(SALT, F.lit(0))
    return df.withColumn(SALT, F.explode(
        F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(F.array(F.lit(0)))))


def salted_join(large: DataFrame, small: DataFrame, large_key: str, small_key: str, hot: list,
                n_salts: int, by: list[str], how: str = "inner", keep_salt: bool = False,
                partitions: int | None = None) -> DataFrame:
    """Equi-join ``large.large_key = small.small_key`` with hot keys split ``n_salts`` ways.

    ``small`` must hold at most one row per key for the result to equal a plain join.  With ``partitions`` both sides
    are dealt to that many tasks, whatever their size in bytes: rows of a few numbers compress so well that tasks of a
    usual size in bytes hold many millions of them.  The small side has to be dealt as well: where it already lies in
    fewer parts by its key, Spark would deal the large side to those.  A semi join would move before that shuffle, so use
    another kind.
    """
    if not hot:
        small = small.withColumnRenamed(small_key, large_key)
        if partitions:
            large, small = large.repartition(partitions, large_key), small.repartition(partitions, large_key)
        joined = large.join(small, large_key, how)
        return joined.withColumn(SALT, F.lit(0)) if keep_salt else joined
    left = large if SALT in large.columns else salt_large(large, large_key, hot, n_salts, by)
    right = salt_small(small, small_key, hot, n_salts).withColumnRenamed(small_key, large_key)
    if partitions:
        left, right = (side.repartition(partitions, large_key, SALT) for side in (left, right))
    joined = left.join(right, [large_key, SALT], how)
    return joined if keep_salt else joined.drop(SALT)
