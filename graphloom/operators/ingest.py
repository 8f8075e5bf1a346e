"""Validate raw node and edge rows and assemble typed node and edge tables.

Node rules, in the order a rejection reason is chosen:

1. ``null_id``          - the row has no node id;
2. ``conflicting_rows`` - after parsing masks and dropping exact repeats, the
                          id still has more than one distinct row;
3. ``bad_feature``      - a feature is null, NaN or infinite;
4. ``bad_label``        - the label is negative, or null while a mask is set.

The whole check is one grouped aggregate keyed by ``node_id`` (map-side partial
aggregation, one shuffle).  Distinct rows per id are detected by comparing the
minimum and maximum of a 64-bit hash of the parsed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators import skew
from graphloom.sources.tables import MASK_COLUMNS

NODE_COLUMNS = ["node_id", "features", "label", *MASK_COLUMNS]


def parse_mask(c: Column) -> Column:
    """'1'/'true' -> true, '0'/'false' -> false (spaces and case ignored); null -> false.

    Any other spelling is treated as false as well.
    """
    s = F.lower(F.trim(c))
    return F.coalesce(F.when(s.isin("1", "true"), F.lit(True)), F.lit(False))


def assemble_features(raw: DataFrame, n_features: int) -> DataFrame:
    """node_id, features (feat_1..feat_D in position order), label, parsed masks."""
    feats = [F.col(f"feat_{i}").cast("double") for i in range(1, n_features + 1)]
    return raw.select(
        F.col("node_id").cast("long").alias("node_id"),
        F.array(*feats).alias("features"),
        F.col("label").cast("int").alias("label"),
        *[parse_mask(F.col(m)).alias(m) for m in MASK_COLUMNS],
    )


def _bad_feature(features: Column) -> Column:
    return F.exists(features, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def node_checks(raw: DataFrame, n_features: int) -> DataFrame:
    """One row per node id (null ids grouped together) with its values and rule flags."""
    parsed = assemble_features(raw, n_features)
    any_mask = F.col("train_mask") | F.col("val_mask") | F.col("test_mask")
    rows = parsed.select(
        *NODE_COLUMNS,
        # The hash skips nulls, so it also takes where they are.
        F.xxhash64(*NODE_COLUMNS, F.transform("features", lambda x: x.isNull())).alias("row_hash"),
        _bad_feature(F.col("features")).alias("row_bad_feature"),
        ((F.col("label") < 0) | (F.col("label").isNull() & any_mask)).alias("row_bad_label"),
    )
    return rows.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.min("row_hash") != F.max("row_hash")).alias("conflicting"),
        F.max(F.col("row_bad_feature").cast("int")).alias("bad_feature"),
        F.max(F.col("row_bad_label").cast("int")).alias("bad_label"),
        F.first("features").alias("features"),
        F.first("label").alias("label"),
        *[F.first(m).alias(m) for m in MASK_COLUMNS],
    ).withColumn(
        "reason",
        F.when(F.col("node_id").isNull(), F.lit("null_id"))
        .when(F.col("conflicting"), F.lit("conflicting_rows"))
        .when(F.col("bad_feature") == 1, F.lit("bad_feature"))
        .when(F.col("bad_label") == 1, F.lit("bad_label")),
    )


def kept_nodes(checks: DataFrame) -> DataFrame:
    """The typed node table: one row per valid node id."""
    return checks.where(F.col("reason").isNull()).select(*NODE_COLUMNS)


def rejected_nodes(checks: DataFrame) -> DataFrame:
    """One row per rejected node id with the first rule it breaks."""
    return checks.where(F.col("reason").isNotNull()).select("node_id", "reason", F.col("n_rows").cast("long"))


def rejected_node_rows(raw: DataFrame, checks: DataFrame) -> DataFrame:
    """The raw rows of every rejected node id as they were read, with the reason."""
    reasons = checks.where(F.col("reason").isNotNull() & F.col("node_id").isNotNull()).select("node_id", "reason")
    return raw.join(reasons, "node_id").unionByName(
        raw.where(F.col("node_id").isNull()).withColumn("reason", F.lit("null_id")))


def _endpoint_flags(raw_edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Raw edges with ``src_ok`` / ``dst_ok``: the endpoint names a kept node.

    Two left outer joins against the id list (one per endpoint), in which hubs
    are split.
    """
    hubs, flagged = skew.heavy_hitters(raw_edges, ["src", "dst"]), raw_edges
    for end in ("src", "dst"):
        flagged = join_endpoint(flagged, node_ids.select("node_id", F.lit(True).alias(f"{end}_ok")), end, hubs, "left")
    return flagged


def join_endpoint(edges: DataFrame, nodes: DataFrame, end: str, hubs: skew.HotKeys, how: str,
                  partitions: int | None = None) -> DataFrame:
    """Join ``nodes`` to the ``src`` or ``dst`` of edges; no task gets all edges of a hub."""
    other = "dst" if end == "src" else "src"
    return skew.salted_join(edges, nodes, end, "node_id", hubs.values[end], hubs.n_salts, by=[other], how=how,
                            partitions=partitions)


def classify_edges(raw_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every raw edge row, with whatever other columns it has, and ``reason`` (null when kept)."""
    flagged = _endpoint_flags(raw_edges, nodes)
    return flagged.select(
        *raw_edges.columns,
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_endpoint"))
        .when(F.col("src_ok").isNull() | F.col("dst_ok").isNull(), F.lit("unknown_endpoint"))
        .alias("reason"),
    )


def kept_edges(raw_edges: DataFrame, nodes: DataFrame, keep_salt: bool = False) -> DataFrame:
    """Edges whose endpoints are both kept nodes; every kept row stays (parallel edges, loops).

    They lie in tasks of bounded row count, equal rows together.  ``keep_salt`` keeps the column that, with ``dst``, says
    in which, so that equal rows can be counted without another shuffle.
    """
    edges = raw_edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    hubs = skew.heavy_hitters(edges, ["src", "dst"])
    parallelism, ids = edges.sparkSession.sparkContext.defaultParallelism, nodes.select("node_id").distinct()
    tasks = skew.join_tasks(hubs.n_rows, parallelism)
    edges = join_endpoint(edges, ids, "src", hubs, "inner", tasks)
    edges = skew.salted_join(edges, ids, "dst", "node_id", hubs.values["dst"], hubs.n_salts, by=["src"], keep_salt=True,
                             partitions=tasks or parallelism)
    return edges.select("src", "dst", *([skew.SALT] if keep_salt else []))


def rejected_edges(raw_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rejected edges grouped by (src, dst, reason) with their input row count."""
    classified = classify_edges(raw_edges, nodes)
    return (classified.where(F.col("reason").isNotNull())
            .groupBy("src", "dst", "reason").agg(F.count(F.lit(1)).alias("n_rows")))
