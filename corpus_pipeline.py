"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.llm.decontaminate import drop_contaminated
from graphloom.llm.near_duplicates import keep_one_of_each
from graphloom.llm.packing import pack_kept
from graphloom.llm.quality_rules import keep_ordinary
from graphloom.llm.repeated_passages import remove_repeats
from graphloom.session import materialize

# Each function takes (spark, docs, data_dir); all but the last return the columns of ``documents``.
STAGES = [
    ("quality rules", keep_ordinary),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", remove_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_kept),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
