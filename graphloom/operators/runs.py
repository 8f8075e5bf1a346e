"""Training-run settings: validation and fan-out parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_fan_outs(fan_out):
    """'10, 25' -> [10, 25]; null if any part is not a positive integer."""
    parts = F.transform(F.split(fan_out, ","), lambda p: F.trim(p))
    as_int = F.transform(parts, lambda p: F.when(p.rlike("^[0-9]+$"), p.try_cast("int")))
    bad = F.exists(as_int, lambda x: x.isNull() | (x <= 0))
    return F.when(fan_out.isNull() | bad, F.lit(None)).otherwise(as_int)


def validate_run_config(run_config: DataFrame) -> DataFrame:
    """(run_id, valid, reason, fan_outs): the first failing rule, or null when valid."""
    fo = parse_fan_outs(F.col("fan_out"))
    reason = (F.when(F.col("n_layers") < 2, F.lit("n_layers_below_2"))
              .when(fo.isNull(), F.lit("bad_fan_out"))
              .when(F.size(fo) != F.col("n_layers"), F.lit("fan_out_length"))
              .when((F.col("num_epochs") < 1) | (F.col("batch_size") < 1) | (F.col("n_hidden") < 1)
                    | (F.col("n_heads") < 1) | ~(F.col("lr") > 0), F.lit("bad_setting")))
    return run_config.select("run_id", reason.alias("reason"), fo.alias("fan_outs")).select(
        "run_id", F.col("reason").isNull().alias("valid"), "reason", "fan_outs")


def run_settings(run_config: DataFrame, run_id: int) -> dict:
    """The settings of one run as a dict (one row; raises if absent or invalid)."""
    checked = validate_run_config(run_config).where(F.col("run_id") == run_id)
    rows = run_config.where(F.col("run_id") == run_id).join(checked, "run_id").collect()
    if not rows:
        raise ValueError(f"run {run_id} is not configured")
    row = rows[0].asDict()
    if not row["valid"]:
        raise ValueError(f"run {run_id} has invalid settings: {row['reason']}")
    return row
