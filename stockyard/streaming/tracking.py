"""Newest event per parcel, kept current from the update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.streaming.runner import latest_per_key, read_stream, run_batches, write_batch


def stream_tracking_status(spark: SparkSession, source: str, out_dir: str,
                           available_now: bool = True) -> DataFrame:
    """Per parcel, the update with the greatest update_time (NULL lowest, ties
    by greater id).  The streaming ``max_by`` never lets a late, older event
    replace a newer one; each micro-batch's changed parcels are written under
    its batch id and the newest row per parcel is the current status."""
    updates = read_stream(spark, source, "tracking_updates")
    rank = F.struct(F.col("update_time").isNotNull(), F.col("update_time"), F.col("id"))
    latest = F.max_by(F.struct(F.col("id").alias("update_id"), "status", "location",
                               "update_time", "notes"), rank)
    status = updates.groupBy("tracking_id").agg(latest.alias("_u")).select("tracking_id", "_u.*")
    table = f"{out_dir}/status"
    query = run_batches(status, lambda b, i: write_batch(b, table, i), f"{out_dir}/_checkpoint",
                        "update", available_now)
    if not available_now:
        return query
    return latest_per_key(spark, table, ["tracking_id"])
