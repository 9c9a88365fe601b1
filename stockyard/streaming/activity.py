"""Streams over the request log: typed requests, sessions and rate windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.reports import RATE_LIMIT, RATE_WINDOW, SESSION_GAP
from stockyard.sources.requests import REQUEST_COLUMNS, ingest_requests, quarantined_requests
from stockyard.streaming.runner import (batch_rows, read_stream, run_append, run_batches,
                                        write_batch)

LATE = "6 hours"


def request_stream(spark: SparkSession, source: str, delay: str = LATE) -> DataFrame:
    """The request log as a stream, one line per request_id (repeats arriving
    within ``delay`` of the newest ts seen are dropped)."""
    return (read_stream(spark, source, "api_requests").withWatermark("ts", delay)
            .dropDuplicatesWithinWatermark(["request_id"]))


def stream_request_ingest(spark: SparkSession, source: str, out_dir: str, delay: str = LATE,
                          available_now: bool = True) -> DataFrame:
    """Typed request rows (one folder per kind) and a quarantine of bad bodies,
    continuously.

    Each micro-batch writes both outputs under its batch id, so a batch
    replayed after a restart replaces its own output instead of adding to it.
    """
    log = request_stream(spark, source, delay)
    typed_path, bad_path = f"{out_dir}/requests", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(ingest_requests(batch, dedupe=False), typed_path, batch_id, ["kind"])
        write_batch(quarantined_requests(batch, dedupe=False), bad_path, batch_id)
        batch.unpersist()

    query = run_batches(log, handle, f"{out_dir}/_checkpoint", "append", available_now)
    if not available_now:
        return query
    return batch_rows(spark, typed_path).select(*REQUEST_COLUMNS)


def stream_activity_sessions(spark: SparkSession, source: str, out_dir: str,
                             gap: str = SESSION_GAP, delay: str = LATE,
                             available_now: bool = True) -> DataFrame:
    """Sessions of signed-in users, each appended once it has closed (the
    watermark, ``delay`` behind the newest request, has passed its expiry)."""
    events = request_stream(spark, source, delay).filter(F.col("user_id").isNotNull())
    grouped = events.groupBy("user_id", F.session_window("ts", gap).alias("w"))
    sessions = grouped.agg(F.count(F.lit(1)).alias("events")).select(
        "user_id", F.col("w.start").alias("session_start"),
        (F.col("w.end") - F.expr(f"INTERVAL {gap}")).alias("last_seen"),
        F.col("w.end").alias("expires_at"), "events")
    table = f"{out_dir}/sessions"
    query = run_append(sessions, table, f"{out_dir}/_checkpoint", available_now=available_now)
    if not available_now:
        return query
    return spark.read.parquet(table)


def stream_request_rate_windows(spark: SparkSession, source: str, out_dir: str,
                                size: str = RATE_WINDOW, limit: int = RATE_LIMIT,
                                delay: str = LATE, available_now: bool = True) -> DataFrame:
    """Requests per client and window, each window appended once closed."""
    events = request_stream(spark, source, delay)
    counts = (events.groupBy("client_ip", F.window("ts", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("requests")))
    rows = counts.select("client_ip", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "requests",
                         F.greatest(F.lit(0).cast("long"), F.col("requests") - limit).alias("over_limit"))
    table = f"{out_dir}/windows"
    query = run_append(rows, table, f"{out_dir}/_checkpoint", available_now=available_now)
    if not available_now:
        return query
    return spark.read.parquet(table)
