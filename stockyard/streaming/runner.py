"""Reading tables as streams and running streaming queries.

With ``available_now`` (the default) a query drains the input that is there
and stops, and the stream functions return the result read from their sink;
otherwise they start the query and return its handle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder or pattern) with the
    table's declared schema, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_append(df: DataFrame, out_path: str, checkpoint: str, partition_by: list[str] | None = None,
               available_now: bool = True):
    """Append a stream to a Parquet table; the checkpoint makes each row land once
    across restarts.  With ``available_now`` the query drains what is there and stops."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, available_now)


def run_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "update", available_now: bool = True):
    """Run a stream through ``handle(batch, batch_id)``; the handler must make a
    repeated batch id harmless (a restart replays the last uncommitted batch)."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def _start(writer, available_now: bool):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def write_batch(batch: DataFrame, table_path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``batch_id=<n>/attempt=<id>``.

    A batch replayed after a restart is written as a new attempt beside the
    old one.  An attempt is noted under ``_complete`` once it is written, and
    readers keep one complete attempt per batch, so nothing is counted twice
    and nothing earlier is removed.
    """
    attempt = uuid.uuid4().hex[:12]
    writer = batch.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path}/batch_id={batch_id}/attempt={attempt}")
    note = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id int, attempt string")
    note.coalesce(1).write.parquet(f"{table_path}/_complete/{batch_id}-{attempt}")


def batch_rows(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """Rows of a table written by ``write_batch``, from one complete attempt per batch.

    With ``before``, only of earlier batches.  None if no batch is complete.
    """
    try:
        done = spark.read.schema("batch_id int, attempt string").parquet(f"{table_path}/_complete/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    done = done if before is None else done.filter(F.col("batch_id") < before)
    chosen = done.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    rows = spark.read.parquet(table_path).withColumn("attempt", F.col("attempt").cast("string"))
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi")


def latest_per_key(spark: SparkSession, table_path: str, keys: list[str],
                   before: int | None = None) -> DataFrame | None:
    """The newest row per key of a table written by ``write_batch`` (update-mode sinks)."""
    rows = batch_rows(spark, table_path, before)
    if rows is None:
        return None
    cols = [c for c in rows.columns if c not in keys and c not in ("batch_id", "attempt")]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("_r")).select(*keys, "_r.*")
