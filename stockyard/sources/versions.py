"""Publishing a set of table versions together.

Parquet folders have no transactions.  A job that changes several tables
writes each new version under ``<root>/<version>/<attempt>/<table>`` and then
writes a ``_published`` marker naming the attempt; readers take only the
attempt the marker names.  A rerun of a version that is already published
writes nothing, and a rerun after a stop before the marker writes a fresh
attempt, leaving the unpublished one untouched.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_published"


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{version}"
    return f"{base}/{table}" if table else base


def is_published(spark: SparkSession, root: str, version: str) -> bool:
    try:
        spark.read.json(version_path(root, version, MARKER)).limit(1).collect()
        return True
    except AnalysisException:
        return False


def published(spark: SparkSession, root: str) -> list[str]:
    """Names of the published versions under ``root``, in order; one per run of a job."""
    try:
        markers = spark.read.schema("version string").json(version_path(root, "*", MARKER))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(row.version for row in markers.collect())


def publish(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None) -> bool:
    """Write all tables of one version, then the marker.  Returns False when
    the version was already published (nothing is written).  ``partition_by``
    names partition columns per table (one folder per value)."""
    if is_published(spark, root, version):
        return False
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(version_path(root, version, f"{attempt}/{name}"))
    marker = spark.createDataFrame([(version, attempt, sorted(tables))],
                                   "version string, attempt string, tables array<string>")
    (marker.withColumn("published_at", F.lit(datetime.now(timezone.utc)))
     .coalesce(1).write.mode("errorifexists").json(version_path(root, version, MARKER)))
    return True


def read_version(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    """A table of a published version (the attempt its marker names)."""
    if not is_published(spark, root, version):
        raise FileNotFoundError(f"version {version} under {root} is not published")
    attempt = spark.read.json(version_path(root, version, MARKER)).first()["attempt"]
    return spark.read.parquet(version_path(root, version, f"{attempt}/{table}"))
