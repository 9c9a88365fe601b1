"""Shared settings of the jobs: the reporting instant and table access."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stockyard.session import prepare
from stockyard.sources.tables import Warehouse

# The instant the reports are taken at; it stands in for the wall clock so
# that a rerun gives the same answer.
AS_OF = datetime(2024, 12, 31, 12, 0, 0, tzinfo=timezone.utc)


def as_of_col(at: datetime = AS_OF) -> Column:
    return F.lit(at).cast("timestamp")


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Apply the job settings and return a lazy handle on the tables in ``root``."""
    prepare(spark)
    return Warehouse(spark, root)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint folder."""
    import uuid

    from stockyard.session import checkpoint_dir

    return f"{checkpoint_dir(spark)}/stockyard-runs/{job}-{uuid.uuid4().hex[:12]}"
