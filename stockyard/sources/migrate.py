"""Bulk copy of the warehouse tables into another location."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockyard.operators.tables import insert_missing
from stockyard.sources.tables import SCHEMAS, TABLE_ORDER, read_table, table_path

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, status string"


def _target(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The target's copy of a table, or None when it has none yet."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    except AnalysisException:
        return None


def copy_tables(spark: SparkSession, source: str, target: str, force: bool = False,
                tables: list[str] | None = None) -> DataFrame:
    """Copy tables parents first, keeping ids, into ``target``.

    A row whose first-column value the target already has is skipped (of
    repeated values, the first read wins), so a rerun or a restart after a
    stop adds nothing twice.  If the target already has accounts, nothing is
    copied unless ``force``.  A table that fails is reported and the others
    still run.  Returns one report row per table.
    """
    names = tables or TABLE_ORDER
    accounts = _target(spark, target, "accounts")
    occupied = accounts is not None and accounts.limit(1).count() > 0
    report = []
    for name in names:
        key = SCHEMAS[name].fieldNames()[0]
        try:
            src = read_table(spark, source, name)
            rows_read = src.count()
        except Exception:
            report.append((name, 0, 0, "failed"))
            continue
        if occupied and not force:
            report.append((name, rows_read, 0, "ok"))
            continue
        try:
            existing = _target(spark, target, name)
            before = existing.count() if existing is not None else 0
            new = insert_missing(existing, src, key)
            new.select(*SCHEMAS[name].fieldNames()).write.mode("append").parquet(
                table_path(target, name))
            after = _target(spark, target, name).count()
            report.append((name, rows_read, after - before, "ok"))
        except Exception:
            report.append((name, rows_read, 0, "failed"))
    return spark.createDataFrame(report, REPORT_SCHEMA)
