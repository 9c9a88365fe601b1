"""Streaming jobs over the warehouse tables, drained to the end of their input.

``out`` holds a job's results and its checkpoint: a later run into the same
folder goes on where the last one stopped.  Without it each run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans.common import open_warehouse, run_folder
from stockyard.sources.tables import table_glob
from stockyard.streaming import activity, stock, tracking


def stream_stock_balance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Balances per product from the change feed read as a stream."""
    open_warehouse(spark, root)
    return stock.stream_stock_balance(spark, table_glob(root, "doc_changes"),
                                      out or run_folder(spark, "stream_stock_balance"))


def stream_ledger_from_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ledger rows appended from the change feed read as a stream."""
    open_warehouse(spark, root)
    return stock.stream_ledger_from_changes(spark, table_glob(root, "doc_changes"),
                                            out or run_folder(spark, "stream_ledger_from_changes"))


def stream_admit_shipments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shipment admission decisions from the request log read as a stream."""
    t = open_warehouse(spark, root)
    return stock.stream_admit_shipments(spark, table_glob(root, "api_requests"), t.products,
                                        t.inventory,
                                        out or run_folder(spark, "stream_admit_shipments"))


def stream_stock_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alerts whenever a product runs low, runs out or recovers, from the ledger read as a stream."""
    t = open_warehouse(spark, root)
    return stock.stream_stock_alerts(spark, table_glob(root, "inventory_movements"), t.products,
                                     out or run_folder(spark, "stream_stock_alerts"))


def stream_tracking_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest event per parcel from the update stream."""
    open_warehouse(spark, root)
    return tracking.stream_tracking_status(spark, table_glob(root, "tracking_updates"),
                                           out or run_folder(spark, "stream_tracking_status"))


def stream_request_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed requests from the request log read as a stream."""
    open_warehouse(spark, root)
    return activity.stream_request_ingest(spark, table_glob(root, "api_requests"),
                                          out or run_folder(spark, "stream_request_ingest"))


# Expected results as DuckDB SQL over the same tables; the tests compare the jobs with them.

STREAM_STOCK_BALANCE_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) *,
             CASE WHEN source_type = 'outbound' THEN -1 ELSE 1 END AS s,
             CAST(coalesce(old_quantity, 0) AS BIGINT) AS oq,
             CAST(coalesce(new_quantity, 0) AS BIGINT) AS nq
           FROM doc_changes),
e AS (
  SELECT new_product_id AS product_id, s * nq AS qty FROM c WHERE op = 'insert'
  UNION ALL SELECT new_product_id, s * (nq - oq) FROM c
    WHERE op = 'update' AND old_product_id IS NOT DISTINCT FROM new_product_id
  UNION ALL SELECT old_product_id, -s * oq FROM c
    WHERE op = 'update' AND old_product_id IS DISTINCT FROM new_product_id
  UNION ALL SELECT new_product_id, s * nq FROM c
    WHERE op = 'update' AND old_product_id IS DISTINCT FROM new_product_id
  UNION ALL SELECT old_product_id, -s * oq FROM c WHERE op = 'delete'
  UNION ALL SELECT old_product_id, 0 FROM c
  UNION ALL SELECT new_product_id, 0 FROM c)
SELECT product_id, CAST(sum(qty) AS BIGINT) AS balance FROM e WHERE product_id IS NOT NULL
GROUP BY product_id
"""

STREAM_TRACKING_STATUS_SQL = """
SELECT tracking_id, id AS update_id, status, location, update_time, notes FROM (
  SELECT *, row_number() OVER (PARTITION BY tracking_id
                               ORDER BY update_time DESC NULLS LAST, id DESC) AS rn
  FROM tracking_updates) WHERE rn = 1
"""

STREAM_STOCK_ALERTS_SQL = """
WITH m AS (SELECT m.id, m.product_id, p.safety_stock AS safe, coalesce(m.qty, 0) AS q,
                  sum(coalesce(m.qty, 0)) OVER (PARTITION BY m.product_id ORDER BY m.id) AS after
           FROM inventory_movements m LEFT JOIN products p ON p.id = m.product_id),
c AS (SELECT id AS movement_id, product_id, CAST(after - q AS BIGINT) AS stock_before,
             CAST(after AS BIGINT) AS stock_after,
             CASE WHEN after - q > safe THEN 'in-stock' WHEN after - q > 0 THEN 'low-stock'
                  ELSE 'out-of-stock' END AS old_status,
             CASE WHEN after > safe THEN 'in-stock' WHEN after > 0 THEN 'low-stock'
                  ELSE 'out-of-stock' END AS new_status FROM m)
SELECT * FROM c WHERE old_status <> new_status
"""
