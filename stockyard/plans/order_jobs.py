"""Jobs over customer orders: filling them from stock, and batch actions on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import orders, stock
from stockyard.operators.ordering import freeze
from stockyard.plans.common import open_warehouse, run_folder
from stockyard.plans.stock_jobs import EFFECTIVE_STOCK_SQL
from stockyard.sources import versions
from stockyard.sources.requests import batch_requests


def allocate_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Units that the stock can give each open order, oldest first; the units to
    buy per product are written as a table."""
    t = open_warehouse(spark, root)
    on_hand = stock.effective_stock(t.products, t.inventory, t.inventory_movements)
    rows = freeze(orders.allocate_open_orders(t.order_headers, t.order_items, t.outbound_records,
                                              on_hand))
    versions.publish(spark, run_folder(spark, "allocate_open_orders"), "v1", {
        "purchases": rows.filter(F.col("short") > 0).groupBy("product_id")
        .agg(F.sum("short").alias("quantity"))})
    return rows


def apply_order_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every order after the logged batch status changes and deletions; the next
    orders table and the refused deletions are published together."""
    t = open_warehouse(spark, root)
    result = freeze(orders.apply_order_batches(
        t.order_headers, batch_requests(t.admin_requests, "batch-status", ("orders",)),
        batch_requests(t.admin_requests, "batch-delete", ("orders",)),
        [t.order_items, t.outbound_records, t.tracking]))
    kept = result.filter(F.col("outcome") != "deleted").select(
        F.col("order_id").alias("id"), F.col("status").alias("_status"))
    versions.publish(spark, run_folder(spark, "apply_order_batches"), "v1", {
        "order_headers": t.order_headers.join(kept, "id").withColumn("status", F.col("_status"))
        .select(*t.order_headers.columns),
        "rejects": result.filter(F.col("outcome") == "referenced").select(
            "order_id", "order_number", F.lit("referenced").alias("reject_reason"))})
    return result


# Expected results as DuckDB SQL over the same tables; the tests compare the jobs with them.

ALLOCATE_OPEN_ORDERS_SQL = f"""
WITH sent AS (SELECT order_id, product_id, sum(quantity) AS q FROM outbound_records GROUP BY 1, 2),
asked AS (SELECT order_id, product_id, sum(quantity) AS q FROM order_items GROUP BY 1, 2),
need AS (SELECT h.id AS order_id, h.order_number, h.created_at, a.product_id,
           a.q - coalesce(s.q, 0) AS needed
         FROM order_headers h JOIN asked a ON a.order_id = h.id
         LEFT JOIN sent s ON s.order_id = a.order_id AND s.product_id = a.product_id
         WHERE h.status IN ('pending', 'processing')),
queue AS (SELECT n.*, greatest(coalesce(e.current_stock, 0), 0) AS stock,
            sum(needed) OVER (PARTITION BY n.product_id ORDER BY n.created_at NULLS LAST, n.order_id
                              ROWS UNBOUNDED PRECEDING) AS total
          FROM need n LEFT JOIN ({EFFECTIVE_STOCK_SQL}) e ON e.product_id = n.product_id
          WHERE needed > 0),
given AS (SELECT *, greatest(0, least(needed, stock - total + needed)) AS allocated FROM queue)
SELECT order_id, order_number, product_id, CAST(needed AS BIGINT) AS needed,
  CAST(allocated AS BIGINT) AS allocated, CAST(needed - allocated AS BIGINT) AS short,
  bool_and(needed = allocated) OVER (PARTITION BY order_id) AS order_ready
FROM given
"""

APPLY_ORDER_BATCHES_SQL = """
WITH log AS (SELECT DISTINCT ON (request_id) * FROM admin_requests
             WHERE method = 'POST' AND path IN ('/api/admin/orders/batch-status',
                                                '/api/admin/orders/batch-delete')),
named AS (SELECT ts, request_id, path LIKE '%status' AS sets, json_extract_string(body, '$.status') AS status,
            unnest(CAST(json_extract(body, '$.ids') AS VARCHAR[])) AS order_number
          FROM log WHERE json_valid(body) AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.ids') = 'ARRAY'),
used AS (SELECT order_id FROM order_items UNION SELECT order_id FROM outbound_records
         UNION SELECT order_id FROM tracking),
gone AS (SELECT order_number, min((ts, request_id)) AS at FROM named WHERE NOT sets GROUP BY 1),
o AS (SELECT h.id, h.order_number, h.status, g.at,
        CASE WHEN g.at IS NULL THEN 'kept'
             WHEN EXISTS (SELECT 1 FROM used u WHERE u.order_id = h.id) THEN 'referenced'
             ELSE 'deleted' END AS outcome
      FROM order_headers h LEFT JOIN gone g ON g.order_number = h.order_number),
last AS (SELECT o.id, arg_max(n.status, (n.ts, n.request_id)) AS status
         FROM o JOIN named n ON n.order_number = o.order_number
         WHERE n.sets AND n.status <> '' AND (o.outcome <> 'deleted' OR (n.ts, n.request_id) < o.at)
         GROUP BY 1)
SELECT o.id AS order_id, o.order_number, coalesce(l.status, o.status) AS status,
  l.status IS NOT NULL AS changed, o.outcome
FROM o LEFT JOIN last l ON l.id = o.id
"""
