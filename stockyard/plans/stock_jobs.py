"""Stock jobs: listings, balances, drift and stock over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import stock
from stockyard.operators.ordering import freeze
from stockyard.plans.common import as_of_col, open_warehouse, run_folder
from stockyard.sources import versions


def inventory_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its effective stock and stock class, newest product first."""
    t = open_warehouse(spark, root)
    return stock.inventory_listing(t.products, t.inventory, t.inventory_movements, as_of_col())


def effective_stock(spark: SparkSession, root: str) -> DataFrame:
    """Current, available and reserved stock per product, and which source gave it."""
    t = open_warehouse(spark, root)
    return stock.effective_stock(t.products, t.inventory, t.inventory_movements)


def classify_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock class of every product's snapshot stock against its safety stock."""
    t = open_warehouse(spark, root)
    return stock.snapshot_classes(t.products, t.inventory)


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products that are low or out of stock, with their shortfall."""
    t = open_warehouse(spark, root)
    return stock.low_stock_alerts(
        stock.inventory_rows(t.products, t.inventory, t.inventory_movements, as_of_col()))


def ledger_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each product's stock as the sum of its ledger movements."""
    t = open_warehouse(spark, root)
    return stock.ledger_balance(t.products, t.inventory_movements)


def reconcile_stock(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot against ledger per product, with a drift flag."""
    t = open_warehouse(spark, root)
    return stock.reconcile_stock(t.products, t.inventory, t.inventory_movements)


def running_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock after each ledger movement, raw and floored at zero."""
    t = open_warehouse(spark, root)
    return stock.running_stock(t.inventory_movements)


def daily_closing_stock(spark: SparkSession, root: str) -> DataFrame:
    """Each product's ledger stock at the end of every day it moved."""
    t = open_warehouse(spark, root)
    return stock.daily_closing_stock(t.inventory_movements)


def opening_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Opening adjustments for snapshot stock the ledger does not show,
    appended to the ledger with fresh ids."""
    from stockyard.operators.posting import next_ids
    from stockyard.sources.tables import SCHEMAS

    t = open_warehouse(spark, root)
    rows = freeze(stock.opening_stock_movements(t.products, t.inventory, t.inventory_movements,
                                                as_of_col()))
    appended = next_ids(rows, t.inventory_movements, [F.col("product_id")], name="id")
    versions.publish(spark, run_folder(spark, "opening_stock_movements"), "v1", {
        "inventory_movements": appended.select(*SCHEMAS["inventory_movements"].fieldNames())})
    return rows


def refresh_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot brought up to date with later ledger movements, floored at
    zero, written as the next snapshot table with one row per product."""
    t = open_warehouse(spark, root)
    fresh = freeze(stock.apply_stock_deltas(t.inventory, t.inventory_movements, as_of_col(),
                                            only_after_last_update=True))
    versions.publish(spark, run_folder(spark, "refresh_stock_snapshot"), "v1",
                     {"inventory": stock.snapshot_version(t.inventory, fresh)})
    return fresh.drop("snapshot_id")


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's one-row summary at the reporting instant."""
    t = open_warehouse(spark, root)
    return stock.dashboard_stats(t.inventory, t.inbound_records, t.outbound_records,
                                 t.order_headers, as_of_col())


def fifo_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """What the stock on hand cost per product, the oldest received units shipped first."""
    t = open_warehouse(spark, root)
    return stock.fifo_stock_value(t.inbound_records, t.outbound_records)


# Expected results as DuckDB SQL over the same tables (registered as views
# under their names); the tests compare the jobs with them.

_SNAPSHOT_CTE = """
snap AS (
  SELECT product_id, current_stock, available_stock, reserved_stock, last_updated, n_rows
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS rn,
               count(*) OVER (PARTITION BY product_id) AS n_rows
        FROM inventory WHERE product_id IS NOT NULL) WHERE rn = 1),
led AS (
  SELECT product_id, CAST(sum(qty) AS BIGINT) AS qty, count(*) AS n FROM inventory_movements
  GROUP BY product_id)"""

EFFECTIVE_STOCK_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT p.id AS product_id,
  CASE WHEN led.n > 0 THEN led.qty WHEN snap.product_id IS NOT NULL
       THEN CAST(coalesce(snap.current_stock, 0) AS BIGINT) ELSE 0 END AS current_stock,
  CASE WHEN led.n > 0 THEN led.qty WHEN snap.product_id IS NOT NULL
       THEN CAST(coalesce(snap.available_stock, 0) AS BIGINT) ELSE 0 END AS available_stock,
  CAST(coalesce(snap.reserved_stock, 0) AS BIGINT) AS reserved_stock,
  CASE WHEN led.n > 0 THEN 'ledger' WHEN snap.product_id IS NOT NULL THEN 'snapshot'
       ELSE 'none' END AS source
FROM products p LEFT JOIN snap ON snap.product_id = p.id LEFT JOIN led ON led.product_id = p.id
"""

INVENTORY_LISTING_SQL = f"""
WITH eff AS ({EFFECTIVE_STOCK_SQL})
SELECT p.sku, p.name, p.category, p.safety_stock, e.current_stock, e.available_stock,
  e.reserved_stock, TIMESTAMPTZ '2024-12-31 12:00:00+00' AS last_updated,
  CASE WHEN e.current_stock > p.safety_stock THEN 'in-stock'
       WHEN e.current_stock > 0 THEN 'low-stock' ELSE 'out-of-stock' END AS stock_status,
  row_number() OVER (ORDER BY p.created_at DESC NULLS LAST, p.id DESC) AS position
FROM products p JOIN eff e ON e.product_id = p.id
"""

LOW_STOCK_ALERTS_SQL = f"""
SELECT sku, name, category, current_stock, safety_stock, stock_status,
  CAST(safety_stock AS BIGINT) - current_stock AS shortfall
FROM ({INVENTORY_LISTING_SQL}) WHERE stock_status IN ('low-stock', 'out-of-stock')
"""

CLASSIFY_STOCK_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT p.id AS product_id, snap.current_stock AS stock, p.safety_stock,
  CASE WHEN snap.current_stock > p.safety_stock THEN 'in-stock'
       WHEN snap.current_stock > 0 THEN 'low-stock' ELSE 'out-of-stock' END AS stock_status
FROM products p LEFT JOIN snap ON snap.product_id = p.id
"""

LEDGER_BALANCE_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT p.id AS product_id, p.sku, p.name, coalesce(led.qty, 0) AS calc_current_stock
FROM products p LEFT JOIN led ON led.product_id = p.id
"""

RECONCILE_STOCK_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT p.id AS product_id, CAST(snap.current_stock AS BIGINT) AS snapshot_stock,
  coalesce(snap.n_rows, 0) AS snapshot_rows, coalesce(led.qty, 0) AS ledger_stock,
  coalesce(led.qty, 0) - coalesce(snap.current_stock, 0) AS diff,
  (coalesce(led.qty, 0) - coalesce(snap.current_stock, 0)) <> 0 OR coalesce(snap.n_rows, 0) <> 1
    AS drift
FROM products p LEFT JOIN snap ON snap.product_id = p.id LEFT JOIN led ON led.product_id = p.id
"""

RUNNING_STOCK_SQL = """
WITH RECURSIVE ordered AS (
  SELECT id, product_id, qty,
    row_number() OVER (PARTITION BY product_id ORDER BY created_at NULLS FIRST, id) AS rn
  FROM inventory_movements),
walk AS (
  SELECT id, product_id, qty, rn, CAST(qty AS BIGINT) AS stock_after,
    CAST(greatest(0, qty) AS BIGINT) AS floored_after
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.id, o.product_id, o.qty, o.rn, w.stock_after + o.qty,
    greatest(0, w.floored_after + o.qty)
  FROM walk w JOIN ordered o ON o.product_id = w.product_id AND o.rn = w.rn + 1)
SELECT id, product_id, qty, stock_after, floored_after FROM walk
"""

DAILY_CLOSING_STOCK_SQL = """
SELECT product_id, day, net, moves,
  CAST(sum(net) OVER (PARTITION BY product_id ORDER BY day) AS BIGINT) AS closing
FROM (SELECT product_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
        CAST(sum(qty) AS BIGINT) AS net, count(*) AS moves
      FROM inventory_movements WHERE created_at IS NOT NULL GROUP BY 1, 2)
"""

OPENING_STOCK_MOVEMENTS_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT p.id AS product_id, snap.current_stock AS qty, 'adjust' AS source_type,
  CAST(NULL AS BIGINT) AS source_id, 'adjust' AS note, CAST(0 AS BIGINT) AS change_seq,
  coalesce(snap.last_updated, TIMESTAMPTZ '2024-12-31 12:00:00+00') AS created_at
FROM products p JOIN snap ON snap.product_id = p.id
WHERE p.id NOT IN (SELECT product_id FROM inventory_movements WHERE product_id IS NOT NULL)
  AND snap.current_stock IS NOT NULL AND snap.current_stock <> 0
"""

REFRESH_STOCK_SNAPSHOT_SQL = f"""
WITH RECURSIVE {_SNAPSHOT_CTE},
pending AS (
  SELECT m.product_id, m.qty,
    row_number() OVER (PARTITION BY m.product_id ORDER BY m.created_at NULLS FIRST, m.id) AS rn
  FROM inventory_movements m LEFT JOIN snap s ON s.product_id = m.product_id
  WHERE s.last_updated IS NULL OR m.created_at > s.last_updated),
walk AS (
  SELECT p.product_id, p.rn,
    greatest(0, coalesce(s.current_stock, 0) + p.qty)::BIGINT AS cur,
    greatest(0, coalesce(s.available_stock, 0) + p.qty)::BIGINT AS avail
  FROM pending p LEFT JOIN snap s ON s.product_id = p.product_id WHERE p.rn = 1
  UNION ALL
  SELECT w.product_id, p.rn, greatest(0, w.cur + p.qty), greatest(0, w.avail + p.qty)
  FROM walk w JOIN pending p ON p.product_id = w.product_id AND p.rn = w.rn + 1),
last AS (SELECT product_id, arg_max(cur, rn) AS cur, arg_max(avail, rn) AS avail
         FROM walk GROUP BY product_id),
keys AS (SELECT product_id FROM snap UNION SELECT product_id FROM last)
SELECT k.product_id,
  coalesce(l.cur, coalesce(s.current_stock, 0))::BIGINT AS current_stock,
  coalesce(l.avail, coalesce(s.available_stock, 0))::BIGINT AS available_stock,
  coalesce(s.reserved_stock, 0)::BIGINT AS reserved_stock,
  CASE WHEN l.product_id IS NOT NULL THEN TIMESTAMPTZ '2024-12-31 12:00:00+00'
       ELSE s.last_updated END AS last_updated
FROM keys k LEFT JOIN snap s ON s.product_id = k.product_id
LEFT JOIN last l ON l.product_id = k.product_id
"""

DASHBOARD_STATS_SQL = """
SELECT
  (SELECT coalesce(CAST(sum(current_stock) AS BIGINT), 0) FROM inventory) AS total_stock,
  (SELECT count(*) FROM inbound_records
   WHERE CAST(timezone('UTC', created_at) AS DATE) = DATE '2024-12-31') AS inbound_today,
  (SELECT count(*) FROM outbound_records
   WHERE CAST(timezone('UTC', created_at) AS DATE) = DATE '2024-12-31') AS outbound_today,
  (SELECT count(*) FROM order_headers WHERE status IN ('processing', 'shipped'))
    AS orders_in_transit
"""


def stock_movement_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly received, shipped, corrected and closing stock per product."""
    t = open_warehouse(spark, root)
    return stock.stock_movement_history(t.inventory_movements)


def slow_moving_stock(spark: SparkSession, root: str) -> DataFrame:
    """In-stock products without a shipment in the 90 days before the reporting instant."""
    t = open_warehouse(spark, root)
    return stock.slow_moving_stock(t.products, t.inventory, t.inventory_movements,
                                   t.outbound_records, as_of_col(), 90)


STOCK_MOVEMENT_HISTORY_SQL = """
SELECT product_id, month, received, shipped, corrections, net, moves,
  CAST(sum(net) OVER (PARTITION BY product_id ORDER BY month) AS BIGINT) AS closing
FROM (
  SELECT product_id, CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE)
      AS month,
    CAST(coalesce(sum(qty) FILTER (WHERE coalesce(note, '') = 'auto' AND source_type = 'inbound'), 0)
      AS BIGINT) AS received,
    CAST(coalesce(-sum(qty) FILTER (WHERE coalesce(note, '') = 'auto' AND source_type = 'outbound'), 0)
      AS BIGINT) AS shipped,
    CAST(coalesce(sum(qty) FILTER (WHERE NOT (coalesce(note, '') = 'auto'
                                    AND source_type IN ('inbound', 'outbound'))), 0) AS BIGINT)
      AS corrections,
    CAST(coalesce(sum(qty), 0) AS BIGINT) AS net, count(*) AS moves
  FROM inventory_movements WHERE created_at IS NOT NULL GROUP BY 1, 2)
"""

SLOW_MOVING_STOCK_SQL = f"""
WITH eff AS ({EFFECTIVE_STOCK_SQL}),
last AS (SELECT product_id, max(created_at) AS last_shipped_at FROM outbound_records
         GROUP BY product_id)
SELECT e.product_id, p.sku, p.name, p.category, e.current_stock, l.last_shipped_at,
  CAST(DATE '2024-12-31' - CAST(timezone('UTC', l.last_shipped_at) AS DATE) AS INTEGER)
    AS days_since_shipment
FROM eff e JOIN products p ON p.id = e.product_id
LEFT JOIN last l ON l.product_id = e.product_id
WHERE e.current_stock > 0 AND (l.last_shipped_at IS NULL
  OR l.last_shipped_at < TIMESTAMPTZ '2024-12-31 12:00:00+00' - INTERVAL 90 DAY)
"""

FIFO_STOCK_VALUE_SQL = """
WITH received AS (
  SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY created_at NULLS FIRST, id
                                ROWS UNBOUNDED PRECEDING) AS total
  FROM inbound_records WHERE quantity > 0),
shipped AS (SELECT product_id, sum(quantity) AS q FROM outbound_records WHERE quantity > 0 GROUP BY 1),
rest AS (SELECT r.*, coalesce(s.q, 0) AS shipped,
           greatest(0, least(r.quantity, r.total - coalesce(s.q, 0))) AS rest
         FROM received r LEFT JOIN shipped s ON s.product_id = r.product_id)
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS received, CAST(max(shipped) AS BIGINT) AS shipped,
  CAST(sum(rest) AS BIGINT) AS on_hand, coalesce(sum(rest * unit_price), 0.0) AS stock_value,
  CAST(coalesce(sum(rest) FILTER (unit_price IS NULL), 0) AS BIGINT) AS unpriced_units
FROM rest GROUP BY product_id
"""
