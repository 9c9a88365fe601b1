"""Listing, detail and suggestion jobs, with the screens' parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import parse_leading_int
from stockyard.operators import listing
from stockyard.plans.common import open_warehouse
from stockyard.sources.requests import path_lookups, query_param

LISTING_PAGE_SIZE = 10


def inbound_listing(spark: SparkSession, root: str) -> DataFrame:
    """Receipts matching 'power', largest quantity first."""
    t = open_warehouse(spark, root)
    return listing.list_inbound(t.inbound_records, t.products, search="power", sort="quantity")


def outbound_listing(spark: SparkSession, root: str) -> DataFrame:
    """Shipments matching 'retail' created in the first half of 2024, newest first."""
    t = open_warehouse(spark, root)
    return listing.list_outbound(t.outbound_records, t.products, search="retail",
                                 start="2024-01-01", end="2024-06-30")


def order_listing(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 (50 rows a page) of processing orders by amount, smallest first."""
    t = open_warehouse(spark, root)
    return listing.order_page(t.order_headers, status="processing", sort="total_amount",
                              descending=False, page=2, page_size=50)


def inbound_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every receipt with its product's name and sku."""
    t = open_warehouse(spark, root)
    return listing.inbound_detail(t.inbound_records, t.products)


def outbound_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment with product, reference, measures and snapshot stock."""
    t = open_warehouse(spark, root)
    return listing.outbound_detail(t.outbound_records, t.products, t.inventory)


def order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its lines nested."""
    t = open_warehouse(spark, root)
    return listing.order_detail(t.order_headers, t.order_items)


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its snapshot stock."""
    t = open_warehouse(spark, root)
    return listing.product_detail(t.products, t.inventory)


def recent_receipts(spark: SparkSession, root: str) -> DataFrame:
    """The 200 newest receipts from suppliers matching ' Trading '."""
    t = open_warehouse(spark, root)
    return listing.recent_receipts(t.inbound_records, t.products, " Trading ", k=200)


def customer_product_usage(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per product to customers matching 'retail'."""
    t = open_warehouse(spark, root)
    return listing.customer_product_usage(t.outbound_records, "retail")


def suggest_products(spark: SparkSession, root: str) -> DataFrame:
    """In-stock products matching 'power', ranked by use in 'retail' customers' shipments."""
    t = open_warehouse(spark, root)
    return listing.suggest_products(t.products, t.inventory, t.inventory_movements,
                                    t.outbound_records, search="power", customer="retail",
                                    in_stock_only=True, k=100)


def listing_page_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clamped page, totals and neighbouring pages of every paged inventory request."""
    t = open_warehouse(spark, root)
    log = t.api_requests
    pages = (log.filter((F.col("method") == "GET")
                        & F.col("path").startswith("/api/admin/inventory?"))
             .select(query_param(F.col("path"), "page").alias("page_param"))
             .filter(F.col("page_param").isNotNull()).distinct())
    total = t.products.agg(F.count(F.lit(1)).alias("total"))
    page = F.greatest(F.lit(1), parse_leading_int("page_param"))
    rows = pages.crossJoin(total).withColumn("page", page.cast("int"))  # one-row side
    return rows.select("page_param", "page", "total",
                       *listing.page_summary(F.col("total"), F.col("page"), LISTING_PAGE_SIZE))


def extract_measures(spark: SparkSession, root: str) -> DataFrame:
    """Pieces, total weight and total volume read out of every shipment's notes."""
    t = open_warehouse(spark, root)
    return listing.with_measures(t.outbound_records.select("id", "notes")).select(
        "id", "pieces", "total_weight", "total_volume")


def extract_inbound_ref(spark: SparkSession, root: str) -> DataFrame:
    """The first receipt reference tag in every shipment's notes."""
    t = open_warehouse(spark, root)
    return listing.with_measures(t.outbound_records.select("id", "notes")).select(
        "id", "inbound_ref")


def answer_detail_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every logged receipt, shipment and product detail lookup."""
    t = open_warehouse(spark, root)
    log = t.api_requests
    lookups = (path_lookups(log, "/api/admin/inbound/", "inbound")
               .unionByName(path_lookups(log, "/api/admin/outbound/", "outbound"))
               .unionByName(path_lookups(log, "/api/admin/inventory/", "product")))
    return listing.answer_detail_lookups(lookups, t.inbound_records, t.outbound_records,
                                         t.products, t.inventory)


# Expected results as DuckDB SQL over the same tables; the tests compare the jobs with them.

_MEASURE_COLUMNS = r"""
  TRY_CAST(NULLIF(regexp_extract(o.notes, '^(?s:(?:[^件]|件[^数]|件数[^:])*)件数:(\d+)', 1), '') AS INTEGER) AS pieces,
  TRY_CAST(NULLIF(regexp_extract(o.notes, '^(?s:.*?)总重量:(\d+(?:\.\d+)?)[kK][gG]', 1), '') AS DOUBLE) AS total_weight,
  TRY_CAST(NULLIF(regexp_extract(o.notes, '^(?s:.*?)总体积:(\d+(?:\.\d+)?)[mM]3', 1), '') AS DOUBLE) AS total_volume"""

_MEASURES = _MEASURE_COLUMNS + r""",
  NULLIF(regexp_extract(o.notes, '(?i)\[ref:([^\]]*)\]', 1), '') AS inbound_ref"""

INBOUND_LISTING_SQL = """
SELECT i.inbound_number, i.supplier, i.quantity, i.created_at, i.status, p.name AS product_name,
  p.sku, row_number() OVER (ORDER BY i.quantity DESC NULLS LAST, i.id DESC) AS position
FROM inbound_records i LEFT JOIN products p ON p.id = i.product_id
WHERE contains(lower(i.inbound_number), 'power') OR contains(lower(i.supplier), 'power')
   OR contains(lower(p.name), 'power') OR contains(lower(p.sku), 'power')
"""

OUTBOUND_LISTING_SQL = f"""
SELECT o.outbound_number, o.customer, o.quantity, o.created_at, o.status, p.name AS product_name,
  p.sku, o.notes, {_MEASURES},
  row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS position
FROM outbound_records o LEFT JOIN products p ON p.id = o.product_id
WHERE (contains(lower(o.outbound_number), 'retail') OR contains(lower(o.customer), 'retail')
       OR contains(lower(p.name), 'retail'))
  AND o.created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND o.created_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
"""

ORDER_LISTING_SQL = """
SELECT * FROM (
  SELECT order_number, customer_name, total_weight, total_amount, service_type, status,
    created_at, row_number() OVER (ORDER BY total_amount ASC NULLS FIRST, id ASC) AS position
  FROM order_headers WHERE status = 'processing')
WHERE position BETWEEN 51 AND 100
"""

EXTRACT_MEASURES_SQL = f"""
SELECT o.id, {_MEASURE_COLUMNS}
FROM outbound_records o
"""

EXTRACT_INBOUND_REF_SQL = r"""
SELECT o.id, NULLIF(regexp_extract(o.notes, '(?i)\[ref:([^\]]*)\]', 1), '') AS inbound_ref
FROM outbound_records o
"""

INBOUND_DETAIL_SQL = """
SELECT i.*, p.name AS product_name, p.sku
FROM inbound_records i LEFT JOIN products p ON p.id = i.product_id
"""

_SNAP = """(SELECT product_id, current_stock, reserved_stock, available_stock, last_updated
   FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS rn FROM inventory)
   WHERE rn = 1)"""

OUTBOUND_DETAIL_SQL = f"""
SELECT o.id, o.outbound_number, o.customer, o.product_id, o.quantity, o.destination, o.status,
  o.created_at, o.notes, p.name AS product_name, p.sku,
  NULLIF(regexp_extract(o.notes, '(?i)\\[ref:([^\\]]*)\\]', 1), '') AS inbound_ref,
  TRY_CAST(NULLIF(regexp_extract(o.notes, '^(?s:(?:[^件]|件[^数]|件数[^:])*)件数:(\\d+)', 1), '') AS INTEGER) AS pieces,
  TRY_CAST(NULLIF(regexp_extract(o.notes, '^(?s:.*?)总重量:(\\d+(?:\\.\\d+)?)[kK][gG]', 1), '') AS DOUBLE) AS total_weight,
  TRY_CAST(NULLIF(regexp_extract(o.notes, '^(?s:.*?)总体积:(\\d+(?:\\.\\d+)?)[mM]3', 1), '') AS DOUBLE) AS total_volume,
  s.current_stock AS remaining
FROM outbound_records o LEFT JOIN products p ON p.id = o.product_id
LEFT JOIN {_SNAP} s ON s.product_id = o.product_id
"""

PRODUCT_DETAIL_SQL = f"""
SELECT p.*, s.current_stock, s.reserved_stock, s.available_stock, s.last_updated
FROM products p LEFT JOIN {_SNAP} s ON s.product_id = p.id
"""

RECENT_RECEIPTS_SQL = """
SELECT * FROM (
  SELECT i.inbound_number, i.supplier, i.quantity, i.created_at, i.product_id,
    p.name AS product_name, p.sku, p.category,
    row_number() OVER (ORDER BY i.created_at DESC NULLS LAST, i.id DESC) AS position
  FROM inbound_records i LEFT JOIN products p ON p.id = i.product_id
  WHERE contains(lower(i.supplier), 'trading'))
WHERE position <= 200
"""

CUSTOMER_PRODUCT_USAGE_SQL = """
SELECT product_id, count(*) AS used_cnt FROM outbound_records
WHERE contains(lower(customer), 'retail') GROUP BY product_id
"""

LISTING_PAGE_SUMMARY_SQL = """
WITH params AS (
  SELECT DISTINCT regexp_extract(path, '[?&]page=([^&#]*)', 1) AS page_param
  FROM api_requests
  WHERE method = 'GET' AND starts_with(path, '/api/admin/inventory?')
    AND regexp_matches(path, '[?&]page=')),
tot AS (SELECT count(*) AS total FROM products),
p AS (
  SELECT page_param,
    CAST(greatest(1, coalesce(TRY_CAST(NULLIF(regexp_extract(page_param, '^ *([+-]?\\d+)', 1), '')
                                        AS INTEGER), 0)) AS INTEGER) AS page,
    total, greatest(1, CAST(ceil(total / 10.0) AS BIGINT)) AS pages
  FROM params, tot)
SELECT page_param, page, total, pages, CAST(greatest(1, page - 1) AS BIGINT) AS prev_page,
  CAST(least(pages, page + 1) AS BIGINT) AS next_page
FROM p
"""

ANSWER_DETAIL_LOOKUPS_SQL = f"""
WITH keys AS (
  SELECT DISTINCT
    CASE regexp_extract(path, '^/api/admin/(inbound|outbound|inventory)/', 1)
      WHEN 'inventory' THEN 'product' ELSE regexp_extract(path, '^/api/admin/(inbound|outbound|inventory)/', 1)
    END AS kind,
    url_decode(regexp_extract(path, '^/api/admin/(?:inbound|outbound|inventory)/([^/?#]+)$', 1)) AS lookup_key
  FROM api_requests
  WHERE method = 'GET' AND regexp_matches(path, '^/api/admin/(inbound|outbound|inventory)/[^/?#]+$')),
docs AS (
  SELECT 'inbound' AS kind, inbound_number AS number, id AS doc, product_id, quantity FROM inbound_records
  UNION ALL SELECT 'outbound', outbound_number, id, product_id, quantity FROM outbound_records
  UNION ALL SELECT 'product', sku, id, id, CAST(NULL AS INTEGER) FROM products),
hit AS (
  SELECT k.kind, k.lookup_key, arg_min({{'p': d.product_id, 'q': d.quantity}}, d.doc) AS v
  FROM keys k JOIN docs d ON d.kind = k.kind AND d.number = k.lookup_key GROUP BY 1, 2)
SELECT k.kind, k.lookup_key, h.v IS NOT NULL AS found, h.v.p AS product_id, h.v.q AS quantity,
  p.sku, p.name AS product_name,
  CASE WHEN k.kind IN ('outbound', 'product') THEN s.current_stock END AS stock
FROM keys k LEFT JOIN hit h ON h.kind = k.kind AND h.lookup_key = k.lookup_key
LEFT JOIN products p ON p.id = h.v.p
LEFT JOIN {_SNAP} s ON s.product_id = h.v.p
"""

SUGGEST_PRODUCTS_SQL = """
WITH led AS (SELECT product_id, CAST(sum(qty) AS BIGINT) AS qty FROM inventory_movements
             GROUP BY product_id),
snap AS (SELECT product_id, current_stock FROM (
           SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS rn FROM inventory)
         WHERE rn = 1),
usage AS (SELECT product_id, count(*) AS used_cnt FROM outbound_records
          WHERE contains(lower(customer), 'retail') GROUP BY product_id),
cands AS (
  SELECT p.id, p.sku, p.name, p.category,
    CASE WHEN led.product_id IS NOT NULL THEN led.qty
         WHEN snap.product_id IS NOT NULL THEN CAST(coalesce(snap.current_stock, 0) AS BIGINT)
         ELSE 0 END AS current_stock,
    coalesce(u.used_cnt, 0) AS used_cnt
  FROM products p LEFT JOIN led ON led.product_id = p.id LEFT JOIN snap ON snap.product_id = p.id
  LEFT JOIN usage u ON u.product_id = p.id
  WHERE contains(lower(p.name), 'power') OR contains(lower(p.sku), 'power'))
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY used_cnt DESC, name COLLATE "binary" ASC NULLS LAST, id ASC)
    AS position FROM cands WHERE current_stock > 0)
WHERE position <= 100
"""

ORDER_DETAIL_SQL = """
SELECT o.id, o.order_number, o.customer_name, o.service_type, o.status, o.total_amount,
  o.created_at,
  coalesce(i.items, []) AS items, CAST(coalesce(len(i.items), 0) AS INTEGER) AS n_items
FROM order_headers o LEFT JOIN (
  SELECT order_id, list({'id': id, 'product_id': product_id, 'quantity': quantity,
                         'unit_price': unit_price, 'total_price': total_price} ORDER BY id) AS items
  FROM order_items GROUP BY order_id) i ON i.order_id = o.id
"""
