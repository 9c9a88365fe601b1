"""Reporting jobs over documents and the request log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import reports
from stockyard.plans.common import as_of_col, open_warehouse

FORECAST_START = datetime(2024, 12, 1, tzinfo=timezone.utc)


def daily_document_counts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, shipments and units per day over the whole history."""
    t = open_warehouse(spark, root)
    return reports.daily_document_counts(t.inbound_records, t.outbound_records)


def customer_shipment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shipment totals per customer, merging spellings."""
    t = open_warehouse(spark, root)
    return reports.customer_shipment_summary(t.outbound_records)


def approx_customer_usage_topk(spark: SparkSession, root: str) -> DataFrame:
    """The 50 products shipped most often."""
    t = open_warehouse(spark, root)
    return reports.top_products_by_shipments(t.outbound_records, 50)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct signed-in users per day."""
    t = open_warehouse(spark, root)
    return reports.daily_active_users(t.api_requests)


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of signed-in users under the 30-minute idle timeout."""
    t = open_warehouse(spark, root)
    return reports.sessions(reports.activity_events(t.api_requests))


def request_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Requests per client and 15-minute window against the 300-request limit."""
    t = open_warehouse(spark, root)
    return reports.rate_windows(t.api_requests)


def forecast_demand(spark: SparkSession, root: str, start: datetime = FORECAST_START) -> DataFrame:
    """Units of each product expected to ship in the 31 days from ``start``, for purchasing."""
    t = open_warehouse(spark, root)
    return reports.forecast_demand(t.outbound_records, as_of_col(start))


# Expected results as DuckDB SQL over the same tables; the tests compare the jobs with them.

DAILY_DOCUMENT_COUNTS_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, 1 AS r, 0 AS s,
    CAST(quantity AS BIGINT) AS qi, CAST(0 AS BIGINT) AS qo FROM inbound_records
  UNION ALL
  SELECT CAST(timezone('UTC', created_at) AS DATE), 0, 1, 0, quantity FROM outbound_records)
SELECT day, CAST(sum(r) AS BIGINT) AS receipts, CAST(sum(s) AS BIGINT) AS shipments,
  CAST(coalesce(sum(qi), 0) AS BIGINT) AS units_in, CAST(coalesce(sum(qo), 0) AS BIGINT) AS units_out
FROM d WHERE day IS NOT NULL GROUP BY day
"""

CUSTOMER_SHIPMENT_SUMMARY_SQL = """
SELECT lower(trim(customer, ' ')) AS customer_key, count(*) AS shipments,
  CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS products,
  min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT customer) AS spellings
FROM outbound_records GROUP BY 1
"""

ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (request_id) user_id, ts FROM api_requests WHERE user_id IS NOT NULL),
g AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
        OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE
        THEN 1 ELSE 0 END AS brk FROM e),
s AS (SELECT user_id, ts, sum(brk) OVER (PARTITION BY user_id ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS last_seen,
  max(ts) + INTERVAL 30 MINUTE AS expires_at, count(*) AS events
FROM s GROUP BY user_id, sid
"""

REQUEST_RATE_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT ON (request_id) client_ip, ts FROM api_requests),
w AS (SELECT client_ip, to_timestamp(floor(epoch(ts) / 900) * 900) AS window_start FROM e)
SELECT client_ip, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
  count(*) AS requests, greatest(0, count(*) - 300) AS over_limit
FROM w GROUP BY client_ip, window_start
"""


def supplier_receipt_summary(spark: SparkSession, root: str) -> DataFrame:
    """Receipt totals per supplier, merging spellings."""
    t = open_warehouse(spark, root)
    return reports.supplier_receipt_summary(t.inbound_records)


SUPPLIER_RECEIPT_SUMMARY_SQL = """
SELECT lower(trim(supplier, ' ')) AS supplier_key, count(*) AS receipts,
  CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS products,
  min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT supplier) AS spellings
FROM inbound_records GROUP BY 1
"""
