"""Jobs that trace units, numbers, names and parcels through the documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import tracing, tracking
from stockyard.operators.ordering import freeze
from stockyard.operators.posting import next_ids
from stockyard.plans.common import as_of_col, open_warehouse, run_folder
from stockyard.sources import versions
from stockyard.sources.tables import SCHEMAS


def trace_received_units(spark: SparkSession, root: str) -> DataFrame:
    """Which receipt's units left in which shipment, so that a faulty delivery can be called back."""
    t = open_warehouse(spark, root)
    return tracing.trace_received_units(t.inbound_records, t.outbound_records)


def stock_when_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Each order's products with the stock at the time it was placed, and whether it sufficed."""
    t = open_warehouse(spark, root)
    return tracing.stock_when_ordered(t.order_headers, t.order_items, t.inventory_movements)


def missing_document_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the daily receipt, shipment and order numbers: documents removed or never stored."""
    t = open_warehouse(spark, root)
    tables = {"IN": t.inbound_records, "OUT": t.outbound_records, "ORD": t.order_headers}
    return reduce(DataFrame.unionByName, [
        tracing.missing_numbers(rows.select(tracing.NUMBERED[prefix]), prefix)
        for prefix, rows in tables.items()])


def match_packing_slips(spark: SparkSession, root: str) -> DataFrame:
    """The product that each hand-copied packing slip means; slips without one are put aside."""
    t = open_warehouse(spark, root)
    matched = freeze(tracing.match_names(t.packing_slips, t.products, "product_text"))
    versions.publish(spark, run_folder(spark, "match_packing_slips"), "v1", {
        "unmatched_slips": matched.filter("product_id IS NULL").select(*t.packing_slips.columns)})
    return matched.select("slip_id", "product_id", "distance", "candidates")


def post_carrier_scans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the carriers' faultless scans to the parcel histories and report all faulty events.

    The new updates, the headers that they change and the faults are published
    together.  Posted scans are updates afterwards, so a later run finds them
    repeated and accepts none again.
    """
    out = out or run_folder(spark, "post_carrier_scans")
    t = open_warehouse(spark, root)
    runs = versions.published(spark, out)
    posted = [versions.read_version(spark, out, run, "tracking_updates") for run in runs]
    updates = reduce(DataFrame.unionByName, posted, t.tracking_updates)
    judged = freeze(tracking.judge_events(t.tracking, updates, t.carrier_scans))
    accepted = judged.filter("kind = 'scan' AND fault IS NULL")
    added = next_ids(accepted, updates, [F.col("event_id")], "id").select(
        "id", "tracking_id", "status", "location", F.col("at").alias("update_time"),
        F.lit(None).cast("string").alias("notes"))
    newest = F.max_by(F.struct("status", "location"), F.struct("at", F.col("kind") == "scan", "event_id"))
    shown = (judged.filter("fault IS NULL").join(accepted.select("tracking_id").distinct(), "tracking_id",
                                                 "left_semi")
             .groupBy(F.col("tracking_id").alias("id")).agg(newest.alias("_new")))
    headers = t.tracking.join(shown, "id").withColumns({
        "current_status": F.col("_new.status"), "current_location": F.col("_new.location"),
        "updated_at": as_of_col()}).select(*SCHEMAS["tracking"].fieldNames())
    versions.publish(spark, out, f"run-{len(runs) + 1:06d}", {
        "tracking_updates": added, "tracking": headers, "faults": judged.filter("fault IS NOT NULL")})
    return judged.select("kind", "event_id", "tracking_id", "fault")


# Expected results as DuckDB SQL over the same tables; the tests compare the jobs with them.

TRACE_RECEIVED_UNITS_SQL = """
WITH r AS (SELECT id, product_id, quantity AS q, sum(quantity) OVER (
             PARTITION BY product_id ORDER BY created_at NULLS FIRST, id ROWS UNBOUNDED PRECEDING) AS e
           FROM inbound_records WHERE quantity > 0),
s AS (SELECT id, product_id, quantity AS q, sum(quantity) OVER (
        PARTITION BY product_id ORDER BY created_at NULLS FIRST, id ROWS UNBOUNDED PRECEDING) AS e
      FROM outbound_records WHERE quantity > 0),
both_sides AS (SELECT r.product_id, r.id AS inbound_id, s.id AS outbound_id,
                      least(r.e, s.e) - greatest(r.e - r.q, s.e - s.q) AS units
               FROM r JOIN s ON r.product_id = s.product_id AND r.e > s.e - s.q AND s.e > r.e - r.q),
kept AS (SELECT product_id, id AS inbound_id, NULL AS outbound_id, q - coalesce(
           (SELECT sum(units) FROM both_sides b WHERE b.inbound_id = r.id), 0) AS units FROM r),
short AS (SELECT product_id, NULL AS inbound_id, id AS outbound_id, q - coalesce(
            (SELECT sum(units) FROM both_sides b WHERE b.outbound_id = s.id), 0) AS units FROM s)
SELECT product_id, inbound_id, outbound_id, CAST(units AS BIGINT) AS units FROM (
  SELECT * FROM both_sides UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM short) WHERE units > 0
"""

STOCK_WHEN_ORDERED_SQL = """
WITH w AS (SELECT order_id, product_id, sum(quantity) AS ordered, any_value(h.created_at) AS placed
           FROM order_items i JOIN order_headers h ON h.id = i.order_id GROUP BY order_id, product_id),
c AS (SELECT w.*, CASE WHEN placed IS NOT NULL THEN coalesce((
        SELECT sum(m.qty) FROM inventory_movements m WHERE m.product_id = w.product_id
        AND (m.created_at IS NULL OR m.created_at <= w.placed)), 0) END AS stock_then FROM w)
SELECT order_id, product_id, CAST(ordered AS BIGINT) AS ordered, CAST(stock_then AS BIGINT) AS stock_then,
       stock_then >= ordered AS covered FROM c
"""

MISSING_DOCUMENT_NUMBERS_SQL = """
WITH n AS (SELECT 'IN' AS prefix, inbound_number AS number FROM inbound_records
           UNION ALL SELECT 'OUT', outbound_number FROM outbound_records
           UNION ALL SELECT 'ORD', order_number FROM order_headers),
c AS (SELECT DISTINCT prefix, regexp_extract(number, '([0-9]{8})-', 1) AS day,
             CAST(regexp_extract(number, '-([0-9]+)$', 1) AS BIGINT) AS c
      FROM n WHERE regexp_full_match(number, prefix || '[0-9]{8}-[0-9]{4,9}')),
g AS (SELECT *, lag(c, 1, 0) OVER (PARTITION BY prefix, day ORDER BY c) AS b FROM c WHERE c > 0)
SELECT prefix, day, b + 1 AS first_missing, c - 1 AS last_missing FROM g WHERE c > b + 1
"""

POST_CARRIER_SCANS_SQL = """
WITH e AS (
  SELECT 'update' AS kind, u.id AS event_id, h.id AS parcel, h.created_at AS shipped, status, location,
         update_time AS happened FROM tracking_updates u LEFT JOIN tracking h ON h.id = u.tracking_id
  UNION ALL
  SELECT 'scan', scan_id, h.id, h.created_at, status, location, scanned_at FROM carrier_scans c
  LEFT JOIN (SELECT * FROM tracking QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY id) = 1) h
  ON h.tracking_number = c.tracking_number),
f AS (SELECT *, CASE WHEN parcel IS NULL THEN 'unknown_parcel' WHEN happened IS NULL THEN 'no_time'
        WHEN status IS NULL OR status NOT IN ('已出库', '运输中', '已送达') THEN 'unknown_status'
        WHEN happened < shipped THEN 'before_shipping'
        WHEN row_number() OVER (PARTITION BY parcel, happened, status, location
                                ORDER BY kind DESC, event_id) > 1 THEN 'repeated' END AS fault FROM e),
d AS (SELECT parcel, min(happened) AS delivered FROM f WHERE fault IS NULL AND status = '已送达' GROUP BY parcel)
SELECT kind, event_id, parcel AS tracking_id,
       coalesce(fault, CASE WHEN happened > delivered THEN 'after_delivery' END) AS fault
FROM f LEFT JOIN d USING (parcel)
"""
