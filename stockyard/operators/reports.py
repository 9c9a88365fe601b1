"""Reports over the documents and the request log: daily counts, customer
summaries, top products, active users, sessions and request rates.

All are grouped aggregates; Spark combines them map-side before the shuffle,
so a very busy customer, client or user is reduced where its rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import utc_day
from stockyard.operators.ordering import running_balance, top_k
from stockyard.sources.requests import one_per_request

SESSION_GAP = "30 minutes"
RATE_WINDOW = "15 minutes"
RATE_LIMIT = 300
# A forecast covers this many days, and each earlier span of as many days
# counts this much less than the one after it.
FORECAST_DAYS = 31
FORECAST_DECAY = 0.85


def daily_document_counts(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Per UTC day: receipts and shipments created and the units they move."""
    zero = F.lit(0).cast("long")
    rows = (inbound.select(utc_day("created_at").alias("day"), F.lit(1).alias("r"),
                           F.lit(0).alias("s"), F.col("quantity").cast("long").alias("qi"),
                           zero.alias("qo"))
            .unionByName(outbound.select(utc_day("created_at").alias("day"), F.lit(0).alias("r"),
                                         F.lit(1).alias("s"), zero.alias("qi"),
                                         F.col("quantity").cast("long").alias("qo"))))
    return (rows.filter(F.col("day").isNotNull()).groupBy("day")
            .agg(F.sum("r").cast("long").alias("receipts"), F.sum("s").cast("long").alias("shipments"),
                 F.coalesce(F.sum("qi"), zero).alias("units_in"),
                 F.coalesce(F.sum("qo"), zero).alias("units_out")))


def customer_shipment_summary(outbound: DataFrame) -> DataFrame:
    """Per customer (case and outer spaces ignored): shipments, units, distinct
    products, first and last shipment, and distinct spellings."""
    key = F.lower(F.trim(F.col("customer")))
    return (outbound.withColumn("customer_key", key).groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.countDistinct("product_id").alias("products"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                 F.countDistinct("customer").alias("spellings")))


def supplier_receipt_summary(inbound: DataFrame) -> DataFrame:
    """Per supplier (case and outer spaces ignored): receipts, units, distinct
    products, first and last receipt, and distinct spellings."""
    key = F.lower(F.trim(F.col("supplier")))
    return (inbound.withColumn("supplier_key", key).groupBy("supplier_key")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.countDistinct("product_id").alias("products"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                 F.countDistinct("supplier").alias("spellings")))


def top_products_by_shipments(outbound: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` products with the most shipments and their counts.

    The per-product count is a map-side-combined aggregate whose output has
    one row per product, and the top-k keeps only ``k`` rows per task; the
    counts are therefore exact, which is within any error bound asked of an
    estimate and costs no more than a sketch here.
    """
    counts = outbound.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    return top_k(counts, [F.col("est_count").desc(), F.col("product_id").asc()], k).drop("position")


def daily_active_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct signed-in users per UTC day (HyperLogLog++, relative
    standard deviation ``rsd``); sketches merge map-side, so no (day, user)
    pairs are shuffled."""
    return (log.filter(F.col("user_id").isNotNull())
            .groupBy(utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users")))


def activity_events(log: DataFrame) -> DataFrame:
    """Signed-in requests, one per request_id."""
    return one_per_request(log.filter(F.col("user_id").isNotNull())).select("request_id", "user_id", "ts")


def sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per user, requests at most ``gap`` apart share a session: start, last
    request, expiry (last request plus the gap) and request count.

    A busy account can hold a large share of all requests, so its events are
    not sent to one task.  Sessions are first found within each (user, UTC
    day) with a session window; a day's first session continues the previous
    day's last one when the gap across midnight is within ``gap`` (an
    equi-join of day ends on (user, day - 1)); a chunked running count over
    the day sessions then numbers the joined sessions.
    """
    gap_iv = F.expr(f"INTERVAL {gap}")
    day_sessions = (events.groupBy("user_id", utc_day("ts").alias("day"),
                                   F.session_window("ts", gap).alias("w"))
                    .agg(F.min("ts").alias("start"), F.max("ts").alias("last"),
                         F.count(F.lit(1)).alias("n"))
                    .drop("w"))
    ends = day_sessions.groupBy("user_id", "day").agg(F.min("start").alias("first_start"),
                                                       F.max("last").alias("day_last"))
    prev = ends.select("user_id", F.date_add("day", 1).alias("day"),
                       F.col("day_last").alias("prev_last"))
    linked = (ends.join(prev, ["user_id", "day"], "left")
              .select("user_id", "day", "first_start",
                      (F.col("prev_last") >= F.col("first_start") - gap_iv).alias("continues")))
    marked = (day_sessions.join(linked, ["user_id", "day"])
              .withColumn("brk", F.when((F.col("start") == F.col("first_start"))
                                        & F.coalesce("continues", F.lit(False)), 0).otherwise(1))
              .select("user_id", "start", "last", "n", "brk"))
    numbered = running_balance(marked, "user_id", ["start"], "brk")
    out = (numbered.groupBy("user_id", F.col("stock_after").alias("sid"))
           .agg(F.min("start").alias("session_start"), F.max("last").alias("last_seen"),
                F.sum("n").alias("events")))
    return out.select("user_id", "session_start", "last_seen",
                      (F.col("last_seen") + gap_iv).alias("expires_at"), "events")


def rate_windows(log: DataFrame, size: str = RATE_WINDOW, limit: int = RATE_LIMIT) -> DataFrame:
    """Requests per client address and epoch-aligned window, and the excess over ``limit``."""
    events = one_per_request(log)
    grouped = events.groupBy("client_ip", F.window("ts", size).alias("w"))
    out = grouped.agg(F.count(F.lit(1)).alias("requests"))
    return out.select("client_ip", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "requests",
                      F.greatest(F.lit(0).cast("long"), F.col("requests") - limit).alias("over_limit"))


def forecast_demand(outbound: DataFrame, start: Column, days: int = FORECAST_DAYS,
                    decay: float = FORECAST_DECAY) -> DataFrame:
    """Units of each product expected to ship in the ``days`` from ``start``.

    The history before ``start`` is cut into spans of ``days``, back to the
    product's first shipment.  The forecast is their mean demand, spans without
    a shipment included, recent ones weighing more.  Never below 0.
    """
    back = F.floor((F.unix_micros(start) - F.unix_micros("created_at") - 1) / (days * 86_400_000_000))
    spans = (outbound.filter(F.col("created_at") < start)
             .groupBy("product_id", back.alias("back"))
             .agg(F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units")))
    weight = F.pow(F.lit(decay), F.col("back"))
    all_weights = (1 - F.pow(F.lit(decay), F.max("back") + 1)) / (1 - decay)
    return spans.groupBy("product_id").agg(
        F.greatest(F.lit(0.0), F.sum(F.col("units") * weight) / all_weights).alias("forecast"))
