"""Customer orders: what the stock can fill, and batch actions on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.ordering import running_balance

OPEN_STATUSES = ["pending", "processing"]


def allocate_open_orders(headers: DataFrame, items: DataFrame, shipments: DataFrame,
                         stock: DataFrame) -> DataFrame:
    """Units of ``stock`` (product_id, current_stock) that each open order gets, oldest first.

    An order needs its lines' units less those already shipped for it.  The
    oldest orders take what is left, so an order may be served in part: with a
    running total of needed units, a row gets the stock that its predecessors
    leave, up to its need.
    """
    pair = ["order_id", "product_id"]
    open_ = headers.filter(F.col("status").isin(OPEN_STATUSES)).select(
        F.col("id").alias("order_id"), "order_number", "created_at")
    asked = items.groupBy(*pair).agg(F.sum(F.col("quantity").cast("long")).alias("_asked"))
    sent = (shipments.filter(F.col("order_id").isNotNull()).groupBy(*pair)
            .agg(F.sum(F.col("quantity").cast("long")).alias("_sent")))
    needed = (asked.join(open_, "order_id").join(sent, pair, "left")
              .withColumn("needed", F.col("_asked") - F.coalesce("_sent", F.lit(0)))
              .filter(F.col("needed") > 0)
              .select(*pair, "order_number", "created_at", "needed"))
    order = [F.col("created_at").asc_nulls_last(), F.col("order_id").asc()]
    queued = running_balance(needed, "product_id", order, "needed").join(
        stock.select("product_id", "current_stock"), "product_id", "left")
    left = (F.greatest(F.coalesce("current_stock", F.lit(0)), F.lit(0))
            - (F.col("stock_after") - F.col("needed")))
    rows = (queued.withColumn("allocated", F.greatest(F.lit(0), F.least("needed", left)))
            .withColumn("short", F.col("needed") - F.col("allocated")))
    ready = rows.groupBy("order_id").agg((F.max("short") == 0).alias("order_ready"))
    return rows.join(ready, "order_id").select(
        "order_id", "order_number", "product_id", "needed", "allocated", "short", "order_ready")


def apply_order_batches(headers: DataFrame, statuses: DataFrame, deletions: DataFrame,
                        referring: list[DataFrame]) -> DataFrame:
    """Every order after the batch requests, in (ts, request_id) order.

    ``statuses`` and ``deletions`` hold batch requests with their order numbers
    in ``ids``.  A deletion removes an order unless a row of the ``referring``
    tables has its id as order_id.  Requests after the removal do not count.
    """
    at = F.struct("ts", "request_id")
    number = F.explode("ids").alias("order_number")
    named = (deletions.select(number, at.alias("_at")).groupBy("order_number")
             .agg(F.min("_at").alias("_named")))
    used = reduce(DataFrame.unionByName, [r.select("order_id") for r in referring]).filter(
        F.col("order_id").isNotNull()).distinct().withColumn("_used", F.lit(True))
    orders = (headers.select(F.col("id").alias("order_id"), "order_number", "status")
              .join(named, "order_number", "left").join(used, "order_id", "left")
              .withColumn("outcome", F.when(F.col("_named").isNull(), "kept")
                          .when(F.col("_used"), "referenced").otherwise("deleted")))
    set_ = (statuses.filter(F.col("status") != "")
            .select(number, at.alias("_at"), F.col("status").alias("_set")))
    last = (orders.select("order_id", "order_number", "outcome", "_named").join(set_, "order_number")
            .filter((F.col("outcome") != "deleted") | (F.col("_at") < F.col("_named")))
            .groupBy("order_id").agg(F.max_by("_set", "_at").alias("_set")))
    return orders.join(last, "order_id", "left").select(
        "order_id", "order_number", F.coalesce("_set", "status").alias("status"),
        F.col("_set").isNotNull().alias("changed"), "outcome")
