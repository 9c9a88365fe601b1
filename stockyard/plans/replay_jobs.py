"""Replays of logged admin listing and product-suggestion requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import classify_stock
from stockyard.operators import listing, replay
from stockyard.operators.ordering import freeze
from stockyard.operators.search import match_terms
from stockyard.operators.stock import effective_stock
from stockyard.plans.common import as_of_col, open_warehouse
from stockyard.sources.requests import one_per_request, query_param


def _listing_sources(t) -> dict:
    """Per listing: rows, searched columns, sortable fields, key column and the
    columns the screen shows."""
    prods = t.products
    eff = effective_stock(prods, t.inventory, t.inventory_movements).withColumnRenamed("product_id", "_p")
    inventory = (prods.join(eff, prods["id"] == eff["_p"], "left").drop("_p")
                 .withColumn("last_updated", as_of_col())
                 .withColumn("stock_status", classify_stock("current_stock", "safety_stock")))
    inbound = listing.inbound_rows(t.inbound_records, t.products)
    outbound = listing.outbound_rows(t.outbound_records, t.products)
    return {
        "inventory": (inventory, ["name", "sku", "description"], listing.INVENTORY_SORTS, "sku",
                      ["sku", "name", "category", "safety_stock", "current_stock",
                       "available_stock", "reserved_stock", "last_updated", "stock_status"]),
        "inbound": (inbound, ["inbound_number", "supplier", "product_name", "sku"],
                    listing.INBOUND_SORTS, "inbound_number",
                    ["inbound_number", "supplier", "quantity", "created_at", "status",
                     "product_name", "sku"]),
        "outbound": (outbound, ["outbound_number", "customer", "product_name"],
                     listing.OUTBOUND_SORTS, "outbound_number",
                     ["outbound_number", "customer", "quantity", "created_at", "status",
                      "product_name", "sku", "notes", *listing.measures()]),
        "orders": (t.order_headers, ["order_number", "customer_name", "customer_phone",
                                     "customer_address"], listing.ORDER_SORTS, "order_number",
                   listing.ORDER_COLUMNS),
    }


def replay_listing_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged admin listing request answered with its own search, sort and
    page: one row per distinct request and row shown, with the row as JSON."""
    t = open_warehouse(spark, root)
    sources = _listing_sources(t)
    # The distinct requests are few next to the log; freeze them so the log
    # is parsed once for every listing and variant.
    requests = freeze(replay.listing_requests(t.api_requests, list(sources)))
    out = None
    for name, (rows, columns, allowed, key, shown) in sources.items():
        pages = replay.replay_pages(requests.filter(F.col("listing") == name), rows, columns,
                                    allowed, "created_at", key, shown)
        if pages is not None:
            out = pages if out is None else out.unionByName(pages)
    return out


def replay_product_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Every logged product suggestion request answered with up to 100 products.

    Products match the request's search term and are ranked by how many shipments
    of its customer used them.  Requests with equal parameters are answered once.
    """
    t = open_warehouse(spark, root)
    log = one_per_request(t.api_requests.filter(
        (F.col("method") == "GET") & F.col("path").rlike(r"^/api/admin/products(\?|$)")))

    def term(name: str) -> Column:
        return F.lower(F.coalesce(replay.form_decode(query_param(F.col("path"), name)), F.lit("")))

    requests = freeze(log.select(
        "request_id", term("search").alias("search"), term("customer").alias("customer"),
        (term("inStock") == "1").alias("in_stock_only")))
    asked = requests.select("search", "customer", "in_stock_only").distinct()
    stock = effective_stock(t.products, t.inventory, t.inventory_movements).select(
        F.col("product_id").alias("id"), "current_stock")
    rows = freeze(t.products.select("id", "sku", "name", "category").join(stock, "id", "left"))
    found = match_terms(rows, "id", ["name", "sku"], asked.select(F.col("search").alias("term")))
    found = found.unionByName(rows.select("id", F.lit("").alias("term"))).withColumnRenamed(
        "term", "search")
    shipped = t.outbound_records.groupBy("customer", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    names = shipped.select("customer").distinct()
    used = (match_terms(names, "customer", ["customer"], asked.select(F.col("customer").alias("term")))
            .join(shipped, "customer").groupBy(F.col("term").alias("customer"),
                                               F.col("product_id").alias("id"))
            .agg(F.sum("_n").alias("used_cnt")))
    cands = (asked.join(found, "search").join(rows, "id")
             .filter(~F.col("in_stock_only") | (F.col("current_stock") > 0))
             .join(used, ["customer", "id"], "left").fillna(0, ["used_cnt"]))
    keys = ["search", "customer", "in_stock_only"]
    w = Window.partitionBy(*keys).orderBy(F.col("used_cnt").desc(), F.col("name").asc_nulls_last(), "id")
    ranked = cands.withColumn("position", F.row_number().over(w).cast("long")).filter("position <= 100")
    return requests.join(ranked, keys).select(
        "request_id", "position", F.col("id").alias("product_id"), "sku", "name", "category",
        "current_stock", "used_cnt")
