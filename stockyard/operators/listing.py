"""Listings and detail views of receipts, shipments, orders and products.

A listing joins a fact table to its product, keeps the rows matching a
search term and filters, and ranks them in the screen's order.  Searches are
literal substrings ignoring case.  Product and snapshot sides are dimension
tables; adaptive execution broadcasts them only when their measured size is
under the broadcast threshold and sort-merge joins them otherwise.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import (any_contains_ci, contains_ci, extract_inbound_ref,
                                         extract_pieces, extract_total_volume,
                                         extract_total_weight)
from stockyard.operators.ordering import sort_order, top_k, with_position
from stockyard.operators.stock import effective_stock, snapshot_rows

# Fields each listing may be sorted on.
INBOUND_SORTS = ["inbound_number", "supplier", "quantity", "created_at", "status"]
OUTBOUND_SORTS = ["outbound_number", "customer", "quantity", "created_at", "status"]
ORDER_SORTS = ["order_number", "customer_name", "total_weight", "total_amount", "service_type",
               "created_at", "status"]
INVENTORY_SORTS = ["sku", "name", "category", "current_stock", "safety_stock", "stock_status",
                   "created_at"]



def newest_first() -> list[Column]:
    """The listings' default order: created_at descending (NULLs last), then id."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last()]


def _bound(value) -> Column | None:
    """A filter bound: a bare date means midnight UTC."""
    if value is None:
        return None
    if isinstance(value, datetime):
        at = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    elif isinstance(value, date):
        at = datetime.combine(value, time(0), tzinfo=timezone.utc)
    else:
        text = str(value)
        at = datetime.fromisoformat(text if len(text) > 10 else text + "T00:00:00")
        at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return F.lit(at).cast("timestamp")


def filter_records(df: DataFrame, status: str | None = None, category: str | None = None,
                   start=None, end=None, time_col: str = "created_at") -> DataFrame:
    """AND of the optional tests: status equals, category equals, and
    ``start <= created_at <= end`` (inclusive; a bare date is midnight)."""
    if status:
        df = df.filter(F.col("status") == status)
    if category:
        df = df.filter(F.col("category") == category)
    lo, hi = _bound(start), _bound(end)
    # Tables stored by month carry a ``month`` partition column; bounding it
    # too lets the scan skip the months outside the range.
    by_month = "month" in df.columns
    if lo is not None:
        df = df.filter(F.col(time_col) >= lo)
        if by_month:
            df = df.filter(F.col("month") >= F.date_format(lo, "yyyy-MM"))
    if hi is not None:
        df = df.filter(F.col(time_col) <= hi)
        if by_month:
            df = df.filter(F.col("month") <= F.date_format(hi, "yyyy-MM"))
    return df


def _product_names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku")


def inbound_rows(inbound: DataFrame, products: DataFrame) -> DataFrame:
    """Receipts with their product's name and sku (NULL when it is missing)."""
    p = _product_names(products)
    return inbound.join(p, inbound["product_id"] == p["_pid"], "left").drop("_pid")


def outbound_rows(outbound: DataFrame, products: DataFrame) -> DataFrame:
    """Shipments with their product's name and sku (NULL when it is missing)."""
    p = _product_names(products)
    return outbound.join(p, outbound["product_id"] == p["_pid"], "left").drop("_pid")


def measures() -> list[Column]:
    """Pieces, total weight, total volume and the receipt reference, read from notes."""
    return [extract_pieces("notes").alias("pieces"), extract_total_weight("notes").alias("total_weight"),
            extract_total_volume("notes").alias("total_volume"),
            extract_inbound_ref("notes").alias("inbound_ref")]


def with_measures(df: DataFrame) -> DataFrame:
    """Adds pieces, total weight, total volume and the receipt reference read from notes."""
    return df.select("*", *measures())


def list_inbound(inbound: DataFrame, products: DataFrame, search: str | None = None,
                 status: str | None = None, start=None, end=None, sort: str | None = None,
                 descending: bool = True) -> DataFrame:
    """Receipt listing: searches number, supplier, product name and sku."""
    rows = filter_records(inbound_rows(inbound, products), status=status, start=start, end=end)
    rows = rows.filter(any_contains_ci(["inbound_number", "supplier", "product_name", "sku"], search))
    order = sort_order(sort, descending, INBOUND_SORTS, newest_first())
    shown = ["inbound_number", "supplier", "quantity", "created_at", "status", "product_name",
             "sku"]
    # Only the shown columns (and the tie-break id) are ranked and materialized.
    return with_position(rows.select("id", *shown), order).select(*shown, "position")


def list_outbound(outbound: DataFrame, products: DataFrame, search: str | None = None,
                  status: str | None = None, start=None, end=None, sort: str | None = None,
                  descending: bool = True) -> DataFrame:
    """Shipment listing: searches number, customer and product name (not sku),
    with measures and the receipt reference read from the notes."""
    rows = filter_records(outbound_rows(outbound, products), status=status, start=start, end=end)
    rows = rows.filter(any_contains_ci(["outbound_number", "customer", "product_name"], search))
    order = sort_order(sort, descending, OUTBOUND_SORTS, newest_first())
    shown = ["outbound_number", "customer", "quantity", "created_at", "status", "product_name",
             "sku", "notes", "pieces", "total_weight", "total_volume", "inbound_ref"]
    ranked = with_position(with_measures(rows).select("id", *shown), order)
    return ranked.select(*shown, "position")


def order_rows(orders: DataFrame, search: str | None = None, status: str | None = None,
               start=None, end=None) -> DataFrame:
    """Orders matching a search on number and customer name, phone and address."""
    rows = filter_records(orders, status=status, start=start, end=end)
    return rows.filter(any_contains_ci(
        ["order_number", "customer_name", "customer_phone", "customer_address"], search))


ORDER_COLUMNS = ["order_number", "customer_name", "total_weight", "total_amount", "service_type",
                 "status", "created_at"]


def order_page(orders: DataFrame, search: str | None = None, status: str | None = None,
               sort: str | None = None, descending: bool = True, page: int = 1,
               page_size: int = 10, start=None, end=None) -> DataFrame:
    """One page of the order listing, with each row's rank in ``position``.
    ``start`` and ``end`` bound the creation time as in ``filter_records``."""
    order = sort_order(sort, descending, ORDER_SORTS, newest_first())
    rows = order_rows(orders, search, status, start, end)
    paged = top_k(rows, order, page_size, offset=(page - 1) * page_size)
    return paged.select(*ORDER_COLUMNS, "position")


def inbound_detail(inbound: DataFrame, products: DataFrame) -> DataFrame:
    """Every receipt column plus its product's name and sku."""
    from stockyard.sources.tables import SCHEMAS

    return inbound_rows(inbound, products).select(*SCHEMAS["inbound_records"].fieldNames(),
                                                  "product_name", "sku")


def outbound_detail(outbound: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every shipment with product, receipt reference, measures and the product's
    snapshot stock as ``remaining`` (NULL without a snapshot row)."""
    snap = snapshot_rows(inventory).select(F.col("product_id").alias("_sp"),
                                           F.col("current_stock").alias("remaining"))
    rows = outbound_rows(outbound, products)
    rows = rows.join(snap, rows["product_id"] == snap["_sp"], "left")
    return rows.select(
        "id", "outbound_number", "customer", "product_id", "quantity", "destination", "status",
        "created_at", "notes", "product_name", "sku", extract_inbound_ref("notes").alias("inbound_ref"),
        extract_pieces("notes").alias("pieces"), extract_total_weight("notes").alias("total_weight"),
        extract_total_volume("notes").alias("total_volume"), "remaining")


def order_detail(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order headers with their lines nested, sorted by line id; empty when none.

    Lines are grouped per order before the join (one row per order), so the
    join is one-to-one and lines of unknown orders drop out.
    """
    line = F.struct(F.col("id").alias("id"), "product_id", "quantity", "unit_price", "total_price")
    nested = (items.groupBy(F.col("order_id").alias("_oid"))
              .agg(F.sort_array(F.collect_list(line)).alias("_items")))
    empty = F.array().cast("array<struct<id:bigint,product_id:bigint,quantity:int,"
                           "unit_price:double,total_price:double>>")
    rows = orders.join(nested, orders["id"] == nested["_oid"], "left")
    items_col = F.coalesce(F.col("_items"), empty)
    return rows.select("id", "order_number", "customer_name", "service_type", "status",
                       "total_amount", "created_at", items_col.alias("items"),
                       F.size(items_col).cast("int").alias("n_items"))


def product_detail(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every product column plus the lowest-id snapshot row's stock (ledger ignored)."""
    snap = snapshot_rows(inventory).drop("snapshot_rows").withColumnRenamed("product_id", "_sp")
    rows = products.join(snap, products["id"] == snap["_sp"], "left")
    return rows.select(*products.columns, "current_stock", "reserved_stock", "available_stock",
                       "last_updated")


def recent_receipts(inbound: DataFrame, products: DataFrame, party: str, k: int = 200) -> DataFrame:
    """The ``k`` newest receipts whose supplier contains the trimmed term."""
    term = (party or "").strip()
    rows = inbound.filter(contains_ci("supplier", term)) if term else inbound
    top = top_k(rows.select("id", "inbound_number", "supplier", "quantity", "created_at",
                            "product_id"), newest_first(), k)
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku",
                        "category")
    return (top.join(p, top["product_id"] == p["_pid"], "left")
            .select("inbound_number", "supplier", "quantity", "created_at", "product_id",
                    "product_name", "sku", "category", "position"))


def customer_product_usage(outbound: DataFrame, customer: str | None) -> DataFrame:
    """Shipments per product to customers whose name contains the term."""
    rows = outbound.filter(any_contains_ci(["customer"], customer))
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("used_cnt"))


def suggest_products(products: DataFrame, inventory: DataFrame, movements: DataFrame | None,
                     outbound: DataFrame, search: str | None, customer: str | None,
                     in_stock_only: bool = True, k: int = 100) -> DataFrame:
    """Products matching name or sku, optionally with effective stock above 0,
    ranked by how often the customer's shipments used them, then name, then id."""
    cands = products.filter(any_contains_ci(["name", "sku"], search))
    eff = effective_stock(cands, inventory, movements).select("product_id", "current_stock")
    rows = cands.join(eff, cands["id"] == eff["product_id"], "left").drop("product_id")
    if in_stock_only:
        rows = rows.filter(F.col("current_stock") > 0)
    if customer:
        usage = customer_product_usage(outbound, customer)
        rows = rows.join(usage, rows["id"] == usage["product_id"], "left").drop("product_id")
        used = F.coalesce(F.col("used_cnt"), F.lit(0).cast("long"))
    else:
        used = F.lit(0).cast("long")
    rows = rows.select("id", "sku", "name", "category", "current_stock", used.alias("used_cnt"))
    order = [F.col("used_cnt").desc(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    return top_k(rows, order, k)


def page_summary(total: Column, page: Column, page_size: int) -> list[Column]:
    """Page count ``max(1, ceil(total / size))`` and clamped neighbouring pages."""
    pages = F.greatest(F.lit(1).cast("long"), F.ceil(total / F.lit(page_size)).cast("long"))
    return [pages.alias("pages"),
            F.greatest(F.lit(1).cast("long"), page.cast("long") - 1).alias("prev_page"),
            F.least(pages, page.cast("long") + 1).alias("next_page")]


def answer_detail_lookups(lookups: DataFrame, inbound: DataFrame, outbound: DataFrame,
                          products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Answer (kind, lookup_key) detail lookups of receipts, shipments and products.

    Keys match inbound_number, outbound_number or sku exactly; of repeated
    numbers the lowest id answers.  Stock is the product's lowest-id snapshot
    row for shipments and products.
    """
    docs = (inbound.select(F.lit("inbound").alias("kind"), F.col("inbound_number").alias("number"),
                           F.col("id").alias("_doc"), "product_id", "quantity")
            .unionByName(outbound.select(F.lit("outbound").alias("kind"),
                                         F.col("outbound_number").alias("number"),
                                         F.col("id").alias("_doc"), "product_id", "quantity"))
            .unionByName(products.select(F.lit("product").alias("kind"), F.col("sku").alias("number"),
                                         F.col("id").alias("_doc"), F.col("id").alias("product_id"),
                                         F.lit(None).cast("int").alias("quantity"))))
    hits = (lookups.join(docs, (lookups["kind"] == docs["kind"])
                         & (lookups["lookup_key"] == docs["number"]), "inner")
            .select(lookups["kind"], "lookup_key", "_doc", "product_id", "quantity")
            .groupBy("kind", "lookup_key")
            .agg(F.min_by(F.struct("product_id", "quantity"), F.col("_doc")).alias("_h")))
    rows = lookups.join(hits, ["kind", "lookup_key"], "left")
    rows = rows.select("kind", "lookup_key", F.col("_h").isNotNull().alias("found"),
                       F.col("_h.product_id").alias("product_id"), F.col("_h.quantity").alias("quantity"))
    p = products.select(F.col("id").alias("_pid"), "sku", F.col("name").alias("product_name"))
    snap = snapshot_rows(inventory).select(F.col("product_id").alias("_sp"),
                                           F.col("current_stock").alias("_stock"))
    rows = (rows.join(p, rows["product_id"] == p["_pid"], "left")
            .join(snap, F.col("product_id") == snap["_sp"], "left"))
    stock = F.when(F.col("kind").isin("outbound", "product"), F.col("_stock"))
    return rows.select("kind", "lookup_key", "found", "product_id", "quantity", "sku",
                       "product_name", stock.cast("int").alias("stock"))
