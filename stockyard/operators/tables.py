"""Table changes as set operations: batch status, batch deletion, upserts,
insert-if-missing and constraint checks.

Parquet tables have no UPDATE; each operation returns the next version of a
table (or the rows that change), computed with joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import is_missing

DOC_NUMBER = {"inbound": "inbound_number", "outbound": "outbound_number"}


def documents(inbound: DataFrame, outbound: DataFrame, *extra: str) -> DataFrame:
    """Receipts and shipments in one frame: source_type, source_id, number, ..."""
    def side(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("source_type"), F.col("id").alias("source_id"),
                         F.col(DOC_NUMBER[kind]).alias("number"), *extra)
    return side(inbound, "inbound").unionByName(side(outbound, "outbound"))


def named_documents(batches: DataFrame) -> DataFrame:
    """One row per (request, document number) of logged batch actions."""
    return batches.select("request_id", "ts", "source_type", "status",
                          F.explode("ids").alias("number"))


def batch_set_status(docs: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply status batches in (ts, request_id) order; the last naming a
    document wins.  Batches with no ids or a missing status are ignored, as
    are unknown numbers.  Returns every document with its resulting status
    and whether any batch named it.

    The winner per document is a ``max_by`` aggregate, combined map-side, so a
    document named by very many batches is reduced before the shuffle.
    """
    valid = batches.filter((F.size(F.coalesce("ids", F.array())) > 0) & ~is_missing("status"))
    named = named_documents(valid)
    last = (named.groupBy("source_type", "number")
            .agg(F.max_by("status", F.struct("ts", "request_id")).alias("_new")))
    rows = docs.join(last, ["source_type", "number"], "left")
    return rows.select("source_type", "source_id", "number",
                       F.coalesce(F.col("_new"), F.col("status")).alias("status"),
                       F.col("_new").isNotNull().alias("changed"))


def set_status(docs: DataFrame, keys: list[str], status: str) -> DataFrame:
    """Set ``status`` on the documents whose number is in ``keys`` (unknown
    numbers are ignored).  An empty key list or status is an error."""
    if not keys:
        raise ValueError("no documents named")
    if status is None or status == "":
        raise ValueError("no status given")
    named = F.col("number").isin(*keys)
    return docs.withColumn("changed", named).withColumn(
        "status", F.when(named, F.lit(status)).otherwise(F.col("status")))


def batch_delete(docs: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(removed, surviving) documents for logged delete batches.

    Removed rows carry the 'delete' ledger correction: minus the quantity for a
    receipt, plus it for a shipment.
    """
    named = named_documents(batches).select("source_type", "number").distinct()
    removed = docs.join(named, ["source_type", "number"], "left_semi")
    surviving = docs.join(named, ["source_type", "number"], "left_anti")
    sign = F.when(F.col("source_type") == "inbound", F.lit(-1)).otherwise(F.lit(1)).cast("long")
    removed = removed.withColumn("movement_qty", sign * F.col("quantity").cast("long"))
    return removed, surviving


def insert_missing(target: DataFrame | None, rows: DataFrame, key: str,
                   order: Column | None = None) -> DataFrame:
    """Rows whose key is not in ``target`` (None: an empty target); of repeated
    keys, the first in ``order`` (default: read order).  Appending the result
    twice adds nothing the second time."""
    order = order if order is not None else F.monotonically_increasing_id()
    firsts = (rows.withColumn("_ord", order)
              .groupBy(key).agg(F.min_by(F.struct(*rows.columns), F.col("_ord")).alias("_r"))
              .select("_r.*"))
    if target is None:
        return firsts
    return firsts.join(target.select(key).distinct(), key, "left_anti")


def upsert_by_key(target: DataFrame, rows: DataFrame, key: str, columns: list[str],
                  order: Column) -> DataFrame:
    """Next version of ``target`` after merging ``rows`` one by one in ``order``.

    A row with a new key is inserted whole; a row whose key exists, also if an
    earlier one inserted it, overwrites only ``columns``, with NULL too.
    """
    whole = F.struct(*[F.col(c) for c in target.columns])
    merged = (rows.withColumn("_ord", order).groupBy(F.col(key).alias("_key"))
              .agg(F.min_by(whole, "_ord").alias("_first"), F.max_by(whole, "_ord").alias("_last")))
    joined = target.join(merged, target[key] == merged["_key"], "full_outer")
    known = F.col(key).isNotNull()
    return joined.select(*[
        (F.when(F.col("_key").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)) if c in columns
         else F.when(known, F.col(c)).otherwise(F.col(f"_first.{c}"))).alias(c)
        for c in target.columns])


# Columns that may not be NULL, per table.
NOT_NULL = {
    "accounts": ["username", "email"],
    "products": ["sku", "name", "category"],
    "inventory": ["product_id"],
    "order_headers": ["order_number", "user_id", "customer_name", "service_type"],
    "order_items": ["order_id", "product_id", "quantity"],
    "inbound_records": ["inbound_number", "supplier", "product_id", "quantity"],
    "outbound_records": ["outbound_number", "customer", "product_id", "quantity"],
    "tracking": ["tracking_number", "current_status"],
    "tracking_updates": ["tracking_id", "status"],
    "inventory_movements": ["product_id", "qty", "source_type"],
}

# Columns whose values must be unique, per table.
UNIQUE = {
    "accounts": ["username", "email"],
    "products": ["sku"],
    "inventory": ["product_id"],
    "order_headers": ["order_number"],
    "inbound_records": ["inbound_number"],
    "outbound_records": ["outbound_number"],
    "tracking": ["tracking_number"],
}

# Reference columns and the parent table whose id they name.
REFERENCES = {
    "inventory": [("product_id", "products")],
    "order_headers": [("user_id", "accounts")],
    "order_items": [("order_id", "order_headers"), ("product_id", "products")],
    "inbound_records": [("product_id", "products")],
    "outbound_records": [("order_id", "order_headers"), ("product_id", "products")],
    "tracking": [("order_id", "order_headers")],
    "tracking_updates": [("tracking_id", "tracking")],
    "inventory_movements": [("product_id", "products")],
}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, rule) for each NOT NULL, UNIQUE and reference violation.

    Duplicates are found by counting per value and joining the shared values
    back, and references with an anti join against the parent's ids; NULLs
    break neither.
    """
    parts = []
    for name, cols in NOT_NULL.items():
        # One pass per table: the rules a row breaks, as an array, exploded.
        broken = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
                                    for c in cols]), lambda r: r.isNotNull())
        parts.append(tables[name].select(F.lit(name).alias("table_name"), "id",
                                          F.explode(broken).alias("rule")))
    for name, cols in UNIQUE.items():
        df = tables[name]
        for c in cols:
            shared = (df.filter(F.col(c).isNotNull()).groupBy(c).count()
                      .filter(F.col("count") > 1).select(c))
            parts.append(df.join(shared, c, "left_semi").select(
                F.lit(name).alias("table_name"), "id", F.lit(f"unique:{c}").alias("rule")))
    for name, refs in REFERENCES.items():
        df = tables[name]
        for c, parent in refs:
            ids = tables[parent].select(F.col("id").alias(c))
            parts.append(df.filter(F.col(c).isNotNull()).join(ids, c, "left_anti").select(
                F.lit(name).alias("table_name"), "id", F.lit(f"ref:{c}").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
