"""Cleaning and checking of typed requests: validation, quantities, dates,
notes, freight quotes and product resolution.

Requests are the typed rows of ``stockyard.sources.requests.ingest_requests``
(every field is text, as the client sent it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import (blank_to_null, encode_measures, encode_notes,
                                         is_missing, normalize_date, parse_leading_int)

# Required fields of each request kind, in the order they are checked.
REQUIRED = {
    "receipt": ["supplier", "product_name", "quantity"],
    "shipment": ["customer", "product_name", "quantity"],
    "quote": ["origin", "destination", "weight", "service_type"],
}

# Freight: price multiplier and delivery estimate per service type.
SERVICE_MULTIPLIER = {"express": "1.5", "premium": "2"}
SERVICE_ETA = {"express": "1-2天", "premium": "24小时内"}
DEFAULT_ETA = "3-5天"
PRICE_PER_KG = 2


def request_quantity(kind: Column | str = "kind") -> Column:
    """Leading integer of ``quantity``; for shipments a value not above 0 falls
    back to the leading integer of ``pieces``."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    q = parse_leading_int("quantity")
    return (F.when((kind == "shipment") & (q <= 0), parse_leading_int("pieces"))
            .otherwise(q).cast("int"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """(request_id, kind, reject_reason): the first missing field
    ('missing:<field>') or, for shipments, 'not_positive:quantity'; NULL when valid."""
    reason = F.lit(None).cast("string")
    checks = []
    for kind, fields in REQUIRED.items():
        for f in fields:
            checks.append(((F.col("kind") == kind) & is_missing(f), f"missing:{f}"))
        if kind == "shipment":
            checks.append(((F.col("kind") == kind) & (request_quantity() <= 0),
                           "not_positive:quantity"))
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    reason = expr.otherwise(reason)
    return requests.select("request_id", "kind", reason.alias("reject_reason"))


def parse_quantities(requests: DataFrame) -> DataFrame:
    """(request_id, kind, quantity) for receipt and shipment requests."""
    return (requests.filter(F.col("kind").isin("receipt", "shipment"))
            .select("request_id", "kind", request_quantity().alias("quantity")))


def normalize_dates(requests: DataFrame, as_of: Column) -> DataFrame:
    """(request_id, event_time, date_defaulted) for receipt and shipment requests."""
    ts, defaulted = normalize_date("event_date", as_of)
    return (requests.filter(F.col("kind").isin("receipt", "shipment"))
            .select("request_id", ts.alias("event_time"), defaulted.alias("date_defaulted")))


def stored_notes() -> Column:
    """Notes as stored: free notes, then the measures, then the receipt tag."""
    measures = encode_measures("pieces", "item_weight", "total_weight", "item_volume",
                               "total_volume")
    ref = F.when(F.col("kind") == "shipment", F.col("receipt_ref"))
    return encode_notes("notes", measures, ref)


def encode_request_notes(requests: DataFrame) -> DataFrame:
    """(request_id, notes) for receipt and shipment requests."""
    return (requests.filter(F.col("kind").isin("receipt", "shipment"))
            .select("request_id", stored_notes().alias("notes")))


def apply_receipt_defaults(receipts: DataFrame, as_of: Column) -> DataFrame:
    """Valid receipt requests cast to receipt rows with the table's defaults:
    status 'pending', no prices, created now; an absent date stays NULL."""
    ts, _ = normalize_date("event_date", as_of)
    return receipts.select(
        "request_id", blank_to_null("inbound_number").alias("inbound_number"), "supplier",
        request_quantity().alias("quantity"), F.lit(None).cast("double").alias("unit_price"),
        F.lit(None).cast("double").alias("total_amount"), F.lit("pending").alias("status"),
        F.when(F.col("event_date").isNotNull(), ts).alias("inbound_time"), "notes",
        F.col("user_id").alias("created_by"), as_of.alias("created_at"))


def quote_freight(quotes: DataFrame) -> DataFrame:
    """Price quote requests: weight x 2 x service multiplier, half up to cents.

    Rejected: 'missing_field' when a field is NULL or '', 'bad_weight' when the
    trimmed weight is not a plain decimal.  Service names match exactly.
    """
    missing = None
    for f in REQUIRED["quote"]:
        missing = is_missing(f) if missing is None else (missing | is_missing(f))
    w = F.trim(F.col("weight"))
    plain = w.rlike(r"^[+-]?\d+(\.\d+)?$")
    reason = F.when(missing, "missing_field").when(~plain, "bad_weight")
    mult = F.lit(1).cast("decimal(2,1)")
    eta = F.lit(DEFAULT_ETA)
    for service in ("premium", "express"):
        mult = F.when(F.col("service_type") == service,
                      F.lit(SERVICE_MULTIPLIER[service]).cast("decimal(2,1)")).otherwise(mult)
        eta = F.when(F.col("service_type") == service, F.lit(SERVICE_ETA[service])).otherwise(eta)
    weight = w.try_cast("decimal(30,10)")
    price = F.round(weight * F.lit(PRICE_PER_KG) * mult, 2).try_cast("decimal(18,2)")
    ok = reason.isNull()
    return quotes.select("request_id", ok.alias("accepted"), reason.alias("reject_reason"),
                         F.when(ok, price).alias("price"), F.when(ok, eta).alias("eta"))


def product_keys(products: DataFrame) -> DataFrame:
    """(key, product_id): upper(trim) of each name and sku, lowest id per key."""
    keys = products.select("id", F.explode(F.array(F.upper(F.trim("name")),
                                                    F.upper(F.trim("sku")))).alias("key"))
    return (keys.filter(F.col("key").isNotNull())
            .groupBy("key").agg(F.min("id").alias("product_id")))


def resolve_products(requests: DataFrame, products: DataFrame,
                     text: str = "product_name") -> DataFrame:
    """Adds ``product_id`` (NULL when no product matches by name or sku, ignoring
    case and outer spaces) and ``matched``.

    Names and skus are exploded into one key table, so the match is one
    equi-join instead of an OR condition (which would plan a nested loop).
    """
    keys = product_keys(products).withColumnRenamed("product_id", "_resolved")
    probe = F.when(~is_missing(text), F.upper(F.trim(F.col(text))))
    rows = requests.withColumn("_key", probe)
    out = rows.join(keys, rows["_key"] == keys["key"], "left").drop("_key", "key")
    if "product_id" in requests.columns:
        out = out.drop("product_id")
    return (out.withColumnRenamed("_resolved", "product_id")
            .withColumn("matched", F.col("product_id").isNotNull()))


def exact_name_products(products: DataFrame) -> DataFrame:
    """(name, product_id): products by exact name, lowest id per name."""
    return products.groupBy("name").agg(F.min("id").alias("product_id"))
