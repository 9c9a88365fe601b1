"""Posting receipts, shipments and deletions in the one order in which they were logged.

Requests depend on each other across keys: a receipt can create the product
that the next request ships, a deletion frees a document's number and gives its
units back.  Each kind of dependency is settled on its own key: first when each
document number is taken and freed, then when each product exists, then each
product's stock.  Only a deletion that names a shipment posted in the same log
needs another pass, since that shipment's number depends on the stock.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.batches import walk_stock
from stockyard.functions.columns import is_missing, normalize_date
from stockyard.operators.cleaning import (REQUIRED, exact_name_products, product_keys,
                                          request_quantity, stored_notes)
from stockyard.operators.ordering import freeze
from stockyard.operators.posting import (assign_doc_numbers, number_receipts, snapshot_opening,
                                         unknown_names)
from stockyard.operators.tables import named_documents


class PostedLog(NamedTuple):
    """What posting a log decides."""

    receipts: DataFrame      # outcome per receipt request
    shipments: DataFrame     # outcome per shipment request
    new_products: DataFrame  # as ``unknown_names`` returns them
    removed: DataFrame       # documents deleted, stored ones and ones posted before
    stock_changes: DataFrame  # request_id, ts, product_id, qty of every effective change


def follow_numbers(created: DataFrame, deleted: DataFrame) -> DataFrame:
    """Decide for every creation and deletion of a document whether it takes effect.

    ``created``: source_type, number, ts, request_id and doc_id (stored
    documents have a doc_id and no request); ``deleted``: source_type, number,
    ts, request_id.  A number can be taken while no document has it, and a
    deletion removes the document that has it.  So only the event before counts:
    the number is free after a deletion, or if there was none.  Adds ``deletes``,
    ``effective`` and, for deletions, ``gone`` (doc_id and request_id of the document).
    """
    events = created.withColumn("deletes", F.lit(False)).unionByName(
        deleted.withColumn("deletes", F.lit(True)).withColumn("doc_id", F.lit(None).cast("long")))
    w = Window.partitionBy("source_type", "number").orderBy(
        F.col("doc_id").isNull(), "ts", "request_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    free = F.coalesce(F.lag("deletes").over(w), F.lit(True))
    events = events.withColumn("effective", F.col("deletes") != free)
    holder = F.when(F.col("effective") & ~F.col("deletes"), F.struct("doc_id", "request_id"))
    return events.withColumn("_holder", holder).withColumn(
        "gone", F.when(F.col("deletes") & F.col("effective"),
                       F.last("_holder", ignorenulls=True).over(before))).drop("_holder")


def _stored(docs: DataFrame, source_type: str, named: DataFrame) -> DataFrame:
    number = {"inbound": "inbound_number", "outbound": "outbound_number"}[source_type]
    return (docs.select(F.lit(source_type).alias("source_type"), F.col(number).alias("number"),
                        F.col("id").alias("doc_id"))
            .join(named, ["source_type", "number"], "left_semi")
            .withColumn("ts", F.lit(None).cast("timestamp"))
            .withColumn("request_id", F.lit(None).cast("long")))


def _as_created(posted: DataFrame, source_type: str, number: str) -> DataFrame:
    return posted.select(F.lit(source_type).alias("source_type"), F.col(number).alias("number"),
                         F.lit(None).cast("long").alias("doc_id"), "ts", "request_id")


def _removed(events: DataFrame, stored: DataFrame, posted: DataFrame) -> DataFrame:
    """Documents that deletions remove, with product, quantity and the correction they cause."""
    gone = events.filter("deletes AND effective").select(
        F.col("request_id").alias("deleted_by"), F.col("ts").alias("deleted_at"), "source_type",
        "number", F.col("gone.doc_id").alias("doc_id"), F.col("gone.request_id").alias("posted_by"))
    columns = ["deleted_by", "deleted_at", "source_type", "number", "doc_id", "posted_by",
               "product_id", "quantity"]
    old = gone.filter(F.col("doc_id").isNotNull()).join(
        stored.select(F.col("id").alias("doc_id"), "product_id", "quantity"), "doc_id")
    new = gone.filter(F.col("doc_id").isNull()).join(
        posted.select(F.col("request_id").alias("posted_by"), "product_id", "quantity"), "posted_by")
    sign = F.when(F.col("source_type") == "inbound", F.lit(-1)).otherwise(F.lit(1)).cast("long")
    return old.select(*columns).unionByName(new.select(*columns)).withColumn(
        "movement_qty", sign * F.coalesce("quantity", F.lit(0)))


def resolve_in_time(shipments: DataFrame, products: DataFrame, new_products: DataFrame,
                    created: DataFrame) -> DataFrame:
    """Add ``product_id``: the product that each shipment names, ignoring case and outer spaces.

    Products that the log creates (``created``: id, ts, request_id) count only
    from then on.  Their ids follow all stored ones, in order of creation, so a
    stored product comes first and then the one created earliest.
    """
    key = F.when(~is_missing("product_name"), F.upper(F.trim(F.col("product_name"))))
    old = product_keys(products).select(F.col("key").alias("_key"), F.col("product_id").alias("_old"))
    new = (product_keys(new_products).join(created.select(
        F.col("id").alias("product_id"), F.struct("ts", "request_id").alias("_since")), "product_id")
        .select(F.col("key").alias("_new_key"), F.col("product_id").alias("_new"), "_since"))
    rows = shipments.withColumn("_k", key)
    return (rows.join(old, F.col("_k") == F.col("_key"), "left")
            .join(new, (F.col("_k") == F.col("_new_key"))
                  & (F.col("_since") < F.struct("ts", "request_id")), "left")
            .withColumn("product_id", F.coalesce("_old", "_new"))
            .drop("_k", "_key", "_old", "_new_key", "_new", "_since"))


def _walk(changes: DataFrame, asked: DataFrame, inventory: DataFrame) -> DataFrame:
    columns = ["request_id", "ts", "product_id", "ask", "change"]
    rows = (changes.withColumn("ask", F.lit(None).cast("long")).withColumnRenamed("qty", "change")
            .select(*columns).unionByName(
                asked.withColumn("change", F.lit(0).cast("long")).select(*columns)))
    rows = (rows.join(snapshot_opening(inventory), "product_id", "left")
            .withColumn("opening", F.coalesce("opening", F.lit(0).cast("long"))))
    return (rows.repartition("product_id").sortWithinPartitions("product_id", "ts", "request_id")
            .select("request_id", "product_id", "ask", "change", "opening")
            .mapInPandas(walk_stock, "request_id long, product_id long, covered boolean, "
                                     "stock_before long, stock_after long"))


def post_log(requests: DataFrame, deletions: DataFrame, products: DataFrame, inventory: DataFrame,
             inbound: DataFrame, outbound: DataFrame, as_of: Column) -> PostedLog:
    """Judge every receipt and shipment request as of its own moment in (ts, request_id) order.

    ``deletions`` are logged batch deletions.  Reasons for a rejection are those of
    ``post_receipts`` and ``post_shipments``.
    """
    missing = F.lit(False)
    for field in REQUIRED["receipt"]:
        missing = missing | is_missing(field)
    receipts = freeze(requests.filter("kind = 'receipt'").withColumn("_missing", missing))
    complete = receipts.filter(~F.col("_missing"))
    named = freeze(named_documents(deletions).select("source_type", "number", "ts", "request_id")
                   .distinct())
    numbers = freeze(number_receipts(complete, inbound))
    wanted = named.select("source_type", "number").union(
        numbers.select(F.lit("inbound"), "doc_number")).distinct()
    received = freeze(follow_numbers(
        _stored(inbound, "inbound", wanted).unionByName(_as_created(numbers, "inbound", "doc_number")),
        named.filter("source_type = 'inbound'")))

    taken = received.filter("NOT deletes AND effective AND doc_id IS NULL").select(
        "request_id", F.col("number").alias("inbound_number"))
    accepted = complete.drop("inbound_number").join(taken, "request_id")
    new_products = freeze(unknown_names(accepted.select("product_name", "ts", "request_id"), products))
    names = exact_name_products(products).unionByName(
        new_products.select("name", F.col("id").alias("product_id"))).withColumnRenamed(
            "name", "product_name")
    event_date, _ = normalize_date("event_date", as_of)
    posted = freeze(accepted.join(names, "product_name").select(
        "request_id", "ts", "product_id", "inbound_number", request_quantity().alias("quantity"),
        event_date.alias("inbound_time"), stored_notes().alias("notes")))
    fresh = new_products.select("id", F.col("name").alias("_name"))
    created = (accepted.join(fresh, F.col("product_name") == F.col("_name")).groupBy("id")
               .agg(F.min(F.struct("ts", "request_id")).alias("_f")).select("id", "_f.*"))

    shipments = resolve_in_time(requests.filter("kind = 'shipment'"), products, new_products, created)
    quantity = request_quantity()
    pre = (F.when(is_missing("customer") | is_missing("product_name"), "missing_field")
           .when(F.col("product_id").isNull(), "unknown_product").when(quantity <= 0, "bad_quantity"))
    shipments = freeze(shipments.withColumn("_pre", pre).withColumn("_q", quantity)
                       .withColumn("notes", stored_notes()))
    asked = shipments.filter(F.col("_pre").isNull()).select(
        "request_id", "ts", "product_id", F.col("_q").cast("long").alias("ask"))
    returned = _removed(received, inbound, posted)
    stored_out = _stored(outbound, "outbound", wanted)
    outgoing = named.filter("source_type = 'outbound'")
    existing = outbound.select(F.col("outbound_number").alias("number"))

    # Shipments of this log that a deletion names.  Their numbers follow from the stock, which
    # follows from earlier deletions: each pass settles the log up to a later one of these.
    renamed, seen = asked.limit(0).select(
        "request_id", "ts", "product_id", F.col("ask").alias("quantity"),
        F.lit("").alias("outbound_number")), (0, None)
    while True:
        shipped = follow_numbers(stored_out.unionByName(
            _as_created(renamed, "outbound", "outbound_number")), outgoing)
        removed = freeze(returned.unionByName(_removed(shipped, outbound, renamed)))
        given_back = removed.groupBy(
            F.col("deleted_by").alias("request_id"), F.col("deleted_at").alias("ts"),
            "product_id").agg(F.sum("movement_qty").alias("qty"))
        changes = posted.select("request_id", "ts", "product_id",
                                F.col("quantity").cast("long").alias("qty")).unionByName(given_back)
        walked = freeze(_walk(changes, asked, inventory))
        covered = asked.join(walked.filter("covered").select("request_id"), "request_id", "left_semi")
        numbered, _ = assign_doc_numbers(covered.select("request_id", "ts"), "OUT", existing, None)
        numbered = freeze(numbered.select("request_id", F.col("doc_number").alias("outbound_number")))
        again = freeze(covered.withColumnRenamed("ask", "quantity").join(numbered, "request_id").join(
            outgoing.select(F.col("number").alias("outbound_number")).distinct(), "outbound_number",
            "left_semi").select(*renamed.columns))
        now = tuple(again.agg(F.count(F.lit(1)), F.sum(F.xxhash64("request_id", "outbound_number")
                                                       .cast("decimal(38,0)"))).first())
        if now == seen:
            break
        renamed, seen = again, now

    stock = walked.select("request_id", F.col("covered").alias("_covered"), "stock_before", "stock_after")
    said = F.when(F.col("_missing"), "missing_field").when(F.col("inbound_number").isNull(),
                                                           "duplicate_number")
    in_outcome = (receipts.select("request_id", "_missing").join(posted.drop("ts"), "request_id", "left")
                  .join(stock, "request_id", "left").withColumn("reject_reason", said)
                  .withColumn("accepted", F.col("reject_reason").isNull())
                  .withColumn("status", F.when(F.col("accepted"), "completed"))
                  .drop("_missing", "_covered"))
    out_outcome = (shipments.select("request_id", "product_id", F.col("_q").alias("quantity"), "_pre",
                                    "notes").join(stock, "request_id", "left")
                   .join(numbered, "request_id", "left")
                   .withColumn("reject_reason", F.coalesce("_pre", F.when(
                       ~F.col("_covered"), "insufficient_stock")))
                   .withColumn("accepted", F.col("reject_reason").isNull())
                   .withColumn("notes", F.when(F.col("accepted"), F.col("notes")))
                   .drop("_pre", "_covered"))
    effective = changes.unionByName(covered.select("request_id", "ts", "product_id",
                                                   (-F.col("ask")).alias("qty")))
    return PostedLog(freeze(in_outcome), freeze(out_outcome), new_products, removed, effective)


def current_status(docs: DataFrame, number: str, source_type: str, batches: DataFrame,
                   posted_at: DataFrame) -> DataFrame:
    """``docs`` with the status that the last batch change naming each document gave it.

    ``posted_at`` (id, ts, request_id) holds the documents that the log itself
    posts; changes before that do not reach them.
    """
    valid = batches.filter((F.size(F.coalesce("ids", F.array())) > 0) & ~is_missing("status")
                           & (F.col("source_type") == source_type))
    changes = named_documents(valid).select(
        F.col("number").alias("_number"), F.struct("ts", "request_id").alias("_at"),
        F.col("status").alias("_status"))
    since = posted_at.select("id", F.struct("ts", "request_id").alias("_since"))
    last = (docs.select("id", F.col(number).alias("_number")).join(changes, "_number")
            .join(since, "id", "left").filter(F.col("_since").isNull() | (F.col("_since") < F.col("_at")))
            .groupBy("id").agg(F.max_by("_status", "_at").alias("_status")))
    return (docs.join(last, "id", "left").withColumn("status", F.coalesce("_status", "status"))
            .select(*docs.columns))
