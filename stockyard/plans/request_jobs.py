"""Jobs over the request log: typed requests, cleaning, pricing and posting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import cleaning, posting, request_log, stock
from stockyard.operators.ledger import with_ledger_ids
from stockyard.operators.ordering import freeze
from stockyard.plans.common import as_of_col, open_warehouse, run_folder
from stockyard.sources import requests as req
from stockyard.sources import versions
from stockyard.sources.tables import SCHEMAS, Warehouse


def typed_requests(t: Warehouse) -> DataFrame:
    return req.ingest_requests(t.api_requests)


def ingest_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Receipt, shipment and quote POST bodies as typed request rows, written as
    one table per kind, with unparsable bodies kept aside in a quarantine table."""
    t = open_warehouse(spark, root)
    out = run_folder(spark, "ingest_request_log")
    versions.publish(spark, out, "v1", {"requests": typed_requests(t),
                                        "quarantine": req.quarantined_requests(t.api_requests)},
                     partition_by={"requests": ["kind"]})
    return versions.read_version(spark, out, "v1", "requests").select(*req.REQUEST_COLUMNS)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """The first missing or invalid field of each typed request."""
    return cleaning.validate_requests(typed_requests(open_warehouse(spark, root)))


def parse_request_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Quantities of receipt and shipment requests as integers."""
    return cleaning.parse_quantities(typed_requests(open_warehouse(spark, root)))


def normalize_request_dates(spark: SparkSession, root: str) -> DataFrame:
    """Request dates cleaned to UTC midnight, defaulted and flagged when unreadable."""
    return cleaning.normalize_dates(typed_requests(open_warehouse(spark, root)), as_of_col())


def encode_request_notes(spark: SparkSession, root: str) -> DataFrame:
    """Stored notes of receipt and shipment requests."""
    return cleaning.encode_request_notes(typed_requests(open_warehouse(spark, root)))


def valid_receipts(t: Warehouse) -> DataFrame:
    requests = typed_requests(t)
    checks = cleaning.validate_requests(requests).filter(F.col("reject_reason").isNull())
    return req.requests_of(requests, "receipt").join(checks.select("request_id"), "request_id",
                                                     "left_semi")


def apply_column_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Valid receipt requests as receipt rows with the table defaults."""
    t = open_warehouse(spark, root)
    return cleaning.apply_receipt_defaults(valid_receipts(t), as_of_col())


def quote_freight_requests(spark: SparkSession, root: str) -> DataFrame:
    """Price and delivery estimate of every logged freight quote."""
    t = open_warehouse(spark, root)
    return cleaning.quote_freight(req.requests_of(typed_requests(t), "quote"))


def resolve_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Product of each shipment request, matched by name or sku."""
    t = open_warehouse(spark, root)
    shipments = req.requests_of(typed_requests(t), "shipment")
    return cleaning.resolve_products(shipments, t.products).select("request_id", "product_id",
                                                                   "matched")


def ensure_products(spark: SparkSession, root: str) -> DataFrame:
    """New 'general' products for receipt product names no product has; the
    products and their zero-stock snapshot rows are published together."""
    t = open_warehouse(spark, root)
    new = freeze(posting.unknown_names(valid_receipts(t), t.products))
    rows = new.select("id", "sku", "name", "category",
                      F.lit(None).cast("string").alias("description"), F.lit("piece").alias("unit"),
                      F.lit(0).alias("safety_stock"), as_of_col().alias("created_at"),
                      as_of_col().alias("updated_at"))
    zero = posting.next_ids(new.select(F.col("id").alias("product_id")), t.inventory,
                            [F.col("product_id")], name="id").select(
        "id", "product_id", F.lit(0).alias("current_stock"), F.lit(0).alias("reserved_stock"),
        F.lit(0).alias("available_stock"), as_of_col().alias("last_updated"))
    versions.publish(spark, run_folder(spark, "ensure_products"), "v1",
                     {"products": rows, "inventory": zero})
    return new


def assign_doc_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Daily IN numbers for receipt requests without one."""
    t = open_warehouse(spark, root)
    receipts = req.requests_of(typed_requests(t), "receipt")
    existing = t.inbound_records.select(F.col("inbound_number").alias("number"))
    numbered, counters = posting.assign_doc_numbers(
        receipts.select("request_id", "ts", "inbound_number"), "IN", existing, "inbound_number")
    numbered = freeze(numbered)
    versions.publish(spark, run_folder(spark, "assign_doc_numbers"), "v1", {
        "doc_counters": numbered.filter(F.col("generated")).select(
            F.lit("IN").alias("prefix"), F.to_date(F.regexp_extract("doc_number", r"^IN(\d{8})-", 1),
                                                   "yyyyMMdd").alias("ymd"),
            F.regexp_extract("doc_number", r"-(\d+)$", 1).cast("long").alias("seq"))
        .groupBy("prefix", "ymd").agg(F.max("seq").alias("seq"))})
    return numbered.select("request_id", F.col("doc_number").alias("inbound_number"), "generated")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Receipt ids following the largest stored id, in request order."""
    t = open_warehouse(spark, root)
    receipts = req.requests_of(typed_requests(t), "receipt")
    complete = receipts
    for f in cleaning.REQUIRED["receipt"]:
        complete = complete.filter(F.col(f).isNotNull() & (F.col(f) != ""))
    ids = posting.next_ids(complete.select("request_id", "ts"), t.inbound_records,
                           posting.request_order())
    return ids.select("request_id", "new_id")


def admit_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Stock admission of resolved shipment requests, per product in arrival order."""
    t = open_warehouse(spark, root)
    shipments = req.requests_of(typed_requests(t), "shipment")
    return posting.admit_shipment_requests(shipments, t.products, t.inventory)


def _with_posted(spark: SparkSession, t: Warehouse, out: str, appended: list[str]
                 ) -> tuple[Warehouse, DataFrame | None, str]:
    """The tables as earlier runs into ``out`` left them, those runs' outcomes
    (None before the first run) and the name of the next version.

    Runs publish new rows of the ``appended`` tables and the snapshot rows that
    they changed, of which the newest counts.
    """
    runs = versions.published(spark, out)
    following = f"run-{len(runs) + 1:06d}"
    if not runs:
        return t, None, following

    def rows(name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            versions.read_version(spark, out, run, name).withColumn("_run", F.lit(run)) for run in runs])

    tables = {name: t.table(name).unionByName(rows(name).drop("_run")) for name in appended}
    columns = t.inventory.columns
    changed = (rows("inventory").groupBy(F.col("product_id").alias("_product"))
               .agg(F.max_by(F.struct(*columns), "_run").alias("_row")).select("_row.*"))
    tables["inventory"] = t.inventory.join(changed, "product_id", "left_anti").unionByName(changed)
    return t.with_tables(**tables), rows("outcome").drop("_run"), following


def _not_posted(requests: DataFrame, earlier: DataFrame | None) -> DataFrame:
    return requests if earlier is None else requests.join(earlier, "request_id", "left_anti")


def post_shipments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of posting every logged shipment request; the new shipments,
    stock changes, ledger rows, parcels and rejects are published together.

    A later run into the same ``out`` posts only requests that no earlier run
    has decided, late ones included, and goes on from what those published.
    """
    out = out or run_folder(spark, "post_shipments")
    t, earlier, version = _with_posted(spark, open_warehouse(spark, root), out, [
        "outbound_records", "inventory_movements", "tracking", "tracking_updates"])
    shipments = freeze(_not_posted(req.requests_of(typed_requests(t), "shipment"), earlier))
    if earlier is not None and shipments.isEmpty():
        return earlier
    outcome = freeze(posting.post_shipments(shipments, t.products, t.inventory,
                                            t.outbound_records, as_of_col()))
    tables = posting.shipment_tables(outcome, shipments, t.inventory, t.outbound_records,
                                     t.inventory_movements, t.tracking, t.tracking_updates,
                                     as_of_col())
    versions.publish(spark, out, version, {**tables, "outcome": outcome})
    return outcome if earlier is None else earlier.unionByName(outcome)


def post_receipts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of posting every logged receipt request; the new receipts,
    products, stock changes, ledger rows and rejects are published together.

    A later run into the same ``out`` posts only requests that no earlier run
    has decided, late ones included, and goes on from what those published.
    """
    out = out or run_folder(spark, "post_receipts")
    t, earlier, version = _with_posted(spark, open_warehouse(spark, root), out, [
        "inbound_records", "products", "inventory_movements"])
    receipts = freeze(_not_posted(req.requests_of(typed_requests(t), "receipt"), earlier))
    if earlier is not None and receipts.isEmpty():
        return earlier
    outcome, new_products = posting.post_receipts(receipts, t.products, t.inbound_records,
                                                  as_of_col())
    outcome = freeze(outcome)
    tables = posting.receipt_tables(outcome, receipts, freeze(new_products), t.products,
                                    t.inventory, t.inbound_records, t.inventory_movements,
                                    as_of_col())
    versions.publish(spark, out, version, {**tables, "outcome": outcome})
    return outcome if earlier is None else earlier.unionByName(outcome)


# Tables of which a run of ``post_request_log`` publishes the whole next version, and those
# of which it publishes the new rows.
_WHOLE = ["products", "inbound_records", "outbound_records", "inventory"]
_ADDED = ["inventory_movements", "tracking", "tracking_updates"]


def post_request_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Post all logged receipts, shipments, deletions and status changes in log order.

    Each request sees the effects of those before it.  The next versions of all
    tables are published together.  A later run into the same ``out`` posts only
    requests that no earlier run has posted, and goes on from its tables.
    """
    out = out or run_folder(spark, "post_request_log")
    t = open_warehouse(spark, root)
    log = req.one_per_request(t.api_requests.filter("method = 'POST'"))
    runs, earlier = versions.published(spark, out), None
    if runs:
        def read(run: str, name: str) -> DataFrame:
            return versions.read_version(spark, out, run, name)

        def added(name: str) -> DataFrame:
            return reduce(DataFrame.unionByName, [read(run, name) for run in runs])

        log = log.join(added("posted_requests"), "request_id", "left_anti")
        earlier = added("outcome")
        t = t.with_tables(**{name: read(runs[-1], name) for name in _WHOLE},
                          **{name: t.table(name).unionByName(added(name)) for name in _ADDED})
    log = freeze(log)
    if earlier is not None and log.isEmpty():
        return earlier
    requests = freeze(req.ingest_requests(log, dedupe=False))
    done = request_log.post_log(requests, req.batch_requests(log, "batch-delete"), t.products,
                                t.inventory, t.inbound_records, t.outbound_records, as_of_col())
    columns = ["request_id", "accepted", "reject_reason", "stock_before", "stock_after"]
    outcome = freeze(reduce(DataFrame.unionByName, [
        rows.select(*columns).withColumn("kind", F.lit(kind))
        for kind, rows in (("receipt", done.receipts), ("shipment", done.shipments))])
        .select("request_id", "kind", *columns[1:]))
    versions.publish(spark, out, f"run-{len(runs) + 1:06d}", {
        **_tables_after(t, requests, req.batch_requests(log, "batch-status"), done),
        "posted_requests": log.select("request_id"), "outcome": outcome})
    return outcome if earlier is None else earlier.unionByName(outcome)


def _tables_after(t: Warehouse, requests: DataFrame, statuses: DataFrame,
                  done: request_log.PostedLog) -> dict[str, DataFrame]:
    """The warehouse tables after a posted log, as ``post_request_log`` publishes them."""
    now = as_of_col()
    received = posting.receipt_tables(done.receipts, requests, done.new_products, t.products,
                                      t.inventory, t.inbound_records, t.inventory_movements, now,
                                      stock=False)
    ledger = t.inventory_movements.unionByName(received["inventory_movements"])
    shipped = posting.shipment_tables(done.shipments, requests, t.inventory, t.outbound_records,
                                      ledger, t.tracking, t.tracking_updates, now, stock=False)
    ledger = ledger.unionByName(shipped["inventory_movements"])
    posted = freeze(received["posted_receipts"].unionByName(shipped["posted_shipments"]))
    removed = freeze(done.removed.join(posted.select(F.col("request_id").alias("posted_by"),
                                                     F.col("id").alias("_new")), "posted_by", "left")
                     .withColumn("source_id", F.coalesce("doc_id", "_new")))
    corrections = with_ledger_ids(removed.select(
        "source_type", "source_id", "product_id", F.col("movement_qty").cast("int").alias("qty"),
        now.alias("created_at"), F.lit("delete").alias("note"),
        F.lit(1).cast("long").alias("change_seq")), ledger, [F.col("source_type"), F.col("source_id")])

    def documents(name: str, kind: str, number: str, new: DataFrame, ids: DataFrame) -> DataFrame:
        gone = removed.filter(F.col("source_type") == kind).select(F.col("source_id").alias("id"))
        rows = t.table(name).unionByName(new.select(*t.table(name).columns))
        since = ids.join(requests.select("request_id", "ts"), "request_id")
        return request_log.current_status(rows.join(gone, "id", "left_anti"), number, kind, statuses,
                                          since)

    moves = done.stock_changes.select(F.col("request_id").alias("id"), "product_id", "qty",
                                      F.col("ts").alias("created_at"))
    changed = stock.snapshot_version(t.inventory, stock.apply_stock_deltas(t.inventory, moves, now).join(
        moves.select("product_id").distinct(), "product_id", "left_semi"))
    added = SCHEMAS["inventory_movements"].fieldNames()
    return {
        "products": t.products.unionByName(received["products"]),
        "inbound_records": documents("inbound_records", "inbound", "inbound_number",
                                     received["inbound_records"], received["posted_receipts"]),
        "outbound_records": documents("outbound_records", "outbound", "outbound_number",
                                      shipped["outbound_records"], shipped["posted_shipments"]),
        "inventory": t.inventory.join(changed, "product_id", "left_anti").unionByName(changed),
        "inventory_movements": received["inventory_movements"].unionByName(
            shipped["inventory_movements"]).unionByName(corrections.select(*added)),
        "tracking": shipped["tracking"], "tracking_updates": shipped["tracking_updates"],
        "rejects": received["rejects"].unionByName(shipped["rejects"]),
    }
