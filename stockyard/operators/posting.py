"""Posting receipts and shipments in bulk: ids, document numbers, new
products, stock admission and the per-request outcome.

The decisions of a batch are computed once, as DataFrames; every output
(new document rows, ledger rows, stock changes, rejects) derives from that
one set of decisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.batches import admit_batches, skip_taken
from stockyard.functions.columns import blank_to_null, is_missing, normalize_date
from stockyard.operators.cleaning import (REQUIRED, exact_name_products, request_quantity,
                                          resolve_products, stored_notes)
from stockyard.operators.ordering import freeze, running_balance, with_position
from stockyard.operators.stock import snapshot_rows


def request_order() -> list[Column]:
    """Arrival order of requests: (ts, request_id)."""
    return [F.col("ts").asc_nulls_first(), F.col("request_id").asc()]


def next_ids(rows: DataFrame, existing: DataFrame, order: list[Column], name: str = "new_id",
             id_col: str = "id") -> DataFrame:
    """Consecutive ids after the largest existing id (from 1 when empty), in ``order``."""
    ranked = with_position(rows, order, name="_pos")
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0).cast("long")).alias("_base"))
    # ``base`` is a one-row global aggregate.
    return (ranked.crossJoin(base)
            .withColumn(name, (F.col("_base") + F.col("_pos")).cast("long"))
            .drop("_pos", "_base"))


def doc_counters(numbers: DataFrame, prefix: str, number_col: str = "number") -> DataFrame:
    """(day, seq): the largest count issued per day among ``<prefix>yyyyMMdd-<n>``."""
    pattern = rf"^{prefix}(\d{{8}})-(\d+)$"
    found = numbers.filter(F.col(number_col).rlike(pattern)).select(
        F.regexp_extract(number_col, pattern, 1).alias("day"),
        F.regexp_extract(number_col, pattern, 2).try_cast("long").alias("seq"))
    return found.groupBy("day").agg(F.max("seq").alias("seq"))


def assign_doc_numbers(rows: DataFrame, prefix: str, existing_numbers: DataFrame,
                       number_col: str | None, time_col: str = "ts",
                       order: list[Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fill empty numbers with ``<prefix><yyyyMMdd>-<n>``, n padded to at least
    4 digits and never cut, counting per UTC day of ``time_col`` on from the
    largest number already issued that day.  Supplied numbers are kept and use
    up no count.

    Returns (rows with ``doc_number`` and ``generated``, new counters per day).
    The per-day count is a chunked running count, so a very busy day is not
    numbered in one task.
    """
    order = order or request_order()
    if number_col is None:
        need, kept = rows, None
    else:
        need = rows.filter(is_missing(number_col))
        kept = rows.filter(~is_missing(number_col))
    need = need.withColumn("_day", F.date_format(F.col(time_col), "yyyyMMdd"))
    counted = running_balance(need, "_day", order, F.lit(1))
    counters = doc_counters(existing_numbers, prefix).withColumnRenamed("day", "_day")
    numbered = (counted.join(counters, "_day", "left")
                .withColumn("_seq", F.coalesce(F.col("seq"), F.lit(0).cast("long"))
                            + F.col("stock_after"))
                .withColumn("doc_number", F.concat(F.lit(prefix), F.col("_day"), F.lit("-"),
                                                   F.format_string("%04d", F.col("_seq"))))
                .withColumn("generated", F.lit(True)))
    new_counters = (numbered.groupBy(F.col("_day").alias("ymd"))
                    .agg(F.max("_seq").alias("seq"))
                    .select(F.lit(prefix).alias("prefix"), F.to_date("ymd", "yyyyMMdd").alias("ymd"),
                            "seq"))
    numbered = numbered.drop("_day", "seq", "_seq", "stock_after", "floored_after")
    if kept is not None:
        numbered = numbered.unionByName(
            kept.withColumn("doc_number", F.col(number_col)).withColumn("generated", F.lit(False)))
    return numbered, new_counters


def number_receipts(receipts: DataFrame, inbound: DataFrame) -> DataFrame:
    """(request_id, ts, doc_number, generated): the given number of each receipt, or the
    day's next one that is neither stored nor given to an earlier receipt."""
    existing = inbound.select(F.col("inbound_number").alias("number"))
    numbered, _ = assign_doc_numbers(receipts.select("request_id", "ts", "inbound_number"), "IN",
                                     existing, "inbound_number")
    numbered = numbered.select("request_id", "ts", "doc_number", "generated").withColumn(
        "stem", F.regexp_extract("doc_number", r"^(IN\d{8}-)\d+$", 1))
    days = numbered.filter(~F.col("generated") & (F.col("stem") != "")).select("stem").distinct()
    if days.isEmpty():
        return numbered.drop("stem")
    # Few clients give numbers that look generated; only their days are walked in order.
    walked = numbered.join(days, "stem", "left_semi")
    return numbered.join(days, "stem", "left_anti").unionByName(
        walked.groupBy("stem").applyInPandas(skip_taken, numbered.schema)).drop("stem")


def unknown_names(receipts: DataFrame, products: DataFrame, products_for_ids: DataFrame | None = None
                  ) -> DataFrame:
    """New 'general' products, one per distinct receipt product name that no
    product has exactly, ids continuing after the largest product id in order
    of the name's first request."""
    known = products.select(F.col("name").alias("product_name"))
    first = (receipts.join(known, "product_name", "left_anti")
             .groupBy("product_name")
             .agg(F.min(F.struct("ts", "request_id")).alias("_first")))
    first = first.select("product_name", F.col("_first.ts").alias("ts"),
                         F.col("_first.request_id").alias("request_id"))
    ids = next_ids(first, products_for_ids if products_for_ids is not None else products,
                   request_order())
    return ids.select(F.col("product_name").alias("name"), F.col("new_id").alias("id"),
                      F.concat(F.lit("SKU"), F.format_string("%013d", F.col("new_id"))).alias("sku"),
                      F.lit("general").alias("category"), F.lit(0).alias("current_stock"))


# Output of the admission pass.
ADMIT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("stock_before", T.LongType()),
    T.StructField("stock_after", T.LongType()),
])


def admit(requests: DataFrame, opening: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decide requests (request_id, product_id, quantity, ts) per product in
    arrival order: accept when the stock covers the quantity, and only then
    lower it.  ``opening`` is (product_id, opening); missing means 0.

    This is not a running sum (stock 10, requests 7, 5, 3: accept, reject,
    accept), so each product is one sequential pass.  Rows are hash-partitioned
    by product and sorted within partitions; only the key, order and quantity
    columns go to Python.
    """
    spark = requests.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (requests.select("request_id", "product_id", "quantity", "ts")
            .join(opening.select("product_id", F.col("opening").cast("long")), "product_id", "left")
            .withColumn("opening", F.coalesce("opening", F.lit(0).cast("long"))))
    ordered = (rows.repartition(n, "product_id")
               .sortWithinPartitions("product_id", F.col("ts").asc_nulls_first(), "request_id")
               .select("request_id", "product_id", "quantity", "opening"))
    return ordered.mapInPandas(admit_batches, ADMIT_SCHEMA)


def snapshot_opening(inventory: DataFrame) -> DataFrame:
    """(product_id, opening): current stock of the lowest-id snapshot row, NULL as 0."""
    return snapshot_rows(inventory).select(
        "product_id", F.coalesce(F.col("current_stock"), F.lit(0)).cast("long").alias("opening"))


def admit_shipment_requests(shipments: DataFrame, products: DataFrame,
                            inventory: DataFrame) -> DataFrame:
    """Admission of shipment requests that resolve to a product with a parsed
    quantity above 0, against snapshot stock."""
    resolved = resolve_products(shipments, products).filter(F.col("matched"))
    rows = resolved.withColumn("quantity", request_quantity()).filter(F.col("quantity") > 0)
    return admit(rows, snapshot_opening(inventory))


def post_shipments(shipments: DataFrame, products: DataFrame, inventory: DataFrame,
                   outbound: DataFrame, as_of: Column) -> DataFrame:
    """Outcome per shipment request, in (ts, request_id) order.

    Reasons, first wins: 'missing_field' (customer or product name),
    'unknown_product', 'bad_quantity' (not above 0), 'insufficient_stock'.
    Accepted requests get an OUT number and their stored notes.
    """
    resolved = resolve_products(shipments, products).withColumn("_q", request_quantity())
    missing = is_missing("customer") | is_missing("product_name")
    pre = (F.when(missing, "missing_field").when(~F.col("matched"), "unknown_product")
           .when(F.col("_q") <= 0, "bad_quantity"))
    staged = resolved.withColumn("_pre", pre)
    candidates = staged.filter(F.col("_pre").isNull()).withColumn("quantity", F.col("_q"))
    # The decisions feed the outcome, numbering and every output table: take
    # them once, so the sequential pass is not repeated per consumer.
    decided = freeze(admit(candidates, snapshot_opening(inventory)).select(
        "request_id", "accepted", "stock_before", "stock_after"))
    rows = staged.join(decided, "request_id", "left")
    reason = F.coalesce(F.col("_pre"), F.when(~F.col("accepted"), F.lit("insufficient_stock")))
    rows = rows.withColumn("reject_reason", reason).withColumn("_ok", reason.isNull())
    accepted = rows.filter(F.col("_ok"))
    existing = outbound.select(F.col("outbound_number").alias("number"))
    numbered, _ = assign_doc_numbers(accepted.select("request_id", "ts"), "OUT", existing, None)
    numbered = numbered.select("request_id", F.col("doc_number").alias("outbound_number"))
    rows = rows.join(numbered, "request_id", "left")
    ok = F.col("_ok")
    return rows.select(
        "request_id", ok.alias("accepted"), "reject_reason",
        F.when(F.col("matched") & ~is_missing("product_name"), F.col("product_id")).alias("product_id"),
        F.col("_q").alias("quantity"), "stock_before", "stock_after", "outbound_number",
        F.when(ok, stored_notes()).alias("notes"))


def post_receipts(receipts: DataFrame, products: DataFrame, inbound: DataFrame,
                  as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Outcome per receipt request, and the new products it creates.

    Reasons, first wins: 'missing_field' (supplier, product name or quantity),
    'duplicate_number' (a given number already stored, or given to or generated
    for an earlier accepted request of the run).  Accepted requests take the product with
    exactly that name (lowest id) or a new 'general' product, and a given or
    generated IN number.
    """
    missing = None
    for f in REQUIRED["receipt"]:
        missing = is_missing(f) if missing is None else (missing | is_missing(f))
    rows = receipts.withColumn("_missing", missing).withColumn("_num", blank_to_null("inbound_number"))
    stored = inbound.select(F.col("inbound_number").alias("_num")).distinct().withColumn("_stored", F.lit(True))
    numbered = freeze(number_receipts(rows.filter(~F.col("_missing")), inbound))
    # Given and generated numbers alike: the first accepted request takes a number.
    firsts = (numbered.groupBy(F.col("doc_number").alias("_num"))
              .agg(F.min(F.struct("ts", "request_id")).alias("_first")))
    rows = rows.join(stored, "_num", "left").join(firsts, "_num", "left")
    dup = F.col("_num").isNotNull() & (
        F.coalesce(F.col("_stored"), F.lit(False))
        | (F.struct("ts", "request_id") != F.col("_first")))
    reason = F.when(F.col("_missing"), "missing_field").when(dup, "duplicate_number")
    rows = rows.withColumn("reject_reason", reason)

    taken = rows.filter(F.col("reject_reason").isNull())
    new_products = unknown_names(taken.select("product_name", "ts", "request_id"), products)
    by_name = exact_name_products(products).withColumnRenamed("name", "product_name")
    new_ids = new_products.select(F.col("name").alias("product_name"), F.col("id").alias("_new_id"))
    numbered = numbered.select("request_id", F.col("doc_number").alias("_doc"))
    rows = (rows.join(by_name, "product_name", "left").join(new_ids, "product_name", "left")
            .join(numbered, "request_id", "left"))
    ok = F.col("reject_reason").isNull()
    ts, _ = normalize_date("event_date", as_of)
    out = rows.select(
        "request_id", ok.alias("accepted"), "reject_reason",
        F.when(ok, F.coalesce("product_id", "_new_id")).alias("product_id"),
        F.when(ok, F.col("product_id").isNull()).alias("new_product"),
        F.when(ok, request_quantity()).alias("quantity"),
        F.when(ok, ts).alias("inbound_time"), F.when(ok, stored_notes()).alias("notes"),
        F.when(ok, F.col("_doc")).alias("inbound_number"),
        F.when(ok, F.lit("completed")).alias("status"))
    return out, new_products


def _max_id(df: DataFrame, name: str) -> DataFrame:
    """One-row table: the largest id of ``df`` (0 when empty)."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias(name))


def receipt_tables(outcome: DataFrame, receipts: DataFrame, new_products: DataFrame,
                   products: DataFrame, inventory: DataFrame, inbound: DataFrame,
                   movements: DataFrame, as_of: Column, stock: bool = True) -> dict[str, DataFrame]:
    """The rows a receipt posting adds or changes, all from one outcome table.

    Appended: receipts (status 'completed'), new products, their zero-stock
    snapshot rows and one 'auto' ledger row per receipt.  Changed: the
    snapshot row of every product a receipt raised (stock held at 0 or above,
    ``last_updated`` stamped).  Plus the rejects with their reasons.

    The accepted receipts are ranked once in request order; receipt and
    ledger ids are the largest stored id plus that rank, and a new product's
    snapshot row id follows from its product id, so no other ranking is run.
    Without ``stock``, the snapshot is left to the caller.
    """
    from stockyard.operators.stock import apply_stock_deltas, snapshot_version
    from stockyard.sources.tables import SCHEMAS

    accepted = (outcome.filter(F.col("accepted"))
                .join(receipts.select("request_id", "ts", "supplier", "user_id"), "request_id"))
    ranked = with_position(accepted, request_order(), name="_pos")
    # One-row global aggregates.
    bases = freeze(_max_id(inbound, "_in").crossJoin(_max_id(movements, "_mv"))
                   .crossJoin(_max_id(inventory, "_inv")).crossJoin(_max_id(products, "_prod")))
    # Every appended table derives from these rows: materialize them once.
    ranked = freeze(ranked.crossJoin(bases))
    new_inbound = ranked.select(
        (F.col("_in") + F.col("_pos")).alias("id"), "inbound_number", "supplier", "product_id",
        "quantity", F.lit(None).cast("double").alias("unit_price"),
        F.lit(None).cast("double").alias("total_amount"), "status", "inbound_time", "notes",
        F.col("user_id").alias("created_by"), as_of.alias("created_at"))
    ledger_rows = ranked.select(
        (F.col("_mv") + F.col("_pos")).alias("id"), "product_id",
        F.col("quantity").alias("qty"), F.lit("inbound").alias("source_type"),
        (F.col("_in") + F.col("_pos")).alias("source_id"), as_of.alias("created_at"),
        F.lit("auto").alias("note"), F.lit(0).cast("long").alias("change_seq"))
    added_products = new_products.select(
        "id", "sku", "name", "category", F.lit(None).cast("string").alias("description"),
        F.lit("piece").alias("unit"), F.lit(0).alias("safety_stock"), as_of.alias("created_at"),
        as_of.alias("updated_at"))
    tables = {
        "posted_receipts": ranked.select("request_id", (F.col("_in") + F.col("_pos")).alias("id")),
        "inbound_records": new_inbound,
        "products": added_products.select(*SCHEMAS["products"].fieldNames()),
        "inventory_movements": ledger_rows.select(*SCHEMAS["inventory_movements"].fieldNames()),
        "rejects": outcome.filter(~F.col("accepted")).select("request_id", "reject_reason"),
    }
    if not stock:
        return tables
    zero_rows = new_products.crossJoin(bases).select(
        (F.col("_inv") + F.col("id") - F.col("_prod")).alias("id"), F.col("id").alias("product_id"),
        F.lit(0).alias("current_stock"), F.lit(0).alias("reserved_stock"),
        F.lit(0).alias("available_stock"), as_of.alias("last_updated"))
    snapshot = inventory.unionByName(zero_rows)
    moves = new_inbound.select("id", "product_id", F.col("quantity").alias("qty"), "created_at")
    touched = moves.select("product_id").unionByName(zero_rows.select("product_id")).distinct()
    changed = apply_stock_deltas(snapshot, moves, as_of).join(touched, "product_id", "left_semi")
    return tables | {"inventory": snapshot_version(snapshot, changed)}


def shipment_tables(outcome: DataFrame, shipments: DataFrame, inventory: DataFrame,
                    outbound: DataFrame, movements: DataFrame, tracking: DataFrame,
                    updates: DataFrame, as_of: Column, stock: bool = True) -> dict[str, DataFrame]:
    """The rows a shipment posting adds or changes, all from one outcome table.

    Appended: shipments (status 'completed', no order), one 'auto' ledger row
    each, and a parcel header with two updates per new shipment number.
    Changed: the snapshot rows of the products shipped.  Plus the rejects.

    The accepted shipments are ranked once in request order; shipment,
    ledger, header and update ids all follow from that rank.  Without ``stock``,
    the snapshot is left to the caller.
    """
    from stockyard.operators.stock import apply_stock_deltas, snapshot_version
    from stockyard.operators.tracking import open_tracking
    from stockyard.sources.tables import SCHEMAS

    ts, _ = normalize_date("event_date", as_of)
    accepted = (outcome.filter(F.col("accepted"))
                .join(shipments.select("request_id", "ts", "customer", "destination",
                                       ts.alias("outbound_time"), "user_id"), "request_id"))
    ranked = with_position(accepted, request_order(), name="_pos")
    # One-row global aggregates; every appended table derives from the ranked
    # rows with these bases, so both are materialized once.
    bases = (_max_id(outbound, "_out").crossJoin(_max_id(movements, "_mv"))
             .crossJoin(_max_id(tracking, "_trk")).crossJoin(_max_id(updates, "_upd")))
    ranked = freeze(ranked.crossJoin(bases))
    new_outbound = ranked.select(
        (F.col("_out") + F.col("_pos")).alias("id"), "outbound_number",
        F.lit(None).cast("long").alias("order_id"), "customer", "product_id", "quantity",
        "destination", F.lit("completed").alias("status"), "outbound_time", "notes",
        F.col("user_id").alias("created_by"), as_of.alias("created_at"))
    ledger_rows = ranked.select(
        (F.col("_mv") + F.col("_pos")).alias("id"), "product_id",
        (-F.col("quantity")).alias("qty"), F.lit("outbound").alias("source_type"),
        (F.col("_out") + F.col("_pos")).alias("source_id"), as_of.alias("created_at"),
        F.lit("auto").alias("note"), F.lit(0).cast("long").alias("change_seq"))
    opened = open_tracking(new_outbound, tracking).select("tracking_number", "current_status",
                                            "current_location", "first_note", "second_note")
    parcels = (ranked.select("outbound_number", "_pos", "_trk", "_upd")
               .join(opened, ranked["outbound_number"] == opened["tracking_number"]))
    headers = parcels.select(
        (F.col("_trk") + F.col("_pos")).alias("id"), "tracking_number",
        F.lit(None).cast("long").alias("order_id"), "current_status", "current_location",
        F.lit(None).cast("date").alias("estimated_delivery"), as_of.alias("created_at"),
        as_of.alias("updated_at"))
    first = parcels.select(
        (F.col("_upd") + 2 * F.col("_pos") - 1).alias("id"), (F.col("_trk") + F.col("_pos")).alias("tracking_id"),
        F.col("current_status").alias("status"), F.col("current_location").alias("location"),
        as_of.alias("update_time"), F.col("first_note").alias("notes"))
    second = parcels.select(
        (F.col("_upd") + 2 * F.col("_pos")).alias("id"), (F.col("_trk") + F.col("_pos")).alias("tracking_id"),
        F.col("current_status").alias("status"), F.col("current_location").alias("location"),
        (as_of + F.expr("INTERVAL 1 SECOND")).alias("update_time"),
        F.col("second_note").alias("notes"))
    tables = {
        "posted_shipments": ranked.select("request_id", (F.col("_out") + F.col("_pos")).alias("id")),
        "outbound_records": new_outbound,
        "inventory_movements": ledger_rows.select(*SCHEMAS["inventory_movements"].fieldNames()),
        "tracking": headers.select(*SCHEMAS["tracking"].fieldNames()),
        "tracking_updates": first.unionByName(second).select(*SCHEMAS["tracking_updates"].fieldNames()),
        "rejects": outcome.filter(~F.col("accepted")).select("request_id", "reject_reason"),
    }
    if not stock:
        return tables
    moves = new_outbound.select("id", "product_id", (-F.col("quantity")).alias("qty"), "created_at")
    changed = apply_stock_deltas(inventory, moves, as_of).join(
        moves.select("product_id").distinct(), "product_id", "left_semi")
    return tables | {"inventory": snapshot_version(inventory, changed)}
