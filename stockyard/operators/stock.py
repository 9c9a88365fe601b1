"""Stock: snapshot rows, ledger balances, effective stock, classes and drift.

Stock has two sources.  The ``inventory`` snapshot is a table of stock per
product (sometimes missing, sometimes repeated); the ``inventory_movements``
ledger holds signed movements.  Listings prefer the ledger when a product
has any movement, and fall back to the snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import classify_stock, utc_day
from stockyard.operators.ordering import running_balance, with_position

SNAPSHOT_FIELDS = ["current_stock", "reserved_stock", "available_stock", "last_updated"]


def snapshot_rows(inventory: DataFrame) -> DataFrame:
    """One row per product: the values of its lowest-id snapshot row, plus
    ``snapshot_rows``, how many rows it has.

    ``min_by`` is an ordinary aggregate, so it combines map-side and a product
    with many snapshot rows never gathers them in one place.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in SNAPSHOT_FIELDS]), F.col("id"))
    return (inventory.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(first.alias("_s"), F.count(F.lit(1)).alias("snapshot_rows"),
                 F.min("id").alias("snapshot_id"))
            .select("product_id", *[F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_FIELDS],
                    "snapshot_rows", "snapshot_id"))


def ledger_sums(movements: DataFrame) -> DataFrame:
    """Per product: ``ledger_qty`` (sum of signed qty) and ``ledger_rows``."""
    return (movements.groupBy("product_id")
            .agg(F.coalesce(F.sum(F.col("qty").cast("long")), F.lit(0).cast("long")).alias("ledger_qty"),
                 F.count(F.lit(1)).alias("ledger_rows")))


def effective_stock(products: DataFrame, inventory: DataFrame,
                    movements: DataFrame | None = None) -> DataFrame:
    """Per product: current, available and reserved stock and the source used.

    With any ledger row, current and available stock are the ledger sum
    ('ledger'); else the lowest-id snapshot row's values, NULL as 0
    ('snapshot'); else 0 ('none').  Reserved stock is the snapshot's, 0 when
    missing, and is not subtracted.  Without a ledger table the snapshot is used.
    """
    p = products.select(F.col("id").alias("product_id"))
    snap = snapshot_rows(inventory)
    out = p.join(snap, "product_id", "left")
    if movements is not None:
        out = out.join(ledger_sums(movements), "product_id", "left")
        has_ledger = F.coalesce(F.col("ledger_rows"), F.lit(0)) > 0
    else:
        out = out.withColumn("ledger_qty", F.lit(None).cast("long"))
        has_ledger = F.lit(False)
    has_snap = F.col("snapshot_rows").isNotNull()

    def pick(c: str) -> Column:
        return (F.when(has_ledger, F.col("ledger_qty"))
                .when(has_snap, F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")))
                .otherwise(F.lit(0).cast("long")))

    return out.select(
        "product_id",
        pick("current_stock").alias("current_stock"),
        pick("available_stock").alias("available_stock"),
        F.coalesce(F.col("reserved_stock").cast("long"), F.lit(0).cast("long")).alias("reserved_stock"),
        F.when(has_ledger, "ledger").when(has_snap, "snapshot").otherwise("none").alias("source"),
    )


def inventory_rows(products: DataFrame, inventory: DataFrame, movements: DataFrame | None,
                   as_of: Column, search: str | None = None, category: str | None = None) -> DataFrame:
    """Every product with its effective stock and class, in no order.

    Searches name, SKU and description; filters on category.  ``last_updated``
    is ``as_of`` when a ledger is supplied, else the snapshot's.
    """
    from stockyard.functions.columns import any_contains_ci

    prods = products
    if search:
        prods = prods.filter(any_contains_ci(["name", "sku", "description"], search))
    if category:
        prods = prods.filter(F.col("category") == category)
    eff = effective_stock(prods, inventory, movements)
    rows = prods.join(eff, prods["id"] == eff["product_id"], "left")
    if movements is not None:
        last = as_of
    else:
        last = snapshot_rows(inventory).select("product_id", F.col("last_updated").alias("_lu"))
        rows = rows.join(last, "product_id", "left")
        last = F.col("_lu")
    return rows.select(
        "id", "created_at", "sku", "name", "category", "safety_stock", "current_stock",
        "available_stock", "reserved_stock", last.cast("timestamp").alias("last_updated"),
        classify_stock("current_stock", "safety_stock").alias("stock_status"))


def inventory_listing(products: DataFrame, inventory: DataFrame, movements: DataFrame | None,
                      as_of: Column, search: str | None = None, category: str | None = None,
                      order: list[Column] | None = None) -> DataFrame:
    """The rows of ``inventory_rows``, ranked in ``position``.

    The default order is the product's ``created_at`` descending (NULLs last), ties by id.
    """
    order = order or [F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last()]
    ranked = with_position(
        inventory_rows(products, inventory, movements, as_of, search, category), order)
    return ranked.select("sku", "name", "category", "safety_stock", "current_stock",
                         "available_stock", "reserved_stock", "last_updated", "stock_status",
                         "position")


def low_stock_alerts(listing: DataFrame) -> DataFrame:
    """Products of a listing that are low or out of stock, with the shortfall."""
    return (listing.filter(F.col("stock_status").isin("low-stock", "out-of-stock"))
            .select("sku", "name", "category", "current_stock", "safety_stock", "stock_status",
                    (F.col("safety_stock").cast("long") - F.col("current_stock")).alias("shortfall")))


def snapshot_classes(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Class each product's snapshot stock (lowest-id row) against its safety stock."""
    snap = snapshot_rows(inventory).select("product_id", F.col("current_stock").alias("stock"))
    return (products.select(F.col("id").alias("product_id"), "safety_stock")
            .join(snap, "product_id", "left")
            .select("product_id", "stock", "safety_stock",
                    classify_stock("stock", "safety_stock").alias("stock_status")))


def ledger_balance(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Per product: the sum of its signed ledger movements, 0 when none."""
    sums = ledger_sums(movements)
    return (products.select(F.col("id").alias("product_id"), "sku", "name")
            .join(sums, "product_id", "left")
            .select("product_id", "sku", "name",
                    F.coalesce("ledger_qty", F.lit(0).cast("long")).alias("calc_current_stock")))


def reconcile_stock(products: DataFrame, inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Snapshot stock, ledger balance and their difference per product."""
    snap = snapshot_rows(inventory)
    sums = ledger_sums(movements)
    rows = (products.select(F.col("id").alias("product_id"))
            .join(snap, "product_id", "left").join(sums, "product_id", "left"))
    snapshot_stock = F.col("current_stock").cast("long")
    ledger_stock = F.coalesce("ledger_qty", F.lit(0).cast("long"))
    diff = ledger_stock - F.coalesce(snapshot_stock, F.lit(0).cast("long"))
    n_rows = F.coalesce(F.col("snapshot_rows"), F.lit(0)).cast("long")
    return rows.select(
        "product_id", snapshot_stock.alias("snapshot_stock"), n_rows.alias("snapshot_rows"),
        ledger_stock.alias("ledger_stock"), diff.alias("diff"),
        ((diff != 0) | (n_rows != 1)).alias("drift"))


def running_stock(movements: DataFrame) -> DataFrame:
    """Stock after each ledger row per product, raw and held at zero.

    Rows follow (created_at, id) with NULL created_at first; the opening is 0.
    """
    rows = movements.select("id", "product_id", "qty", "created_at")
    out = running_balance(rows, "product_id", ["created_at", "id"], "qty")
    return out.select("id", "product_id", "qty", "stock_after", "floored_after")


def daily_closing_stock(movements: DataFrame) -> DataFrame:
    """Per product and UTC day with movement: net, moves and the closing balance.

    The ledger is first reduced to one row per (product, day), so the running
    sum runs over days, not over movements.
    """
    days = (movements.filter(F.col("created_at").isNotNull())
            .groupBy("product_id", utc_day("created_at").alias("day"))
            .agg(F.sum(F.col("qty").cast("long")).alias("net"), F.count(F.lit(1)).alias("moves")))
    w = (Window.partitionBy("product_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("product_id", "day", "net", "moves", F.sum("net").over(w).alias("closing"))


def opening_stock_movements(products: DataFrame, inventory: DataFrame, movements: DataFrame,
                            as_of: Column) -> DataFrame:
    """Opening 'adjust' movements for products whose snapshot stock the ledger hides.

    One row per product with no ledger row whose lowest-id snapshot row has a
    non-NULL, non-zero current stock.
    """
    snap = snapshot_rows(inventory)
    moved = movements.select("product_id").distinct()
    return (products.select(F.col("id").alias("product_id"))
            .join(moved, "product_id", "left_anti")
            .join(snap, "product_id")
            .filter(F.col("current_stock").isNotNull() & (F.col("current_stock") != 0))
            .select("product_id", F.col("current_stock").alias("qty"),
                    F.lit("adjust").alias("source_type"), F.lit(None).cast("long").alias("source_id"),
                    F.lit("adjust").alias("note"), F.lit(0).cast("long").alias("change_seq"),
                    F.coalesce(F.col("last_updated"), as_of).alias("created_at")))


def apply_stock_deltas(inventory: DataFrame, movements: DataFrame, as_of: Column,
                       only_after_last_update: bool = False) -> DataFrame:
    """Snapshot stock per product after applying movements (product_id, qty,
    created_at, id) in (created_at, id) order, current and available stock
    each held at 0 or above after every movement.

    Per product the lowest-id snapshot row is the starting point (missing or
    NULL counts as 0).  With ``only_after_last_update`` only movements after
    that row's ``last_updated`` apply (all of them when it has no time or the
    product has no row).  Products with movements get ``as_of`` as their
    update time.  Returns product_id, snapshot_id (NULL for a new row) and the
    stock columns.
    """
    snap = snapshot_rows(inventory)
    mv = movements.select("id", "product_id", "qty", "created_at")
    if only_after_last_update:
        mv = (mv.join(snap.select("product_id", F.col("last_updated").alias("_since")),
                      "product_id", "left")
              .filter(F.col("_since").isNull() | (F.col("created_at") > F.col("_since")))
              .drop("_since"))

    # With opening O, the floored value after the last movement is
    # O + S - min(0, O + M), where S is the sum of the pending qty and M the
    # lowest running sum of them (opening 0).  One ordered pass serves both
    # current and available stock.
    run = running_balance(mv, "product_id", ["created_at", "id"], "qty")
    pend = run.groupBy("product_id").agg(F.sum(F.col("qty").cast("long")).alias("_s"),
                                         F.min("stock_after").alias("_m"))
    keys = snap.select("product_id").unionByName(pend.select("product_id")).distinct()
    out = keys.join(snap, "product_id", "left").join(pend, "product_id", "left")
    pending = F.col("_s").isNotNull()
    zero = F.lit(0).cast("long")

    def refreshed(c: str) -> Column:
        o = F.coalesce(F.col(c).cast("long"), zero)
        return F.when(pending, o + F.col("_s") - F.least(zero, o + F.col("_m"))).otherwise(o)

    return out.select(
        "product_id", "snapshot_id",
        refreshed("current_stock").alias("current_stock"),
        refreshed("available_stock").alias("available_stock"),
        F.coalesce(F.col("reserved_stock").cast("long"), zero).alias("reserved_stock"),
        F.when(pending, as_of).otherwise(F.col("last_updated")).alias("last_updated"))


def refresh_stock_snapshot(inventory: DataFrame, movements: DataFrame, as_of: Column) -> DataFrame:
    """Bring the snapshot up to date with movements after its last update.

    Per product, the lowest-id snapshot row is kept.  Movements after its
    ``last_updated`` (all of them without a row or a time) apply in
    (created_at, id) order, and current and available stock each become
    max(0, value + qty) after every movement.
    """
    return apply_stock_deltas(inventory, movements, as_of, only_after_last_update=True).drop(
        "snapshot_id")


def snapshot_version(inventory: DataFrame, stock: DataFrame) -> DataFrame:
    """The next snapshot table: one row per product of ``stock`` (as returned by
    ``apply_stock_deltas``), keeping the product's lowest snapshot id and giving
    new rows ids after the largest one."""
    from stockyard.operators.posting import next_ids

    kept = stock.filter(F.col("snapshot_id").isNotNull()).withColumnRenamed("snapshot_id", "id")
    fresh = next_ids(stock.filter(F.col("snapshot_id").isNull()).drop("snapshot_id"), inventory,
                     [F.col("product_id")], name="id")
    rows = kept.unionByName(fresh)
    return rows.select("id", "product_id", F.col("current_stock").cast("int").alias("current_stock"),
                       F.col("reserved_stock").cast("int").alias("reserved_stock"),
                       F.col("available_stock").cast("int").alias("available_stock"),
                       "last_updated")


def dashboard_stats(inventory: DataFrame, inbound: DataFrame, outbound: DataFrame,
                    orders: DataFrame, as_of: Column) -> DataFrame:
    """One row: total snapshot stock, receipts and shipments created on the
    ``as_of`` day, and orders in 'processing' or 'shipped'.  Empty inputs give 0.
    """
    start = F.date_trunc("day", as_of)
    today = (F.col("created_at") >= start) & (F.col("created_at") < start + F.expr("INTERVAL 1 DAY"))
    zero = F.lit(0).cast("long")

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias(name))

    stock = inventory.agg(F.coalesce(F.sum(F.col("current_stock").cast("long")), zero).alias("total_stock"))
    # Filters, unlike conditional counts, reach the table scans.
    inb = count(inbound.filter(today), "inbound_today")
    outb = count(outbound.filter(today), "outbound_today")
    transit = count(orders.filter(F.col("status").isin("processing", "shipped")), "orders_in_transit")
    # Each side is a one-row global aggregate.
    return (stock.crossJoin(inb).crossJoin(outb).crossJoin(transit)
            .select(F.coalesce("total_stock", zero).alias("total_stock"),
                    F.coalesce("inbound_today", zero).alias("inbound_today"),
                    F.coalesce("outbound_today", zero).alias("outbound_today"),
                    F.coalesce("orders_in_transit", zero).alias("orders_in_transit")))


def stock_movement_history(movements: DataFrame) -> DataFrame:
    """Per product and UTC month with ledger rows: units received (receipt
    'auto' rows), units shipped (shipment 'auto' rows, as a positive number),
    corrections (every other row: opening adjustments, edits, relinks,
    deletions), net change, row count and the closing balance.

    The ledger is reduced to one row per (product, month) first, so the
    running balance runs over months, not over movements.
    """
    zero = F.lit(0).cast("long")
    q = F.col("qty").cast("long")
    auto = F.coalesce(F.col("note"), F.lit("")) == "auto"
    months = (movements.filter(F.col("created_at").isNotNull())
              .groupBy("product_id", F.trunc(utc_day("created_at"), "month").alias("month"))
              .agg(F.coalesce(F.sum(F.when(auto & (F.col("source_type") == "inbound"), q)), zero).alias("received"),
                   F.coalesce(-F.sum(F.when(auto & (F.col("source_type") == "outbound"), q)), zero).alias("shipped"),
                   F.coalesce(F.sum(F.when(~auto | ~F.col("source_type").isin("inbound", "outbound"), q)), zero)
                   .alias("corrections"),
                   F.coalesce(F.sum(q), zero).alias("net"), F.count(F.lit(1)).alias("moves")))
    w = (Window.partitionBy("product_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("closing", F.sum("net").over(w))


def slow_moving_stock(products: DataFrame, inventory: DataFrame, movements: DataFrame | None,
                      outbound: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Products with effective stock above 0 that no shipment has taken in the
    ``days`` days before ``as_of`` (or ever): the stock tying up space."""
    eff = effective_stock(products, inventory, movements).filter(F.col("current_stock") > 0)
    last = outbound.groupBy("product_id").agg(F.max("created_at").alias("last_shipped_at"))
    rows = (eff.select("product_id", "current_stock")
            .join(products.select(F.col("id").alias("product_id"), "sku", "name", "category"),
                  "product_id")
            .join(last, "product_id", "left"))
    cutoff = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    stale = F.col("last_shipped_at").isNull() | (F.col("last_shipped_at") < cutoff)
    return rows.filter(stale).select(
        "product_id", "sku", "name", "category", "current_stock", "last_shipped_at",
        F.datediff(F.to_date(as_of), utc_day("last_shipped_at")).alias("days_since_shipment"))


def fifo_stock_value(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Per product with a receipt: units received, shipped and on hand, and what those cost.

    Shipped units use up the oldest receipts first, so what remains of a
    receipt is the running total of received units less all shipped ones, up
    to its own quantity.  Only quantities above 0 count.
    """
    units = F.col("quantity").cast("long")
    received = inbound.filter(F.col("quantity") > 0).select(
        "id", "product_id", units.alias("quantity"), "unit_price", "created_at")
    shipped = (outbound.filter(F.col("quantity") > 0).groupBy("product_id")
               .agg(F.sum(units).alias("shipped")))
    queued = running_balance(received, "product_id", ["created_at", "id"], "quantity").join(
        shipped, "product_id", "left").withColumn("shipped", F.coalesce("shipped", F.lit(0).cast("long")))
    rest = queued.withColumn("_rest", F.greatest(
        F.lit(0).cast("long"), F.least("quantity", F.col("stock_after") - F.col("shipped"))))
    return rest.groupBy("product_id").agg(
        F.sum("quantity").alias("received"), F.max("shipped").alias("shipped"),
        F.sum("_rest").alias("on_hand"),
        F.coalesce(F.sum(F.col("_rest") * F.col("unit_price")), F.lit(0.0)).alias("stock_value"),
        F.sum(F.when(F.col("unit_price").isNull(), F.col("_rest")).otherwise(0)).alias("unpriced_units"))
