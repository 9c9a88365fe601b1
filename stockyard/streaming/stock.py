"""Streams over the change feed and the request log that keep stock current.

Each stream has a batch counterpart and, drained to the end, gives the same
result: balances (ledger sums), ledger rows of the change feed, and stock
admission of shipment requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stockyard.functions.batches import admit_with_state
from stockyard.functions.columns import classify_stock, is_missing
from stockyard.operators.cleaning import (REQUIRED, exact_name_products, request_quantity,
                                          resolve_products)
from stockyard.operators.ledger import balance_entries, change_movements
from stockyard.operators.ordering import freeze, running_balance
from stockyard.operators.posting import snapshot_opening
from stockyard.sources.requests import KIND_PATHS, ingest_requests, requests_of
from stockyard.streaming.runner import (batch_rows, latest_per_key, read_stream, run_append,
                                        run_batches, write_batch)

CHANGE_DELAY = "3 days"
REQUEST_DELAY = "6 hours"


def distinct_change_stream(changes: DataFrame, delay: str = CHANGE_DELAY) -> DataFrame:
    """Changes with redeliveries (same change_id, within ``delay`` of the
    newest changed_at seen) dropped; the dedup state expires with the watermark."""
    return changes.withWatermark("changed_at", delay).dropDuplicatesWithinWatermark(["change_id"])


def stream_stock_balance(spark: SparkSession, source: str, out_dir: str,
                         delay: str = CHANGE_DELAY, available_now: bool = True) -> DataFrame:
    """Keep each product's balance current from the change feed.

    Balances are a streaming sum in update mode; each micro-batch's changed
    balances are written under its batch id (a batch replayed after a restart
    is a new attempt, and one attempt per batch is read), and the current
    balance is the newest row per product.
    """
    changes = distinct_change_stream(read_stream(spark, source, "doc_changes"), delay)
    balances = (balance_entries(changes).groupBy("product_id")
                .agg(F.sum("qty").alias("balance")))
    table = f"{out_dir}/balances"
    query = run_batches(balances, lambda b, i: write_batch(b, table, i),
                        f"{out_dir}/_checkpoint", "update", available_now)
    if not available_now:
        return query
    return latest_per_key(spark, table, ["product_id"])


def stream_ledger_from_changes(spark: SparkSession, source: str, out_dir: str,
                               delay: str = CHANGE_DELAY, available_now: bool = True) -> DataFrame:
    """Append the ledger rows of each change once, across restarts."""
    changes = distinct_change_stream(read_stream(spark, source, "doc_changes"), delay)
    table = f"{out_dir}/movements"
    query = run_append(change_movements(changes), table, f"{out_dir}/_checkpoint",
                       available_now=available_now)
    if not available_now:
        return query
    return spark.read.parquet(table)


def stream_stock_alerts(spark: SparkSession, source: str, products: DataFrame, out_dir: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise an alert for every ledger row that makes a product run low, run out or recover.

    Files arrive in order of their rows' ids.  Each micro-batch goes on from the
    stock that the batches before it left, and writes its alerts and the stock
    of the products it moved under its batch id, so a batch repeated after a
    stop repeats nothing.  A batch's running stock is computed in chunks: a
    product with most of the rows is spread over many tasks.
    """
    alerts, levels = f"{out_dir}/alerts", f"{out_dir}/stock"
    safety = products.select(F.col("id").alias("product_id"), "safety_stock")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = latest_per_key(batch.sparkSession, levels, ["product_id"], before=batch_id)
        opening = None if known is None else known.withColumnRenamed("stock", "opening")
        moved = running_balance(batch.select("id", "product_id", "qty"), "product_id", ["id"], "qty",
                                opening)
        moved = freeze(moved.withColumn("stock_before", F.col("stock_after")
                                        - F.coalesce("qty", F.lit(0))).join(safety, "product_id", "left"))
        changed = moved.select(
            F.col("id").alias("movement_id"), "product_id", "stock_before", "stock_after",
            classify_stock("stock_before", "safety_stock").alias("old_status"),
            classify_stock("stock_after", "safety_stock").alias("new_status"))
        write_batch(changed.filter("old_status != new_status"), alerts, batch_id)
        write_batch(moved.groupBy("product_id").agg(F.max_by("stock_after", "id").alias("stock")),
                    levels, batch_id)

    query = run_batches(read_stream(spark, source, "inventory_movements", max_files_per_trigger), handle,
                        f"{out_dir}/_checkpoint", "append", available_now)
    return batch_rows(spark, alerts).drop("batch_id", "attempt") if available_now else query


ADMISSION_SCHEMA = ("request_id long, product_id long, accepted boolean, stock_before long, "
                    "stock_after long")


# Products are decided in this many groups, each with its stock in one state.
# Spark hands groups to Python one by one, which costs far more than the few
# rows of a product.  A checkpoint belongs to one number of groups.
ADMISSION_GROUPS = 512


def admission_input(requests: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows for stateful admission: complete receipts of known products (adding
    stock) and every shipment request, ``refused`` if it fails before its stock
    is looked at.  ``requests`` is read once."""
    receipt = F.col("kind") == "receipt"
    names = exact_name_products(products).select(F.col("name").alias("product_name"),
                                                 F.col("product_id").alias("_named"))
    rows = (resolve_products(requests_of(requests, "receipt", "shipment"), products)
            .join(names, "product_name", "left")
            .withColumn("product_id", F.when(receipt, F.col("_named")).otherwise(F.col("product_id"))))
    for f in REQUIRED["receipt"]:
        rows = rows.filter(~receipt | ~is_missing(f))
    rows = rows.filter(~receipt | F.col("product_id").isNotNull())
    q = request_quantity()
    refused = is_missing("customer") | is_missing("product_name") | (q <= 0)
    rows = rows.select("request_id", "product_id", receipt.alias("receipt"), q.alias("quantity"),
                       F.coalesce(refused, F.lit(False)).alias("refused"))
    return rows.join(snapshot_opening(inventory), "product_id", "left")


def stream_admit_shipments(spark: SparkSession, source: str, products: DataFrame,
                           inventory: DataFrame, out_dir: str, delay: str = REQUEST_DELAY,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Admit shipment requests as they arrive, receipts adding stock, with
    per-product stock kept as checkpointed state.  A decision, once written,
    never changes; within a micro-batch requests are decided in request_id order.
    ``max_files_per_trigger`` bounds a micro-batch, and so the rows of one
    group of products held together in one task.
    """
    # Only these requests need to be remembered to find repeated lines.
    posted = [path for path, kind in KIND_PATHS.items() if kind in ("receipt", "shipment")]
    log = (read_stream(spark, source, "api_requests", max_files_per_trigger)
           .withWatermark("ts", delay)
           .filter((F.col("method") == "POST") & F.col("path").isin(*posted))
           .dropDuplicatesWithinWatermark(["request_id"]))
    rows = admission_input(ingest_requests(log, dedupe=False), products, inventory)
    # Requests without a product need no stock, so any group will do.
    group = F.pmod(F.xxhash64(F.coalesce("product_id", "request_id")), F.lit(ADMISSION_GROUPS))
    none = F.lit(0).cast("long")
    decided = rows.select(
        group.alias("_group"), "request_id", F.coalesce("product_id", none).alias("product_id"),
        F.col("product_id").isNotNull().alias("known"), "receipt", "refused",
        F.coalesce(F.col("quantity").cast("long"), none).alias("quantity"),
        F.coalesce("opening", none).alias("opening"),
    ).groupBy("_group").applyInPandasWithState(
        admit_with_state, ADMISSION_SCHEMA, "products array<long>, stocks array<long>", "append",
        GroupStateTimeout.NoTimeout)
    table = f"{out_dir}/decisions"
    query = run_append(decided, table, f"{out_dir}/_checkpoint", available_now=available_now)
    if not available_now:
        return query
    return spark.read.parquet(table)
