"""Folding automatically created products into the products whose names they repeat.

Posting a receipt with an unknown product name creates a product.  A misspelt
case or an outer space is enough, so one article ends up under several ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.stock import snapshot_rows

# What posting gives to the products that it creates.
AUTOMATIC_CATEGORY = "general"
AUTOMATIC_SKU = r"\ASKU[0-9]{13}\z"


def product_merges(products: DataFrame) -> DataFrame:
    """(product_id, survivor_id): each automatic product that another one of equal name replaces.

    Names are equal if they differ at most in case and outer spaces.  The
    survivor is the lowest-id product that isn't automatic, else the lowest-id
    automatic one.  Products without a name are never merged.
    """
    automatic = F.coalesce((F.col("category") == AUTOMATIC_CATEGORY)
                           & F.col("sku").rlike(AUTOMATIC_SKU), F.lit(False))
    named = products.select("id", F.upper(F.trim("name")).alias("key"), automatic.alias("automatic"))
    survivors = (named.groupBy("key").agg(
        F.coalesce(F.min(F.when(~F.col("automatic"), F.col("id"))), F.min("id")).alias("survivor_id")))
    return (named.filter("automatic").join(survivors, "key").filter("id != survivor_id")
            .select(F.col("id").alias("product_id"), "survivor_id"))


def merged_rows(merges: DataFrame, tables: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """``merges`` with the number of rows that move in each of ``tables`` and the stock that moves."""
    rows = None
    for name, df in tables.items():
        part = df.select("product_id", F.lit(name).alias("table"))
        rows = part if rows is None else rows.unionByName(part)
    # Counted before the join, so a much used product is one row there.
    counts = rows.groupBy("product_id").agg(
        *[F.count(F.when(F.col("table") == name, 1)).alias(name) for name in tables])
    stock = snapshot_rows(inventory).select("product_id", F.col("current_stock").alias("_stock"))
    zero = F.lit(0).cast("long")
    return (merges.join(counts, "product_id", "left").join(stock, "product_id", "left")
            .select("product_id", "survivor_id", *[F.coalesce(name, zero).alias(name) for name in tables],
                    F.coalesce(F.col("_stock").cast("long"), zero).alias("stock_moved")))


def point_to_survivors(df: DataFrame, merges: DataFrame) -> DataFrame:
    """``df`` with the ``product_id`` of merged products replaced by their survivors'."""
    renamed = merges.select(F.col("product_id").alias("_merged"), "survivor_id")
    return (df.join(renamed, F.col("product_id") == F.col("_merged"), "left")
            .withColumn("product_id", F.coalesce("survivor_id", "product_id")).select(*df.columns))


def merged_inventory(inventory: DataFrame, merges: DataFrame, as_of: Column) -> DataFrame:
    """The next stock snapshot: merged products' stock is added to their survivors' lowest-id row.

    A survivor without a row takes the lowest id among the rows merged into it.
    Rows that change are stamped ``as_of``; missing stock counts as 0.
    """
    stock = ["current_stock", "reserved_stock", "available_stock"]
    first = snapshot_rows(inventory)
    moved = (first.join(merges, "product_id").groupBy("survivor_id")
             .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(f"_{c}") for c in stock],
                  F.min("snapshot_id").alias("_new_id")))
    moved = moved.join(first.select(F.col("product_id").alias("survivor_id"), "snapshot_id"),
                       "survivor_id", "left")
    types = dict(inventory.dtypes)
    raised = moved.filter("snapshot_id IS NOT NULL").drop("survivor_id", "_new_id")
    changed = F.col("snapshot_id").isNotNull()
    kept = (inventory.join(merges, "product_id", "left_anti")
            .join(raised, F.col("id") == F.col("snapshot_id"), "left")
            .withColumns({c: F.when(changed, F.coalesce(F.col(c), F.lit(0)) + F.col(f"_{c}"))
                          .otherwise(F.col(c)).cast(types[c]) for c in stock})
            .withColumn("last_updated", F.when(changed, as_of).otherwise(F.col("last_updated")))
            .select(*inventory.columns))
    added = moved.filter("snapshot_id IS NULL").select(
        F.col("_new_id").alias("id"), F.col("survivor_id").alias("product_id"),
        *[F.col(f"_{c}").cast(types[c]).alias(c) for c in stock], as_of.alias("last_updated"))
    return kept.unionByName(added.select(*inventory.columns))
