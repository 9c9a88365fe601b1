"""Sharding by extendible hashing: a directory over hash prefixes, in SQL functions only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import running_total, text_key
from stockyard.operators.ordering import freeze, stored


def assign_shards(docs: DataFrame, limit_bytes: int, spare_bits: int = 6,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Deal documents into shards of at most ``limit_bytes`` of text.

    A bucket starts with every row; one whose text is above the limit splits on
    the next bit of the rows' hash, and only such a bucket splits.  The
    directory holds the bytes of each hash prefix that is ``spare_bits`` longer
    than an even spread would need.  Where even that prefix is above the limit
    (one key repeated many times), the rows overflow into numbered pages.

    Columns: doc_id, text_key, text_bytes (null: 0), shard (the prefix bits,
    with a page number after a dot where they overflow; '' if one shard holds all), depth,
    shard_rows, shard_bytes.  A shard is above the limit only if it holds a
    single document that is.  ``keep`` names further columns of ``docs`` to return.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                       .alias("text_bytes"), *keep)
    rows = freeze(rows.withColumn("_hash", F.xxhash64("doc_id")))
    total = rows.agg(F.sum("text_bytes")).first()[0] or 0
    bits = min(60, math.ceil(math.log2(max(1, total / limit_bytes))) + spare_bits)

    cell = F.shiftrightunsigned("_hash", 64 - bits)
    cells = rows.groupBy(cell.alias("_cell")).agg(F.sum("text_bytes").alias("_bytes"))
    # Every bucket that could exist, from one for all rows down to single cells.
    buckets = (cells.select("_cell", "_bytes", F.explode(F.sequence(F.lit(0), F.lit(bits)))
                            .alias("_depth"))
               .withColumn("_prefix", F.expr(f"shiftright(_cell, {bits} - _depth)")))
    fits = (buckets.groupBy("_depth", "_prefix").agg(F.sum("_bytes").alias("_sum"))
            .filter(F.col("_sum") <= limit_bytes).drop("_sum"))
    directory = (buckets.join(fits, ["_depth", "_prefix"], "left_semi")
                 .groupBy("_cell").agg(F.min("_depth").alias("_depth")))
    placed = (rows.withColumn("_cell", cell).join(
        directory.withColumnRenamed("_cell", "_c"), F.col("_cell") == F.col("_c"), "left")
        .withColumn("_bits", F.lpad(F.bin("_cell"), bits, "0")).drop("_c"))
    in_bucket = placed.filter("_depth IS NOT NULL").select(
        "doc_id", "text_key", "text_bytes",
        F.expr("substring(_bits, 1, _depth)").alias("shard"), F.col("_depth").alias("depth"), *keep)

    # Overflow: small documents fill pages of half the limit, so the last one
    # that starts on a page still fits; every larger document gets a page.
    half = max(1, limit_bytes // 2)
    over = freeze(placed.filter("_depth IS NULL").withColumn("_large", F.col("text_bytes") > half))
    order = [F.col("doc_id"), F.col("text_key")]
    amount = F.when(F.col("_large"), F.lit(1).cast("long")).otherwise(F.col("text_bytes"))
    page = F.when(F.col("_large"), F.col("_before")).otherwise(F.floor(F.col("_before") / half))
    paged = running_total(["_cell", "_large"], order, over, amount, "_before").select(
        "doc_id", "text_key", "text_bytes",
        F.concat("_bits", F.when(F.col("_large"), F.lit(".large.")).otherwise(F.lit(".")),
                 page.cast("string")).alias("shard"), F.lit(bits).alias("depth"), *keep)

    shards = in_bucket.unionByName(paged)
    sizes = shards.groupBy(F.col("shard").alias("_s")).agg(
        F.count(F.lit(1)).alias("shard_rows"), F.sum("text_bytes").alias("shard_bytes"))
    return shards.join(sizes, F.col("shard") == F.col("_s")).drop("_s")


def write_shards(docs: DataFrame, path: str, limit_bytes: int) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder for each shard of ``assign_shards``."""
    # Each row gets a number, since rows that are repeated whole can lie in different shards.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    shards = assign_shards(rows, limit_bytes, keep=("_row",)).select("_row", "shard")
    (rows.join(shards, "_row").drop("_row").repartition("shard")
     .write.partitionBy("shard").parquet(path))
