"""Following units and numbers through the documents: lots, past stock, gaps and misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.ordering import carry_forward, freeze, running_balance

NUMBERED = {"IN": "inbound_number", "OUT": "outbound_number", "ORD": "order_number"}


def _spans(docs: DataFrame) -> DataFrame:
    """(product_id, doc: id, first, end): which units of its product each document covers."""
    rows = docs.filter("quantity > 0").select("id", "product_id", "quantity", "created_at")
    run = running_balance(rows, "product_id", ["created_at", "id"], "quantity")
    return run.select("product_id", F.struct(
        "id", (F.col("stock_after") - F.col("quantity")).alias("first"),
        F.col("stock_after").alias("end")).alias("doc"))


def trace_received_units(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Which receipt's units left in which shipment, the oldest units leaving first.

    Receipts and shipments each number their product's units from 0 on, so a
    pair shares the units where their spans overlap.  Both lists of spans are
    merged by their ends: the unit before an end belongs to the next receipt and
    the next shipment that end there or later.  No pairs are compared.
    """
    received, shipped = freeze(_spans(inbound)), freeze(_spans(outbound))
    totals = (received.select("product_id", F.col("doc.end").alias("came"), F.lit(0).alias("left"))
              .union(shipped.select("product_id", F.lit(0), "doc.end"))
              .groupBy("product_id").agg(F.max("came").alias("came"), F.max("left").alias("left")))

    def rest(last: str, other: str) -> DataFrame:
        # Units that only the other list has, as a document without an id.
        return totals.filter(F.col(last) < F.col(other)).select("product_id", F.struct(
            F.lit(None).cast("long").alias("id"), F.col(last).cast("long").alias("first"),
            F.col(other).cast("long").alias("end")).alias("doc"))

    none = F.lit(None).cast("struct<id: bigint, first: bigint, end: bigint>")
    merged = (received.union(rest("came", "left")).select(
        "product_id", F.col("doc.end").alias("end"), F.col("doc").alias("receipt"), none.alias("shipment"))
        .union(shipped.union(rest("left", "came")).select("product_id", "doc.end", none, "doc")))
    order = [F.col("end").desc(), F.col("receipt").isNull()]
    pairs = carry_forward(merged, "product_id", order, ["receipt", "shipment"]).filter(
        "receipt IS NOT NULL AND shipment IS NOT NULL")
    units = F.col("end") - F.greatest("receipt.first", "shipment.first")
    return pairs.select("product_id", F.col("receipt.id").alias("inbound_id"),
                        F.col("shipment.id").alias("outbound_id"), units.alias("units")).filter("units > 0")


def stock_when_ordered(headers: DataFrame, items: DataFrame, movements: DataFrame) -> DataFrame:
    """How much of each ordered product the ledger held when its order was placed.

    Orders are sorted into the ledger as rows that move nothing, after the
    movements of the same instant, and read the running stock there.
    """
    wanted = (items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("ordered"))
              .join(headers.select(F.col("id").alias("order_id"), "created_at"), "order_id"))
    wanted = freeze(wanted)
    none = F.lit(None).cast("long")
    rows = (movements.select("product_id", "created_at", F.col("qty").cast("long").alias("qty"),
                             none.alias("order_id"), none.alias("ordered"))
            .unionByName(wanted.filter("created_at IS NOT NULL").withColumn("qty", F.lit(0).cast("long"))))
    run = running_balance(rows, "product_id", [
        F.col("created_at").asc_nulls_first(), F.col("order_id").isNotNull(), F.col("order_id")], "qty")
    known = run.filter("order_id IS NOT NULL").select(
        "order_id", "product_id", "ordered", F.col("stock_after").alias("stock_then"))
    undated = wanted.filter("created_at IS NULL").select("order_id", "product_id", "ordered",
                                                         none.alias("stock_then"))
    return known.unionByName(undated).withColumn("covered", F.col("stock_then") >= F.col("ordered"))


def missing_numbers(numbers: DataFrame, prefix: str) -> DataFrame:
    """Runs of counts that no document of a day has, up to the day's greatest count.

    ``numbers`` has the document numbers in its only column.
    """
    pattern = rf"^{prefix}(\d{{8}})-(\d{{4,9}})\z"
    number = F.col(numbers.columns[0])
    counts = numbers.filter(number.rlike(pattern)).select(
        F.regexp_extract(number, pattern, 1).alias("day"),
        F.regexp_extract(number, pattern, 2).cast("long").alias("count")).distinct()
    before = F.lag("count", 1, 0).over(Window.partitionBy("day").orderBy("count"))
    return (counts.filter("count > 0").withColumn("_before", before)
            .filter(F.col("count") > F.col("_before") + 1)
            .select(F.lit(prefix).alias("prefix"), "day", (F.col("_before") + 1).alias("first_missing"),
                    (F.col("count") - 1).alias("last_missing")))


def _shortened(text: Column) -> Column:
    """``text`` with each of its characters left out in turn."""
    places = F.when(text != "", F.sequence(F.lit(1), F.char_length(text))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1),
                                                  text.substr(i + 1, F.char_length(text))))


def _spellings(text: Column) -> Column:
    """``text`` with none, one or two characters left out."""
    one = _shortened(text)
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, _shortened))))


def match_names(slips: DataFrame, products: DataFrame, text: str) -> DataFrame:
    """Add the product that a misspelt name most likely means: product_id, distance, candidates.

    Two texts at most two edits apart become equal if up to two characters are
    left out of each.  Names and texts are joined on these shorter spellings and
    then compared.  ``candidates`` counts the products at the smallest distance,
    of which the lowest id is taken; a text that equals a sku has distance 0.
    """
    named = F.upper(F.trim(F.col(text)))
    rows = slips.withColumn("_text", F.when(named != "", named))
    keys = products.select("id", F.upper(F.trim("name")).alias("name"), F.upper(F.trim("sku")).alias("sku"))
    counted = [F.min("id").alias("id"), F.count(F.lit(1)).alias("n")]
    names = freeze(keys.groupBy("name").agg(*counted))
    longest = names.agg(F.max(F.char_length("name")).alias("longest"))
    texts = freeze(rows.select("_text").filter("_text IS NOT NULL").distinct())
    # Much longer texts match no name; their many spellings are never made.
    near = texts.crossJoin(longest).filter(F.char_length("_text") <= F.col("longest") + 2)
    pairs = (near.select("_text", F.explode(_spellings(F.col("_text"))).alias("_as"))
             .join(names.select("name", F.explode(_spellings(F.col("name"))).alias("_as")), "_as")
             .select("_text", "name").distinct()
             .withColumn("distance", F.levenshtein("_text", "name")).filter("distance <= 2"))
    by_name = pairs.join(names, "name").select("_text", "distance", "id", "n")
    other = keys.filter(~F.col("sku").eqNullSafe(F.col("name"))).groupBy("sku").agg(*counted)
    by_sku = texts.join(other, F.col("_text") == F.col("sku")).select("_text", F.lit(0), "id", "n")
    best = (by_name.union(by_sku).groupBy("_text", "distance")
            .agg(F.min("id").alias("product_id"), F.sum("n").alias("candidates"))
            .groupBy("_text").agg(F.min(F.struct("distance", "product_id", "candidates")).alias("_best"))
            .select(F.col("_text").alias("_of"), "_best.*"))
    return (rows.join(best, F.col("_text") == F.col("_of"), "left").drop("_text", "_of")
            .withColumn("candidates", F.coalesce("candidates", F.lit(0).cast("long"))))
