"""Merging duplicate products loses nothing, and demand forecasts beat repeating the last month."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_root
from stockyard.operators import merging, reports

START = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def test_merging_keeps_every_unit_and_a_second_run_merges_nothing(spark):
    # Made-up products: 1 was entered by hand, 2 and 3 repeat its name; 4 and 5 repeat
    # each other; 6 shares a name but has a sku of its own; 7 and 8 have no name.
    sku = "SKU{:013d}".format
    products = spark.createDataFrame([
        (1, "EL-1", "Desk", "tools"), (2, sku(2), " desk ", "general"), (3, sku(3), "DESK", "general"),
        (4, sku(4), "lamp", "general"), (5, sku(5), "Lamp", "general"), (6, sku(6) + "0", "lamp ", "general"),
        (7, sku(7), None, "general"), (8, sku(8), None, "general"), (9, sku(9), "Rug", "general"),
        (10, sku(10), "rug", "general")], "id long, sku string, name string, category string")
    inventory = spark.createDataFrame(
        [(1, 2, 5, 1, 4), (2, 1, None, None, None), (3, 1, 9, 0, 9), (4, 3, 2, 0, 2), (5, 2, 70, 0, 70),
         (6, 10, 8, 0, 8), (7, 6, 3, 0, 3)],
        "id long, product_id long, current_stock int, reserved_stock int, available_stock int"
    ).withColumn("last_updated", F.lit(START))
    merges = merging.product_merges(products)
    assert {tuple(r) for r in merges.collect()} == {(2, 1), (3, 1), (4, 6), (5, 6), (10, 9)}

    rows = spark.createDataFrame([(1, 2), (2, 2), (3, 5), (4, 1), (5, None)], "id long, product_id long")
    moved = merging.merged_rows(merges, {"receipts": rows}, inventory)
    assert {tuple(r) for r in moved.collect()} == {
        (2, 1, 2, 5), (3, 1, 0, 2), (4, 6, 0, 0), (5, 6, 1, 0), (10, 9, 0, 8)}
    pointed = merging.point_to_survivors(rows, merges)
    assert {tuple(r) for r in pointed.collect()} == {(1, 1), (2, 1), (3, 6), (4, 1), (5, None)}

    stock = merging.merged_inventory(inventory, merges, F.lit(START))
    assert stock.schema.names == inventory.schema.names
    assert {tuple(r)[:5] for r in stock.collect()} == {
        (2, 1, 7, 1, 6), (3, 1, 9, 0, 9), (6, 9, 8, 0, 8), (7, 6, 3, 0, 3)}
    left = products.join(merges.select(F.col("product_id").alias("id")), "id", "left_anti")
    assert merging.product_merges(left).isEmpty()


def test_forecast_weighs_recent_spans_and_ignores_the_future(spark):
    # Made-up shipments: product 1 in the last span and two spans before, 2 only in the future.
    day = dt.timedelta(days=1)
    past = [(1, 10, START - day), (1, 6, START - 31 * day), (1, 4, START - 93 * day), (3, -2, START - day),
            (4, 5, None)]
    later = [(1, 500, START), (2, 7, START + day)]
    schema = "product_id long, quantity int, created_at timestamp"
    got = {r.product_id: r.forecast for r in reports.forecast_demand(
        spark.createDataFrame(past + later, schema), F.lit(START), decay=0.5).collect()}
    assert got == {1: (16 + 4 / 4) / 1.75, 3: 0.0}


def test_forecast_beats_repeating_the_last_month(spark):
    path = f"{data_root()}/sf0.01/outbound_records.parquet"
    forecast = reports.forecast_demand(spark.read.parquet(path), F.lit(START)).toPandas()
    forecast = forecast.set_index("product_id")["forecast"]
    rows = pd.read_parquet(path)
    at = pd.to_datetime(rows["created_at"], utc=True)
    month = pd.Timedelta(days=31)

    def demand(start):
        held = rows[(at >= start) & (at < start + month)].groupby("product_id")["quantity"].sum()
        return held.reindex(forecast.index, fill_value=0)

    truth = demand(pd.Timestamp(START))
    assert (forecast - truth).abs().sum() <= 0.9 * (demand(START - month) - truth).abs().sum()
