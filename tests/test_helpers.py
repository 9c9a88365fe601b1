"""Smaller operators: defaults, payload files, paging, status lists, nesting, exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stockyard.operators import ordering, tables
from stockyard.sources import export, requests
from stockyard.sources.tables import SCHEMAS, apply_defaults, read_table

AT = dt.datetime(2024, 12, 31, 12, tzinfo=dt.timezone.utc)


def test_defaults_fill_omitted_columns_only(spark):
    # Made-up product rows: one omits unit, one gives an explicit NULL safety stock.
    df = spark.createDataFrame([(1, "S1", "n", "food", None)],
                               "id long, sku string, name string, category string, safety_stock int")
    row = apply_defaults(df, "products", F.lit(AT)).first()
    assert row.unit == "piece" and row.safety_stock is None
    assert row.created_at.replace(tzinfo=None) == AT.replace(tzinfo=None)
    got = apply_defaults(df, "products", F.lit(AT)).schema
    assert [(f.name, f.dataType) for f in got] == [(f.name, f.dataType) for f in SCHEMAS["products"]]


def test_payload_files_keep_numbers_and_set_aside_bad_lines(spark, scratch):
    path = f"{scratch}/payloads.jsonl"
    # Made-up receipt payloads, one cut off.
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"supplier": "A", "productName": "x", "quantity": 12.50}\n')
        f.write('{"supplier": "B", "productName": "y", "quantity": " 7kg"}\n')
        f.write('{"supplier": "C", "productName"\n')
    typed, bad = requests.read_request_files(spark, path, "receipt")
    assert sorted(r.quantity for r in typed.collect()) == [" 7kg", "12.50"]
    assert bad.count() == 1


def test_paginate_clamps_page_and_size(spark):
    df = spark.range(250).withColumnRenamed("id", "n")
    page = ordering.paginate(df, [F.col("n").asc()], page=0, page_size=500)
    assert [r.n for r in page.collect()] == list(range(100))
    assert ordering.clamp_page("x", None) == (1, 10)


def test_set_status_rejects_empty_lists(spark):
    docs = spark.createDataFrame([("inbound", 1, "A", "pending")],
                                 "source_type string, source_id long, number string, status string")
    with pytest.raises(ValueError):
        tables.set_status(docs, [], "done")
    with pytest.raises(ValueError):
        tables.set_status(docs, ["A"], "")
    out = tables.set_status(docs, ["A", "Z"], "done").first()
    assert (out.status, out.changed) == ("done", True)


def test_export_one_page_and_selected(spark, scratch):
    df = spark.range(1, 31).select(F.col("id").alias("position"), F.col("id").cast("string").alias("sku"))
    path = export.export_csv(df, f"{scratch}/p", page=2)
    got = [r.position for r in export.read_csv(spark, path, df.schema).collect()]
    assert got == list(range(11, 21))
    listing = spark.createDataFrame([("S1", "n1"), ("S2", "n2")], "sku string, name string")
    for c in export.SELECTED_COLUMNS["inventory"][2:]:
        listing = listing.withColumn(c, F.lit(None).cast("string"))
    keys = spark.createDataFrame([("S2",), ("S2",), ("nope",)], "k string")
    out = export.export_selected(listing, "inventory", keys, f"{scratch}/s")
    assert [r.sku for r in spark.read.option("header", True).csv(out).collect()] == ["S2"]


def test_month_partitions_prune_date_filters(spark, scratch):
    from stockyard.operators import listing
    from stockyard.sources.tables import write_tables

    src = f"{data_root()}/sf0.01"
    write_tables({n: read_table(spark, src, n) for n in ["outbound_records", "products"]},
                 f"{scratch}/wh")
    stored = read_table(spark, f"{scratch}/wh", "outbound_records")
    got = listing.list_outbound(stored, read_table(spark, f"{scratch}/wh", "products"),
                                search="retail", start="2024-01-01", end="2024-06-30")
    want = listing.list_outbound(read_table(spark, src, "outbound_records"),
                                 read_table(spark, src, "products"),
                                 search="retail", start="2024-01-01", end="2024-06-30")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    import contextlib
    import io

    plan = listing.filter_records(stored, start="2024-01-01", end="2024-06-30")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        plan.explain("formatted")
    filters = [line for line in buf.getvalue().splitlines() if "PartitionFilters" in line]
    assert filters and "month" in filters[0] and "2024-06" in filters[0]
