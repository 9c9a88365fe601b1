"""Worked edge cases of the warehouse rules, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockyard.functions.columns import (classify_stock, encode_measures, encode_notes,
                                         extract_inbound_ref, extract_pieces,
                                         extract_total_volume, extract_total_weight,
                                         normalize_date, parse_leading_int)
from stockyard.operators import cleaning, listing, ordering, posting, stock
from stockyard.sources.tables import SCHEMAS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 12, 31, 12, tzinfo=UTC)


def frame(spark, table, rows):
    """A table of the given rows; columns not given are NULL."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_stock_classes(spark):
    df = spark.createDataFrame([(31,), (30,), (0,), (-5,), (None,)], "s int")
    got = [r.c for r in df.select(classify_stock("s", F.lit(30)).alias("c")).collect()]
    assert got == ["in-stock", "low-stock", "out-of-stock", "out-of-stock", "out-of-stock"]


def test_effective_stock_fallbacks(spark):
    # Made-up products: 1 has a snapshot and one movement, 2 a snapshot only, 3 neither.
    products = frame(spark, "products", [{"id": 1}, {"id": 2}, {"id": 3}])
    inventory = frame(spark, "inventory", [{"id": 1, "product_id": 1, "current_stock": 150},
                                           {"id": 2, "product_id": 2, "current_stock": 25}])
    movements = frame(spark, "inventory_movements", [{"id": 1, "product_id": 1, "qty": -10}])
    got = {r.product_id: (r.current_stock, r.source)
           for r in stock.effective_stock(products, inventory, movements).collect()}
    assert got == {1: (-10, "ledger"), 2: (25, "snapshot"), 3: (0, "none")}


def test_product_names_resolve_by_name_or_sku(spark):
    # Made-up products and shipment requests.
    products = frame(spark, "products", [{"id": 2, "sku": "SKU002", "name": "MacBook Air"},
                                         {"id": 1, "sku": "SKU001", "name": "iPhone 15 Pro"}])
    reqs = spark.createDataFrame([(1, " macbook air "), (2, "sku002"), (3, "macbook")],
                                 "request_id long, product_name string")
    got = {r.request_id: r.product_id for r in cleaning.resolve_products(reqs, products).collect()}
    assert got == {1: 2, 2: 2, 3: None}


def test_numbers_widen_past_four_digits(spark):
    # Made-up: 9998 numbers already issued on 2024-03-05; three new requests.
    existing = spark.createDataFrame([("IN20240305-9998",)], "number string")
    ts = dt.datetime(2024, 3, 5, 10, tzinfo=UTC)
    rows = spark.createDataFrame([(1, ts, None), (2, ts, "K1"), (3, ts, "")],
                                 "request_id long, ts timestamp, inbound_number string")
    numbered, counters = posting.assign_doc_numbers(rows, "IN", existing, "inbound_number")
    got = {r.request_id: r.doc_number for r in numbered.collect()}
    assert got == {1: "IN20240305-9999", 2: "K1", 3: "IN20240305-10000"}
    assert counters.first().seq == 10000


def test_admission_is_not_a_running_sum(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    reqs = spark.createDataFrame([(i, 1, q, ts) for i, q in enumerate([7, 5, 3])],
                                 "request_id long, product_id long, quantity int, ts timestamp")
    opening = spark.createDataFrame([(1, 10)], "product_id long, opening long")
    got = sorted((r.request_id, r.accepted, r.stock_after) for r in posting.admit(reqs, opening).collect())
    assert got == [(0, True, 3), (1, False, 3), (2, True, 0)]


def test_floored_running_stock(spark):
    rows = spark.createDataFrame([(1, 1, -8, 1), (2, 1, 4, 2), (3, 1, -1, 3)],
                                 "id long, key long, qty int, t long")
    opening = spark.createDataFrame([(1, 5)], "key long, opening long")
    got = sorted((r.id, r.stock_after, r.floored_after)
                 for r in ordering.running_balance(rows, "key", ["t"], "qty", opening=opening).collect())
    assert got == [(1, -3, 0), (2, 1, 4), (3, 0, 3)]


def test_quantities_notes_and_measures(spark):
    df = spark.createDataFrame([("12.9",), (" 7kg",), ("-3",), ("1e3",), ("abc",)], "q string")
    assert [r[0] for r in df.select(parse_leading_int("q")).collect()] == [12, 7, -3, 1, 0]
    one = spark.createDataFrame([("fragile", "10", "25", "IN1")], "n string, p string, w string, r string")
    packed = one.select(encode_notes("n", encode_measures("p", F.lit(None), "w", F.lit(None),
                                                          F.lit(None)), F.col("r"))).first()[0]
    assert packed == "fragile; 件数:10, 总重量:25kg [ref:IN1]"
    note = spark.createDataFrame([("件数:10, 单件重量:2.5kg, 总重量:25KG",)], "n string")
    got = note.select(extract_pieces("n"), extract_total_weight("n"), extract_total_volume("n")).first()
    assert tuple(got) == (10, 25.0, None)


def test_freight_prices(spark):
    quotes = spark.createDataFrame([(i, "a", "b", "10", s) for i, s in
                                    enumerate(["standard", "express", "premium", "other"])],
                                   "request_id long, origin string, destination string, "
                                   "weight string, service_type string")
    got = [r.price for r in cleaning.quote_freight(quotes).orderBy("request_id").collect()]
    assert got == [Decimal("20.00"), Decimal("30.00"), Decimal("40.00"), Decimal("20.00")]
    half = spark.createDataFrame([(1, "a", "b", "1.0025", "standard")], quotes.schema)
    assert cleaning.quote_freight(half).first().price == Decimal("2.01")


def test_dates(spark):
    texts = ["2024-03-05", "3/5/2024", "03-05-2024", "2024/03/05", "25/12/2024", "2024-02-30",
             "junk", ""]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    ts, flag = normalize_date("d", F.lit(AS_OF))
    got = [(r[0].replace(tzinfo=None), r[1]) for r in df.select(ts, flag).collect()]
    day = dt.datetime(2024, 3, 5)
    assert got[:4] == [(day, False)] * 4
    assert got[4:] == [(AS_OF.replace(tzinfo=None), True)] * 4


def test_date_filter_sort_and_paging(spark):
    at = dt.datetime(2024, 1, 31, tzinfo=UTC)
    docs = spark.createDataFrame([(1, at), (2, at + dt.timedelta(hours=9))],
                                 "id long, created_at timestamp")
    kept = listing.filter_records(docs, end="2024-01-31").collect()
    assert [r.id for r in kept] == [1]
    assert ordering.parse_sort("quantity") == ("quantity", True)
    assert ordering.parse_sort("quantity asc") == ("quantity", False)
    field, desc = ordering.parse_sort("bogus ASC")
    default = listing.newest_first()
    assert ordering.sort_order(field, desc, listing.INBOUND_SORTS, default) is default
    assert ordering.clamp_page(0, 500) == (1, 100)
    total = spark.createDataFrame([(250, 1)], "total long, page int")
    row = total.select(*listing.page_summary(F.col("total"), F.col("page"), 100)).first()
    assert (row.pages, row.prev_page, row.next_page) == (3, 1, 2)
