"""Request jobs against plain-Python versions over the same log."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_root
from stockyard.plans import request_jobs as rj
from stockyard.sources.requests import batch_requests, ingest_requests, quarantined_requests
from stockyard.sources.tables import SCHEMAS


def folders():
    return [f"{data_root()}/sf0.01", f"{data_root()}/odd"]


def load(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def to_rows(df, key="request_id"):
    return {r[key]: r for r in (x.asDict() for x in df.collect())}


@pytest.fixture(scope="module", params=folders(), ids=["sf0.01", "odd"])
def case(request):
    root = request.param
    log = load(root, "api_requests")
    typed = brute.ingest(log)
    return root, typed


def _eq(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


def test_ingest(spark, case):
    root, typed = case
    got = to_rows(rj.ingest_request_log(spark, root))
    assert set(got) == set(typed["request_id"])
    for r in typed.to_dict("records"):
        g = got[r["request_id"]]
        for c in brute.FIELDS.values():
            assert _eq(g[c], r[c]), (r["request_id"], c, g[c], r[c])
        assert _eq(g["event_date"], r["event_date"])
        assert g["kind"] == r["kind"]


def test_validate(spark, case):
    root, typed = case
    got = to_rows(rj.validate_requests(spark, root))
    for r in typed.to_dict("records"):
        assert got[r["request_id"]]["reject_reason"] == brute.reject_reason(r), r


def test_quantities_dates_notes(spark, case):
    root, typed = case
    qty = to_rows(rj.parse_request_quantities(spark, root))
    dates = to_rows(rj.normalize_request_dates(spark, root))
    notes = to_rows(rj.encode_request_notes(spark, root))
    docs = [r for r in typed.to_dict("records") if r["kind"] in ("receipt", "shipment")]
    assert set(qty) == {r["request_id"] for r in docs}
    for r in docs:
        rid = r["request_id"]
        assert qty[rid]["quantity"] == brute.quantity(r), r
        ts, flag = brute.clean_date(r["event_date"])
        assert dates[rid]["date_defaulted"] == flag, r
        assert pd.Timestamp(dates[rid]["event_time"]) == ts, r
        assert notes[rid]["notes"] == brute.notes(r), r


def test_quotes(spark, case):
    root, typed = case
    got = to_rows(rj.quote_freight_requests(spark, root))
    quotes = [r for r in typed.to_dict("records") if r["kind"] == "quote"]
    assert set(got) == {r["request_id"] for r in quotes}
    for r in quotes:
        ok, reason, price, eta = brute.quote(r)
        g = got[r["request_id"]]
        assert (g["accepted"], g["reject_reason"], g["price"], g["eta"]) == (ok, reason, price, eta)


def test_resolve_and_admit(spark, case):
    root, typed = case
    products = load(root, "products")
    keys = brute.resolve(products)
    got = to_rows(rj.resolve_product_names(spark, root))
    ships = [r for r in typed.to_dict("records") if r["kind"] == "shipment"]
    for r in ships:
        want = None if brute.missing(r["product_name"]) else keys.get(
            r["product_name"].strip(" ").upper())
        assert got[r["request_id"]]["product_id"] == want, r
    inv = load(root, "inventory").sort_values("id").drop_duplicates("product_id")
    opening = {int(p): (0 if pd.isna(s) else int(s)) for p, s in zip(inv.product_id, inv.current_stock)}
    todo = []
    for r in ships:
        pid = got[r["request_id"]]["product_id"]
        q = brute.quantity(r)
        if pid is not None and q > 0:
            todo.append((r["ts"], r["request_id"], pid, q))
    want = brute.admit(todo, opening)
    admitted = to_rows(rj.admit_shipments(spark, root))
    assert set(admitted) == set(want)
    for rid, (ok, before, after) in want.items():
        g = admitted[rid]
        assert (g["accepted"], g["stock_before"], g["stock_after"]) == (ok, before, after)


def test_doc_numbers_and_ids(spark, case):
    root, typed = case
    receipts = typed[typed.kind == "receipt"].sort_values(["ts", "request_id"])
    inbound = load(root, "inbound_records")
    counters = {}
    for n in inbound.inbound_number.dropna():
        m = re.fullmatch(r"IN(\d{8})-(\d+)", n)
        if m:
            counters[m.group(1)] = max(counters.get(m.group(1), 0), int(m.group(2)))
    want = {}
    for r in receipts.to_dict("records"):
        if brute.missing(r["inbound_number"]):
            day = pd.Timestamp(r["ts"]).strftime("%Y%m%d")
            counters[day] = counters.get(day, 0) + 1
            want[r["request_id"]] = (f"IN{day}-{counters[day]:04d}", True)
        else:
            want[r["request_id"]] = (r["inbound_number"], False)
    got = to_rows(rj.assign_doc_numbers(spark, root))
    assert {k: (v["inbound_number"], v["generated"]) for k, v in got.items()} == want

    base = int(inbound.id.max())
    complete = [r for r in receipts.to_dict("records")
                if not any(brute.missing(r[f]) for f in brute.REQUIRED["receipt"])]
    ids = to_rows(rj.assign_ids(spark, root))
    assert {k: v["new_id"] for k, v in ids.items()} == {
        r["request_id"]: base + i + 1 for i, r in enumerate(complete)}


def test_column_defaults_and_new_products(spark, case):
    root, typed = case
    valid = [r for r in typed.to_dict("records") if r["kind"] == "receipt" and brute.reject_reason(r) is None]
    got = to_rows(rj.apply_column_defaults(spark, root))
    assert set(got) == {r["request_id"] for r in valid}
    for r in valid:
        g = got[r["request_id"]]
        ts, _ = brute.clean_date(r["event_date"])
        want_time = None if r["event_date"] is None else ts
        assert g["inbound_number"] == (None if brute.missing(r["inbound_number"]) else r["inbound_number"])
        assert (g["supplier"], g["quantity"], g["status"], g["notes"]) == (
            r["supplier"], brute.quantity(r), "pending", r["notes"])
        assert (g["unit_price"], g["total_amount"]) == (None, None)
        assert (None if g["inbound_time"] is None else pd.Timestamp(g["inbound_time"])) == want_time
        assert _eq(g["created_by"], r["user_id"])
        assert pd.Timestamp(g["created_at"]) == brute.AS_OF

    products = load(root, "products")
    names = set(products.name)
    firsts = {}
    for r in sorted(valid, key=lambda r: (r["ts"], r["request_id"])):
        if r["product_name"] not in names and r["product_name"] not in firsts:
            firsts[r["product_name"]] = len(firsts) + 1
    base = int(products.id.max())
    new = {r.name: (r.id, r.sku, r.category, r.current_stock)
           for r in rj.ensure_products(spark, root).collect()}
    assert new == {n: (base + i, f"SKU{base + i:013d}", "general", 0) for n, i in firsts.items()}


def test_only_whole_json_objects_are_requests(spark):
    """Made-up bodies with digits inside texts, single quotes and trailing text."""
    long = "x" * 100_000 + r"\"" * 50_000
    bodies = ['{"supplier":": 5, x","productName":"p","quantity":12.50}', "{'supplier':'x'}",
              '{"supplier":"x"} junk', '{"supplier":"x"},{"supplier":"y"}', "[1]", "5", "null", None, "",
              '{"supplier":"' + long + '","quantity":-3}']
    log = spark.createDataFrame([(i, "POST", "/api/admin/inbound", b) for i, b in enumerate(bodies)],
                                "request_id long, method string, path string, body string")
    from pyspark.sql import functions as F

    from stockyard.sources.requests import ingest_requests, quarantined_requests

    log = log.withColumns({"ts": F.current_timestamp(), "user_id": F.lit(1)})
    got = {r["request_id"]: (r["supplier"], r["quantity"]) for r in ingest_requests(log).collect()}
    assert got == {0: (": 5, x", "12.50"), 9: ("x" * 100_000 + '"' * 50_000, "-3")}
    assert quarantined_requests(log).count() == len(bodies) - 2


def test_rows_without_a_key_keep_their_balance(spark):
    from stockyard.operators.ordering import running_balance

    rows = spark.createDataFrame([(None, 1, 5), (None, 2, -2), (7, 1, 4)], "k int, o int, q int")
    out = running_balance(rows, "k", ["o"], "q").select("k", "o", "stock_after").collect()
    assert {tuple(r) for r in out} == {(None, 1, 5), (None, 2, 3), (7, 1, 4)}


def test_only_whole_objects_are_bodies(spark):
    # Made-up bodies: the first three are proper, the others broken in ways a lenient parser forgives.
    bodies = ['{"supplier":"x","quantity":12.50}', ' {"supplier":"a]b","quantity":"1"}\n', "{}",
              '{"supplier":"x"}] junk', '{"quantity":007}', '{12:"x"}', '{"quantity":NaN}',
              '{"supplier":"x"},{"supplier":"y"}', "[1]", "3", '"x"', "", None, '{"supplier":']
    log = spark.createDataFrame(
        [(i, None, None, "ip", "POST", "/api/admin/inbound", b) for i, b in enumerate(bodies)],
        SCHEMAS["api_requests"])
    assert {r.request_id: r.quantity for r in ingest_requests(log).collect()} == {
        0: "12.50", 1: "1", 2: None}
    assert quarantined_requests(log).count() == len(bodies) - 3
    batches = log.withColumn("path", F.lit("/api/admin/inbound/batch-delete"))
    assert {r.request_id for r in batch_requests(batches, "batch-delete").collect()} == {0, 1, 2}
