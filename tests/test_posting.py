"""Posting outcomes against plain-Python posting of the same requests."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

import brute
from conftest import data_root
from stockyard.operators import posting
from stockyard.plans import request_jobs as rj
from stockyard.plans.common import as_of_col
from stockyard.sources import versions
from stockyard.sources.requests import ingest_requests
from stockyard.sources.tables import SCHEMAS


def _load(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def _counters(numbers, prefix):
    out = {}
    for n in numbers.dropna():
        m = re.fullmatch(prefix + r"(\d{8})-(\d+)", n)
        if m:
            out[m.group(1)] = max(out.get(m.group(1), 0), int(m.group(2)))
    return out


def test_post_shipments(spark):
    root = f"{data_root()}/sf0.01"
    typed = brute.ingest(_load(root, "api_requests"))
    ships = typed[typed.kind == "shipment"].sort_values(["ts", "request_id"]).to_dict("records")
    keys = brute.resolve(_load(root, "products"))
    inv = _load(root, "inventory").sort_values("id").drop_duplicates("product_id")
    stock = {int(p): (0 if pd.isna(s) else int(s)) for p, s in zip(inv.product_id, inv.current_stock)}
    counters = _counters(_load(root, "outbound_records").outbound_number, "OUT")
    want = {}
    for r in ships:
        pid = None if brute.missing(r["product_name"]) else keys.get(r["product_name"].strip(" ").upper())
        q = brute.quantity(r)
        reason, before, after, number, notes = None, None, None, None, None
        if brute.missing(r["customer"]) or brute.missing(r["product_name"]):
            reason = "missing_field"
        elif pid is None:
            reason = "unknown_product"
        elif q <= 0:
            reason = "bad_quantity"
        else:
            before = stock.get(pid, 0)
            if before < q:
                reason, after = "insufficient_stock", before
            else:
                stock[pid] = after = before - q
                day = pd.Timestamp(r["ts"]).strftime("%Y%m%d")
                counters[day] = counters.get(day, 0) + 1
                number, notes = f"OUT{day}-{counters[day]:04d}", brute.notes(r)
        want[r["request_id"]] = (reason is None, reason, pid, before, after, number, notes)
    got = {x.request_id: (x.accepted, x.reject_reason, x.product_id, x.stock_before, x.stock_after,
                          x.outbound_number, x.notes)
           for x in rj.post_shipments(spark, root).collect()}
    assert got == want


def test_post_receipts(spark):
    root = f"{data_root()}/sf0.01"
    typed = brute.ingest(_load(root, "api_requests"))
    recs = typed[typed.kind == "receipt"].sort_values(["ts", "request_id"]).to_dict("records")
    products = _load(root, "products")
    by_name = products.groupby("name").id.min().to_dict()
    inbound = _load(root, "inbound_records")
    taken = set(inbound.inbound_number.dropna())
    counters = _counters(inbound.inbound_number, "IN")
    next_id = int(products.id.max())
    new_ids, want = {}, {}
    for r in recs:
        if any(brute.missing(r[f]) for f in brute.REQUIRED["receipt"]):
            want[r["request_id"]] = (False, "missing_field")
            continue
        number = r["inbound_number"]
        if brute.missing(number):
            day = pd.Timestamp(r["ts"]).strftime("%Y%m%d")
            while brute.missing(number) or number in taken:
                counters[day] = counters.get(day, 0) + 1
                number = f"IN{day}-{counters[day]:04d}"
        elif number in taken:
            want[r["request_id"]] = (False, "duplicate_number")
            continue
        taken.add(number)
        if r["product_name"] not in by_name and r["product_name"] not in new_ids:
            next_id += 1
            new_ids[r["product_name"]] = next_id
        pid = by_name.get(r["product_name"], new_ids.get(r["product_name"]))
        ts, _ = brute.clean_date(r["event_date"])
        want[r["request_id"]] = (True, None, pid, r["product_name"] not in by_name,
                                 brute.quantity(r), ts, brute.notes(r), number)
    for x in rj.post_receipts(spark, root).collect():
        w = want[x.request_id]
        if not w[0]:
            assert (x.accepted, x.reject_reason) == w, x
            continue
        assert (x.accepted, x.reject_reason, x.product_id, x.new_product, x.quantity,
                pd.Timestamp(x.inbound_time), x.notes, x.inbound_number, x.status) == (*w, "completed"), x


def test_posting_publishes_once_and_ledger_matches(spark, scratch):
    root = f"{data_root()}/sf0.01"
    out = f"{scratch}/posted"
    outcome = rj.post_shipments(spark, root, out=out)
    version = [d for d in os.listdir(out) if d.startswith("run-")][0]
    new = versions.read_version(spark, out, version, "outbound_records")
    ledger_rows = versions.read_version(spark, out, version, "inventory_movements")
    accepted = outcome.filter("accepted")
    assert new.count() == accepted.count() == ledger_rows.count()
    assert (ledger_rows.agg({"qty": "sum"}).first()[0]
            == -accepted.agg({"quantity": "sum"}).first()[0])
    snap = versions.read_version(spark, out, version, "inventory").collect()
    assert all(r.current_stock >= 0 for r in snap)
    assert len({r.product_id for r in snap}) == len(snap)
    headers = versions.read_version(spark, out, version, "tracking")
    assert versions.read_version(spark, out, version, "tracking_updates").count() == 2 * headers.count()
    rerun = versions.publish(spark, out, version, {"outbound_records": new})
    assert rerun is False


@pytest.mark.parametrize("job,kind,number", [(rj.post_shipments, "outbound", "outbound_number"),
                                             (rj.post_receipts, "inbound", "inbound_number")])
def test_late_requests_are_posted_once(spark, scratch, job, kind, number):
    root = f"{data_root()}/sf0.001"
    out = f"{scratch}/posted"
    folder = f"{scratch}/tables"
    os.mkdir(folder)
    for file in os.listdir(root):
        if file != "api_requests.parquet":
            os.symlink(f"{root}/{file}", f"{folder}/{file}")
    log = _load(root, "api_requests").astype({"user_id": "Int64"})
    log = log[(log.method == "POST") & (log.path == f"/api/admin/{kind}")].sort_values("request_id")
    middle = log.iloc[len(log) // 3: 2 * len(log) // 3]
    late = log.iloc[:2 * len(log) // 3]
    for part in (middle, late, log, log):
        log_file = f"{folder}/api_requests.parquet"
        part.to_parquet(log_file, index=False, coerce_timestamps="us")
        spark.catalog.refreshByPath(log_file)
        outcome = job(spark, folder, out=out).collect()
    assert len({r.request_id for r in outcome}) == len(outcome)
    accepted = sorted(r[number] for r in outcome if r.accepted)
    runs = versions.published(spark, out)
    stored = [r for run in runs for r in
              versions.read_version(spark, out, run, f"{kind}_records").collect()]
    assert len(runs) == 3 and accepted
    assert sorted(r[number] for r in stored) == accepted
    assert len({r.id for r in stored}) == len(stored)


def test_number_generated_earlier_is_a_duplicate(spark):
    # Requests made up for the test: the second gives the number generated for the first.
    columns = ("request_id long, ts timestamp, user_id long, client_ip string, method string, "
               "path string, body string")
    body = '{"supplier": "s", "productName": "p", "quantity": 1, "inboundNumber": "%s"}'
    log = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 5, i, tzinfo=dt.timezone.utc), None, "", "POST", "/api/admin/inbound",
          body % number) for i, number in ((1, ""), (2, "IN20240105-0001"), (3, "other"))], columns)
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("products", "inbound_records")}
    outcome, _ = posting.post_receipts(ingest_requests(log), tables["products"],
                                       tables["inbound_records"], as_of_col())
    got = {r.request_id: (r.reject_reason, r.inbound_number) for r in outcome.collect()}
    assert got == {1: (None, "IN20240105-0001"), 2: ("duplicate_number", None), 3: (None, "other")}
