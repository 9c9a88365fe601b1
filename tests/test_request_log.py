"""Posting a log in one order against a plain-Python loop over the same log."""

import datetime as dt
import json
import os
import random
import re

import pandas as pd
import pytest

import brute
from conftest import data_root
from stockyard.plans import request_jobs
from stockyard.sources import versions


def loop(root):
    """One request after the other, each on the state that the one before left."""
    def load(name):
        return pd.read_parquet(f"{root}/{name}.parquet")

    log, products = load("api_requests").drop_duplicates("request_id"), load("products")
    typed = {r["request_id"]: r for r in brute.ingest(log).to_dict("records")}
    names, keys = products.groupby("name").id.min().to_dict(), brute.resolve(products)
    next_id = int(products.id.max())
    inv = load("inventory").sort_values("id").drop_duplicates("product_id")
    stock = {int(p): 0 if pd.isna(s) else int(s) for p, s in zip(inv.product_id, inv.current_stock)}
    docs, counts = {}, {}
    for kind, table, prefix in (("inbound", "inbound_records", "IN"), ("outbound", "outbound_records", "OUT")):
        rows = load(table)
        for number, p, q in zip(rows[f"{kind}_number"], rows.product_id, rows.quantity):
            docs[kind, number] = (int(p), int(q))
            if m := re.fullmatch(prefix + r"(\d{8})-(\d+)", number):
                counts[prefix, m[1]] = max(counts.get((prefix, m[1]), 0), int(m[2]))
    given = set()

    def number(prefix, ts):
        day = ts.strftime("%Y%m%d")
        while True:
            counts[prefix, day] = counts.get((prefix, day), 0) + 1
            made = f"{prefix}{day}-{counts[prefix, day]:04d}"
            if made not in given:
                return made

    def change(p, by):
        before = stock.get(p, 0)
        stock[p] = max(0, before + by)
        return before, stock[p]

    out = {}
    for r in log.sort_values(["ts", "request_id"]).itertuples(index=False):
        if r.method == "POST" and re.fullmatch("/api/admin/(inbound|outbound)/batch-delete", r.path):
            kind, sign = r.path.split("/")[3], -1 if "inbound" in r.path else 1
            try:
                ids = (json.loads(r.body) or {}).get("ids") or []
            except ValueError:
                continue
            back = {}
            for n in set(ids):
                if (kind, n) in docs:
                    p, q = docs.pop((kind, n))
                    back[p] = back.get(p, 0) + sign * q
            for p, q in back.items():
                change(p, q)
        x = typed.get(r.request_id)
        if x is None or x["kind"] == "quote":
            continue
        q, name = brute.quantity(x), x["product_name"]
        if x["kind"] == "receipt":
            reason, n = None, x["inbound_number"]
            if any(brute.missing(x[f]) for f in brute.REQUIRED["receipt"]):
                reason = "missing_field"
            elif not brute.missing(n):
                reason = "duplicate_number" if ("inbound", n) in docs else None
                given.add(n)
            else:
                n = number("IN", x["ts"])
            if reason:
                out[r.request_id] = ("receipt", False, reason, None, None)
                continue
            if name not in names:
                next_id += 1
                names[name] = next_id
                for k in (name.strip(" ").upper(), f"SKU{next_id:013d}"):
                    keys.setdefault(k, next_id)
            docs["inbound", n] = (names[name], q)
            out[r.request_id] = ("receipt", True, None, *change(names[name], q))
            continue
        p = None if brute.missing(name) else keys.get(name.strip(" ").upper())
        if brute.missing(x["customer"]) or brute.missing(name):
            reason = "missing_field"
        elif p is None:
            reason = "unknown_product"
        else:
            reason = "bad_quantity" if q <= 0 else None
        if reason:
            out[r.request_id] = ("shipment", False, reason, None, None)
        elif stock.get(p, 0) < q:
            out[r.request_id] = ("shipment", False, "insufficient_stock", stock.get(p, 0), stock.get(p, 0))
        else:
            docs["outbound", number("OUT", x["ts"])] = (p, q)
            out[r.request_id] = ("shipment", True, None, *change(p, -q))
    return out, docs, stock


def made_up_log(root, folder):
    """Few products and numbers, so that made-up requests constantly affect each other."""
    rng, day, rows = random.Random(11), dt.datetime(2024, 5, 1), []
    for i in range(1, 700):
        day += dt.timedelta(minutes=rng.choice([0, 5, 60]))
        stem = f"{day:%Y%m%d}-{rng.randrange(1, 9):04d}"
        name = rng.choice(["Box", "box ", "Crate", "Lamp", "new A", "New a", "new B", ""])
        kind = rng.choice(["in", "in", "out", "out", "out", "del"])
        if kind == "in":
            body = {"supplier": "s", "productName": name, "quantity": rng.choice([3, "7", 20, -2]),
                    "inboundNumber": rng.choice(["", "", "", "PO-1", "PO-2", f"IN{stem}"])}
            path = "inbound"
        elif kind == "out":
            body = {"customer": "c", "productName": name, "quantity": rng.choice([1, 4, 9, 0])}
            path = "outbound"
        else:
            path = rng.choice(["inbound", "outbound"])
            prefix = "IN" if path == "inbound" else "OUT"
            body = {"ids": rng.sample([f"{prefix}{stem}", "PO-1", "PO-2", f"{prefix}20240501-0001"], 2)}
            path += "/batch-delete"
        rows.append((i, pd.Timestamp(day), 1, "ip", "POST", f"/api/admin/{path}", json.dumps(body)))
    tables = {n: pd.read_parquet(f"{root}/{n}.parquet", dtype_backend="pyarrow") for n in (
        "products", "inventory", "inbound_records", "outbound_records", "inventory_movements",
        "tracking", "tracking_updates", "api_requests")}
    products = tables["products"].head(3).assign(name=["Box", "Crate", "Lamp"])
    tables["products"] = products
    for n in ("inventory", "inbound_records", "outbound_records"):
        tables[n] = tables[n][tables[n].product_id.isin(products.id)]
    tables["api_requests"] = pd.DataFrame(rows, columns=tables["api_requests"].columns)
    for n, rows in tables.items():
        rows.to_parquet(os.path.join(folder, f"{n}.parquet"), coerce_timestamps="us", index=False)
    return folder


@pytest.mark.parametrize("made_up", [False, True])
def test_log_is_posted_in_order(spark, scratch, made_up):
    root = f"{data_root()}/sf0.01"
    if made_up:
        root = made_up_log(root, scratch)
    expected, docs, stock = loop(root)
    out = os.path.join(scratch, "posted")
    got = request_jobs.post_request_log(spark, root, out).collect()
    assert {r.request_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)

    def read(name):
        return versions.read_version(spark, out, "run-000001", name)

    for kind in ("inbound", "outbound"):
        left = read(f"{kind}_records").select(f"{kind}_number", "product_id", "quantity").collect()
        assert sorted(map(tuple, left)) == sorted((n, *d) for (k, n), d in docs.items() if k == kind)
    touched = {r.product_id for r in read("inventory_movements").collect()}
    lowest = {}
    for r in sorted(read("inventory").collect(), key=lambda r: r.id):
        lowest.setdefault(r.product_id, r.current_stock)
    assert {p: lowest[p] for p in touched} == {p: stock[p] for p in touched}
    again = request_jobs.post_request_log(spark, root, out).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)
    assert versions.published(spark, out) == ["run-000001"]
