"""Replayed listing pages and suggestions against plain-Python listings."""

import random
import re
import urllib.parse as up

import pandas as pd

from conftest import data_root
from stockyard.operators.replay import replay_pages
from stockyard.operators.search import match_terms
from stockyard.plans import replay_jobs, stock_jobs


def _params(path):
    return dict(up.parse_qsl(path.partition("?")[2], keep_blank_values=True))


def _page(v):
    m = re.match(r"^ *([+-]?\d+)", v or "")
    return max(1, int(m.group(1)) if m else 1)


def test_receipt_and_order_pages(spark):
    root = f"{data_root()}/sf0.01"
    got = replay_jobs.replay_listing_requests(spark, root)
    got = got.filter(got.listing.isin("inbound", "orders")).collect()
    answers = {}
    for r in got:
        answers.setdefault((r.listing, r.search, r.sort_field or "", r.page), {})[r.position] = r.key

    log = pd.read_parquet(f"{root}/api_requests.parquet")
    inbound = pd.read_parquet(f"{root}/inbound_records.parquet")
    products = pd.read_parquet(f"{root}/products.parquet")[["id", "name", "sku"]]
    inb = inbound.merge(products.rename(columns={"id": "product_id", "name": "product_name"}),
                        on="product_id", how="left")
    orders = pd.read_parquet(f"{root}/order_headers.parquet")
    frames = {"inbound": (inb, ["inbound_number", "supplier", "product_name", "sku"], "inbound_number"),
              "orders": (orders, ["order_number", "customer_name", "customer_phone",
                                  "customer_address"], "order_number")}
    seen = 0
    for path in log[log.method == "GET"].path.drop_duplicates():
        m = re.match(r"^/api/admin/(inbound|orders)(?:\?|$)", path)
        if not m:
            continue
        p = _params(path)
        df, cols, key = frames[m.group(1)]
        term = p.get("search", "")
        if term:
            mask = False
            for c in cols:
                mask = mask | df[c].fillna("").str.lower().str.contains(term.lower(), regex=False)
            rows = df[mask]
        else:
            rows = df
        rows = rows.sort_values(["created_at", "id"], ascending=False, na_position="last")
        page = _page(p.get("page"))
        want = list(rows[key].iloc[(page - 1) * 10: page * 10])
        sort = (p.get("sort") or "").split(" ")[0]
        have = answers.get((m.group(1), term, sort, page), {})
        assert [have[k] for k in sorted(have)] == want, path
        seen += 1
    assert seen > 0


def test_each_request_gets_its_own_order(spark):
    rows = spark.createDataFrame(
        [(1, "Red box", 5, 30), (2, "red cup", None, 10), (3, "Blue box", 9, 20), (4, "RED pen", 5, None)],
        "id long, name string, quantity int, created_at int")
    asked = [("", None, True), ("red", None, True), ("red", "created_at", True), ("RED", "created_at", False),
             ("red", "quantity", True), ("red", "quantity", False), ("box", "colour", False)]
    requests = spark.createDataFrame(
        [("stock", term, field, down, page, 2) for term, field, down in asked for page in (1, 2)],
        "listing string, search string, sort_field string, descending boolean, page int, page_size int")
    pages = replay_pages(requests, rows, ["name"], ["quantity", "created_at"], "created_at", "id",
                         ["name", (rows.quantity * 2).alias("double")])
    got = {}
    for r in pages.orderBy("position").collect():
        got.setdefault((r.search, r.sort_field, r.descending), []).append(r.key)
        assert r.page == (r.position + 1) // 2
    assert list(map(got.get, asked)) == [[1, 3, 2, 4], [1, 2, 4], [1, 2, 4], [4, 2, 1], [4, 1, 2], [2, 1, 4],
                                         [1, 3]]
    assert pages.filter("key = 3").first().row_json == '{"name":"Blue box","double":18}'


def test_suggestions(spark):
    root = f"{data_root()}/sf0.01"
    got = {}
    for r in replay_jobs.replay_product_suggestions(spark, root).collect():
        got.setdefault(r.request_id, {})[r.position] = (r.product_id, r.used_cnt)
    products = pd.read_parquet(f"{root}/products.parquet")
    shipped = pd.read_parquet(f"{root}/outbound_records.parquet")
    stock = {r.product_id: r.current_stock for r in stock_jobs.effective_stock(spark, root).collect()}
    log = pd.read_parquet(f"{root}/api_requests.parquet").drop_duplicates("request_id")
    log = log[(log.method == "GET") & log.path.str.fullmatch(r"/api/admin/products(\?.*)?")]
    assert len(log)
    for r in log.itertuples(index=False):
        p = _params(r.path)
        term, customer = p.get("search", "").lower(), p.get("customer", "").lower()
        m = products[products.name.str.lower().str.contains(term, regex=False)
                     | products.sku.str.lower().str.contains(term, regex=False)]
        if p.get("inStock") == "1":
            m = m[[(stock.get(i) or 0) > 0 for i in m.id]]
        uses = shipped[shipped.customer.str.lower().str.contains(customer, regex=False)
                       ].product_id.value_counts() if customer else {}
        m = m.assign(used=[int(uses.get(i, 0)) for i in m.id]).sort_values(
            ["used", "name", "id"], ascending=[False, True, True]).head(100)
        assert got.get(r.request_id, {}) == dict(enumerate(zip(m.id, m.used), 1)), r.path


def test_many_terms_are_matched(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcDeF é") for _ in range(rng.randrange(12))) for _ in range(150)]
    terms = {"".join(rng.choice("abcdefé ") for _ in range(rng.randrange(1, 7))) for _ in range(3500)}
    assert len(terms) > 2000
    rows = spark.createDataFrame([(i, t, None if i % 3 else texts[-i]) for i, t in enumerate(texts)],
                                 "id long, one string, two string")
    found = match_terms(rows, "id", ["one", "two"], spark.createDataFrame(
        [(t,) for t in [*terms, "", None]], "term string"))
    expected = {(r.id, t) for r in rows.collect() for t in terms
                if t in r.one.lower() or t in (r.two or "").lower()}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
