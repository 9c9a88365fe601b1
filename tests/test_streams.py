"""Streams drained to the end agree with their batch counterparts, also
after a stop and restart on the same checkpoint."""

import os

import pandas as pd
import pyspark.sql.functions as F

import brute
from compare import rows_of
from conftest import data_root
from stockyard.functions.batches import admit_with_state
from stockyard.operators import ledger
from stockyard.sources.requests import ingest_requests
from stockyard.sources.tables import read_table
from stockyard.streaming import activity, stock

ROOT = None


def root():
    return f"{data_root()}/sf0.01"


def same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    cols = sorted(a.columns)
    ra = rows_of([r.asDict() for r in a.select(*cols).collect()], cols)
    rb = rows_of([r.asDict() for r in b.select(*cols).collect()], cols)
    assert ra == rb


def split_input(spark, table, folder, parts=2):
    """Write the table as ``parts`` files in arrival order, one write per part."""
    df = read_table(spark, root(), table)
    key = "request_id" if table == "api_requests" else ("change_id" if table == "doc_changes" else "id")
    n = df.count()
    ordered = df.orderBy(key)
    bounds = [ordered.select(key).collect()[i * n // parts][0] for i in range(parts)] + [None]
    paths = []
    for i in range(parts):
        part = df.filter(F.col(key) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col(key) < bounds[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stock_balance_and_ledger_match_batch(spark, scratch):
    changes = read_table(spark, root(), "doc_changes")
    src = f"{root()}/doc_changes.parque[t]"
    got = stock.stream_stock_balance(spark, src, f"{scratch}/bal")
    same(got, ledger.balances_from_changes(changes))
    rows = stock.stream_ledger_from_changes(spark, src, f"{scratch}/led")
    same(rows, ledger.movements_from_changes(changes))


def test_balance_restart_counts_each_change_once(spark, scratch):
    parts = split_input(spark, "doc_changes", f"{scratch}/in")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    # First run sees only the first file; the second run resumes from the checkpoint.
    os.symlink(parts[0], f"{inbox}/a")
    stock.stream_stock_balance(spark, f"{inbox}/*", f"{scratch}/out")
    os.symlink(parts[1], f"{inbox}/b")
    got = stock.stream_stock_balance(spark, f"{inbox}/*", f"{scratch}/out")
    same(got, ledger.balances_from_changes(read_table(spark, root(), "doc_changes")))
    rows = stock.stream_ledger_from_changes(spark, f"{inbox}/*", f"{scratch}/led")
    again = stock.stream_ledger_from_changes(spark, f"{inbox}/*", f"{scratch}/led")
    assert rows.count() == again.count()


def test_request_ingest_matches_batch(spark, scratch):
    got = activity.stream_request_ingest(spark, f"{root()}/api_requests.parque[t]", f"{scratch}/ing")
    same(got, ingest_requests(read_table(spark, root(), "api_requests")))


def test_admission_stream_in_request_order(spark, scratch):
    products = read_table(spark, root(), "products")
    inventory = read_table(spark, root(), "inventory")
    got = {r.request_id: r for r in stock.stream_admit_shipments(
        spark, f"{root()}/api_requests.parque[t]", products, inventory, f"{scratch}/adm").collect()}
    typed = brute.ingest(pd.read_parquet(f"{root()}/api_requests.parquet")).sort_values("request_id")
    prods = pd.read_parquet(f"{root()}/products.parquet")
    keys = brute.resolve(prods)
    by_name = prods.groupby("name").id.min().to_dict()
    inv = pd.read_parquet(f"{root()}/inventory.parquet").sort_values("id").drop_duplicates("product_id")
    stock_of = {int(p): (0 if pd.isna(s) else int(s)) for p, s in zip(inv.product_id, inv.current_stock)}
    want = {}
    for r in typed.to_dict("records"):
        if r["kind"] == "receipt":
            if not any(brute.missing(r[f]) for f in brute.REQUIRED["receipt"]) and r["product_name"] in by_name:
                pid = by_name[r["product_name"]]
                stock_of[pid] = stock_of.get(pid, 0) + brute.quantity(r)
        elif r["kind"] == "shipment":
            pid = None if brute.missing(r["product_name"]) else keys.get(r["product_name"].strip(" ").upper())
            q = brute.quantity(r)
            if brute.missing(r["customer"]) or brute.missing(r["product_name"]) or pid is None or q <= 0:
                want[r["request_id"]] = (pid, False, None, None)
            else:
                s = stock_of.get(pid, 0)
                ok = s >= q
                stock_of[pid] = s - q if ok else s
                want[r["request_id"]] = (pid, ok, s, stock_of[pid])
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert (g.product_id, g.accepted, g.stock_before, g.stock_after) == w, rid


def test_session_stream_restart_emits_each_session_once(spark, scratch):
    import datetime as dt

    from stockyard.operators import reports
    from stockyard.sources.tables import SCHEMAS

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def at(minutes):
        return base + dt.timedelta(minutes=minutes)

    # Made-up requests of two users; the last line is a closing request a week later.
    first = [(1, at(0), 7), (2, at(20), 7), (3, at(55), 7), (4, at(5), 8), (5, at(5), 8)]
    second = [(5, at(5), 8), (6, at(100), 7), (7, at(130), 7), (8, at(400), 8),
              (9, at(60 * 24 * 7), 9)]

    def write(rows, name):
        df = spark.createDataFrame([(i, t, u, "10.0.0.1", "GET", "/api/health", None)
                                    for i, t, u in rows], SCHEMAS["api_requests"])
        df.coalesce(1).write.parquet(f"{scratch}/in/{name}")

    write(first, "a")
    activity.stream_activity_sessions(spark, f"{scratch}/in/*", f"{scratch}/out")
    write(second, "b")
    got = activity.stream_activity_sessions(spark, f"{scratch}/in/*", f"{scratch}/out")
    everything = spark.createDataFrame([(i, t, u) for i, t, u in first + second],
                                       "request_id long, ts timestamp, user_id long")
    want = reports.sessions(reports.activity_events(everything)).filter("user_id <> 9")
    same(got, want)


def test_continuous_mode_returns_a_running_query(spark, scratch):
    src = f"{root()}/doc_changes.parque[t]"
    query = stock.stream_ledger_from_changes(spark, src, f"{scratch}/led", available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    same(spark.read.parquet(f"{scratch}/led/movements"),
         ledger.movements_from_changes(read_table(spark, root(), "doc_changes")))


def test_admission_stream_restart_neither_redecides_nor_skips(spark, scratch):
    products = read_table(spark, root(), "products")
    inventory = read_table(spark, root(), "inventory")
    once = {r.request_id: tuple(r) for r in stock.stream_admit_shipments(
        spark, f"{root()}/api_requests.parque[t]", products, inventory, f"{scratch}/one").collect()}
    parts = split_input(spark, "api_requests", f"{scratch}/in")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    os.symlink(parts[0], f"{inbox}/a")
    stock.stream_admit_shipments(spark, f"{inbox}/*", products, inventory, f"{scratch}/two")
    os.symlink(parts[1], f"{inbox}/b")
    rows = stock.stream_admit_shipments(spark, f"{inbox}/*", products, inventory,
                                        f"{scratch}/two").collect()
    assert len(rows) == len({r.request_id for r in rows})
    assert {r.request_id: tuple(r) for r in rows} == once


def test_products_of_one_group_keep_their_own_stock():
    class State:
        exists, get = True, ([7], [5])

        def update(self, value):
            self.kept = dict(zip(*value))

    # request_id, product_id, known, receipt, refused, quantity, opening
    rows = [(6, 7, True, False, False, 4, 99), (1, 7, True, False, False, 3, 99),
            (2, 8, True, False, False, 3, 2), (3, 8, True, True, False, 4, 2),
            (4, 8, True, False, False, 6, 2), (5, 0, False, False, False, 1, 0),
            (7, 8, True, False, True, 0, 2)]
    frame = pd.DataFrame(rows, columns=["request_id", "product_id", "known", "receipt", "refused",
                                        "quantity", "opening"])
    state = State()
    decided, = admit_with_state((3,), [frame[:3], frame[3:]], state)
    assert decided.astype(object).where(decided.notna(), None).values.tolist() == [
        [1, 7, True, 5, 2], [2, 8, False, 2, 2], [4, 8, True, 6, 0], [5, None, False, None, None],
        [6, 7, False, 2, 2], [7, 8, False, None, None]]
    assert state.kept == {7: 2, 8: 0}


def test_ledger_job_resumes_in_its_folder(spark, scratch):
    from stockyard.plans import stream_jobs

    root = f"{data_root()}/sf0.001"
    first = stream_jobs.stream_ledger_from_changes(spark, root, out=f"{scratch}/ledger").count()
    again = stream_jobs.stream_ledger_from_changes(spark, root, out=f"{scratch}/ledger").count()
    assert first == again > 0


def test_stock_alerts_do_not_depend_on_batches(spark, scratch):
    products = read_table(spark, root(), "products")
    whole = stock.stream_stock_alerts(spark, f"{root()}/inventory_movements.parque[t]", products,
                                      f"{scratch}/whole")
    inbox, out = os.path.join(scratch, "inbox"), f"{scratch}/parts"
    for i, part in enumerate(split_input(spark, "inventory_movements", scratch, parts=3)):
        # Each part arrives after the stream has stopped.
        spark.read.parquet(part).coalesce(1).write.parquet(os.path.join(inbox, f"arrived={i}"))
        got = stock.stream_stock_alerts(spark, os.path.join(inbox, "arrived=*"), products, out)
    same(got, whole)
    assert whole.count() > 0
