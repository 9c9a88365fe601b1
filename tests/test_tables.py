"""Table changes: copy, upsert, CSV round trip, constraint rules, ledger laws."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_root
from stockyard.operators import ledger, tables
from stockyard.sources import export, migrate
from stockyard.sources.tables import SCHEMAS, TABLE_ORDER, read_table


def test_copy_is_idempotent_and_keeps_first_of_repeats(spark, scratch):
    src = f"{data_root()}/odd"
    first = {r.table_name: r for r in migrate.copy_tables(spark, src, f"{scratch}/t").collect()}
    assert [first[n].status for n in TABLE_ORDER] == ["ok"] * len(TABLE_ORDER)
    for name in TABLE_ORDER:
        want = pd.read_parquet(f"{src}/{name}.parquet").iloc[:, 0].nunique()
        assert first[name].rows_written == want, name
    again = migrate.copy_tables(spark, src, f"{scratch}/t", force=True).collect()
    assert all(r.rows_written == 0 for r in again)
    blocked = migrate.copy_tables(spark, src, f"{scratch}/t").collect()
    assert all(r.rows_written == 0 and r.status == "ok" for r in blocked)


def test_upsert_overwrites_only_listed_columns(spark):
    # Made-up accounts.
    target = spark.createDataFrame([(1, "ann", "a@x", "A Co"), (2, "bob", "b@x", "B Co")],
                                   "id long, username string, email string, company_name string")
    rows = spark.createDataFrame([(None, "bob", "b2@x", "ignored", 1), (None, "cy", "c@x", "C", 2)],
                                 "id long, username string, email string, company_name string, o int")
    out = tables.upsert_by_key(target, rows.drop("o"), "username", ["email"], F.lit(1))
    got = {r.username: (r.id, r.email, r.company_name) for r in out.collect()}
    assert got == {"ann": (1, "a@x", "A Co"), "bob": (2, "b2@x", "B Co"), "cy": (None, "c@x", "C")}


def test_csv_round_trip_quotes_as_spreadsheets_expect(spark, scratch):
    # Made-up rows with quotes, commas, line breaks, NULL and empty text.
    df = spark.createDataFrame(
        [(1, 'a"b', "x"), (2, "a,b", None), (3, "line\nbreak", ""), (4, " pad ", "cr\rx")],
        "position long, name string, note string")
    path = export.export_csv(df, f"{scratch}/csv")
    import glob
    text = open(glob.glob(f"{path}/part-*.csv")[0], encoding="utf-8").read()
    assert text.startswith("position,name,note\n1,\"a\"\"b\",x\n2,\"a,b\",\n")
    assert "4, pad ," in text
    back = sorted((r.position, r.name, r.note) for r in export.read_csv(spark, path, df.schema).collect())
    assert back == [(1, 'a"b', "x"), (2, "a,b", None), (3, "line\nbreak", None), (4, " pad ", "cr\rx")]


def test_change_feed_ledger_equals_documents_after_changes(spark):
    # Made-up history of one receipt: 10 units of product 1, changed to 12, moved to
    # product 2, then deleted; and one shipment of 4 units of product 1.
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame([
        (1, "inbound", 7, 0, "insert", None, None, 1, 10, at),
        (2, "inbound", 7, 1, "update", 1, 10, 1, 12, at),
        (3, "inbound", 7, 2, "update", 1, 12, 2, 12, at),
        (3, "inbound", 7, 2, "update", 1, 12, 2, 12, at),
        (4, "inbound", 7, 3, "delete", 2, 12, None, None, at),
        (5, "outbound", 8, 0, "insert", None, None, 1, 4, at),
    ], SCHEMAS["doc_changes"])
    rows = sorted((r.note, r.product_id, r.qty) for r in ledger.movements_from_changes(changes).collect())
    assert rows == sorted([("auto", 1, 10), ("adjust", 1, 2), ("relink-old", 1, -12),
                           ("relink-new", 2, 12), ("delete", 2, -12), ("auto", 1, -4)])
    bal = {r.product_id: r.balance for r in ledger.balances_from_changes(changes).collect()}
    assert bal == {1: -4, 2: 0}
    merged = {(r.source_type, r.source_id): (r.product_id, r.quantity, r.deleted)
              for r in ledger.merge_document_changes(changes).collect()}
    assert merged == {("inbound", 7): (2, 12, True), ("outbound", 8): (1, 4, False)}


def test_backfill_appends_nothing_the_second_time(spark):
    root = f"{data_root()}/sf0.01"
    inbound, outbound = read_table(spark, root, "inbound_records"), read_table(spark, root, "outbound_records")
    mv = read_table(spark, root, "inventory_movements")
    new = ledger.backfill_ledger(inbound, outbound, mv)
    assert new.count() > 0
    grown = mv.unionByName(ledger.with_ledger_ids(new, mv, [new.source_type, new.source_id])
                           .select(*SCHEMAS["inventory_movements"].fieldNames()))
    assert ledger.backfill_ledger(inbound, outbound, grown).count() == 0
    assert grown.select("id").distinct().count() == grown.count()


def test_upserts_apply_one_by_one(spark):
    target = spark.createDataFrame([("ann", "a@x", "A"), ("ann", "a2@x", "B"), ("Bob", None, "C")],
                                   "username string, email string, company_name string")
    rows = spark.createDataFrame(
        [(1, "new", "1@x", "first"), (2, "new", "2@x", "second"), (3, "ann", "3@x", "third"),
         (4, "ann", None, "fourth"), (5, "bob", "5@x", "fifth")],
        "o long, username string, email string, company_name string")
    out = tables.upsert_by_key(target, rows, "username", ["email"], F.col("o"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([
        ("ann", None, "A"), ("ann", None, "B"), ("Bob", None, "C"), ("new", "2@x", "first"),
        ("bob", "5@x", "fifth")], key=str)


def test_inventory_export_is_one_ordered_file(spark, scratch):
    import csv
    import glob

    from stockyard.operators import stock as stock_ops
    from stockyard.plans.common import as_of_col

    root = f"{data_root()}/sf0.01"
    listing = stock_ops.inventory_listing(read_table(spark, root, "products"),
                                          read_table(spark, root, "inventory"),
                                          read_table(spark, root, "inventory_movements"), as_of_col())
    path = export.export_csv(listing, f"{scratch}/inv", "position")
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == listing.columns
    positions = [int(r[-1]) for r in rows[1:]]
    assert positions == list(range(1, listing.count() + 1))
    assert rows[1][7].endswith("Z")
