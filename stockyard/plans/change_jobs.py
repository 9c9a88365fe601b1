"""Ledger, change-feed, batch-action, integrity, copy and export jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import ledger, merging, stock, tables
from stockyard.operators.ordering import freeze
from stockyard.operators.posting import next_ids
from stockyard.plans.common import as_of_col, open_warehouse, run_folder
from stockyard.sources import export, migrate, versions
from stockyard.sources.requests import batch_requests
from stockyard.sources.tables import SCHEMAS, TABLE_ORDER

RESTORE_INSTANT = datetime(2024, 12, 1, tzinfo=timezone.utc)


def movements_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 'auto' ledger rows the current receipts and shipments imply."""
    t = open_warehouse(spark, root)
    return ledger.movements_from_documents(t.inbound_records, t.outbound_records)


def movements_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of the document change feed."""
    t = open_warehouse(spark, root)
    return ledger.movements_from_changes(t.doc_changes)


def merge_document_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keyed document quantities after the change feed, as the published table holds them."""
    t = open_warehouse(spark, root)
    merged = ledger.merge_document_changes(t.doc_changes)
    out = run_folder(spark, "merge_document_changes")
    versions.publish(spark, out, "v1", {"documents": merged})
    return versions.read_version(spark, out, "v1", "documents")


def backfill_ledger(spark: SparkSession, root: str) -> DataFrame:
    """'auto' ledger rows for documents the ledger lacks, appended with fresh ids."""
    t = open_warehouse(spark, root)
    rows = ledger.backfill_ledger(t.inbound_records, t.outbound_records, t.inventory_movements)
    appended = ledger.with_ledger_ids(rows, t.inventory_movements,
                                      [F.col("source_type"), F.col("source_id")])
    out = run_folder(spark, "backfill_ledger")
    versions.publish(spark, out, "v1", {
        "inventory_movements": appended.select(*SCHEMAS["inventory_movements"].fieldNames())})
    return rows


def repair_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose ledger rows do not add up to them; the corrections are
    published as new ledger rows with fresh ids."""
    t = open_warehouse(spark, root)
    found = freeze(ledger.ledger_corrections(t.inbound_records, t.outbound_records,
                                             t.inventory_movements))
    rows = found.select("source_type", "source_id", "product_id",
                        F.col("correction").cast("int").alias("qty"),
                        as_of_col().alias("created_at"), F.lit("adjust").alias("note"),
                        F.lit(0).cast("long").alias("change_seq"))
    appended = ledger.with_ledger_ids(rows, t.inventory_movements, [
        F.col("source_type"), F.col("source_id"), F.col("product_id")])
    versions.publish(spark, run_folder(spark, "repair_ledger"), "v1", {
        "inventory_movements": appended.select(*SCHEMAS["inventory_movements"].fieldNames())})
    return found


def restore_documents_as_of(spark: SparkSession, root: str,
                            instant: datetime = RESTORE_INSTANT) -> DataFrame:
    """All receipts and shipments as they stood at a past instant."""
    t = open_warehouse(spark, root)
    return ledger.documents_as_of(t.inbound_records, t.outbound_records, t.doc_changes,
                                  as_of_col(instant))


def apply_batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Every document's status after the logged batch status changes; the new
    receipts and shipments tables are published together."""
    t = open_warehouse(spark, root)
    docs = tables.documents(t.inbound_records, t.outbound_records, "status")
    result = tables.batch_set_status(docs, batch_requests(t.api_requests, "batch-status"))
    out = run_folder(spark, "apply_batch_status")
    new_status = result.filter("changed").select(
        "source_type", F.col("source_id").alias("id"), F.col("status").alias("_status"))

    def next_version(df: DataFrame, kind: str) -> DataFrame:
        s = new_status.filter(F.col("source_type") == kind).drop("source_type")
        return (df.join(s, "id", "left")
                .withColumn("status", F.coalesce("_status", "status")).drop("_status")
                .select(*df.columns))

    versions.publish(spark, out, "v1", {
        "inbound_records": next_version(t.inbound_records, "inbound"),
        "outbound_records": next_version(t.outbound_records, "outbound")})
    return result.select("source_type", "number", "status", "changed")


def apply_batch_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Documents removed by logged batch deletions, with their ledger correction;
    surviving documents and the new ledger rows are published together."""
    t = open_warehouse(spark, root)
    docs = tables.documents(t.inbound_records, t.outbound_records, "product_id", "quantity")
    removed, _ = tables.batch_delete(docs, batch_requests(t.api_requests, "batch-delete"))
    gone = removed.select("source_type", F.col("source_id").alias("id"))
    out = run_folder(spark, "apply_batch_deletes")
    corrections = removed.select("source_type", "source_id", "product_id",
                                 F.col("movement_qty").cast("int").alias("qty"),
                                 as_of_col().alias("created_at"), F.lit("delete").alias("note"),
                                 F.lit(1).cast("long").alias("change_seq"))
    appended = ledger.with_ledger_ids(corrections, t.inventory_movements,
                                      [F.col("source_type"), F.col("source_id")])
    versions.publish(spark, out, "v1", {
        "inbound_records": t.inbound_records.join(
            gone.filter(F.col("source_type") == "inbound").drop("source_type"), "id", "left_anti"),
        "outbound_records": t.outbound_records.join(
            gone.filter(F.col("source_type") == "outbound").drop("source_type"), "id", "left_anti"),
        "inventory_movements": appended.select(*SCHEMAS["inventory_movements"].fieldNames()),
    })
    return removed.select("source_type", "source_id", "number", "product_id", "quantity",
                          "movement_qty")


def merge_duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    """Automatic products folded into those whose names they repeat, with what moves.

    The next products, snapshot, receipts, shipments, order lines and ledger
    are published together.
    """
    t = open_warehouse(spark, root)
    merges = freeze(merging.product_merges(t.products))  # every table below uses them
    moving = {"receipts": t.inbound_records, "shipments": t.outbound_records,
              "order_lines": t.order_items, "ledger_rows": t.inventory_movements}
    gone = merges.select(F.col("product_id").alias("id"))
    versions.publish(spark, run_folder(spark, "merge_duplicate_products"), "v1", {
        "products": t.products.join(gone, "id", "left_anti").select(*t.products.columns),
        "inventory": merging.merged_inventory(t.inventory, merges, as_of_col()),
        "inbound_records": merging.point_to_survivors(t.inbound_records, merges),
        "outbound_records": merging.point_to_survivors(t.outbound_records, merges),
        "order_items": merging.point_to_survivors(t.order_items, merges),
        "inventory_movements": merging.point_to_survivors(t.inventory_movements, merges)})
    return merging.merged_rows(merges, moving, t.inventory)


def integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Every NOT NULL, uniqueness and reference violation, written as a table."""
    t = open_warehouse(spark, root)
    names = ["accounts", "products", "inventory", "order_headers", "order_items",
             "inbound_records", "outbound_records", "tracking", "tracking_updates",
             "inventory_movements"]
    violations = tables.check_constraints({n: t.table(n) for n in names})
    out = run_folder(spark, "integrity_check")
    versions.publish(spark, out, "v1", {"violations": violations})
    return versions.read_version(spark, out, "v1", "violations")


def upsert_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge another system's account rows into the accounts by exact username.

    New usernames become accounts; of known ones only email and role change.
    The next accounts table, new accounts with fresh ids, is published.
    """
    t = open_warehouse(spark, root)
    rows = t.account_updates.withColumnRenamed("id", "_row").withColumns({
        "id": F.lit(None).cast("long"), "created_at": as_of_col(), "updated_at": as_of_col()})
    merged = freeze(tables.upsert_by_key(t.accounts, rows, "username", ["email", "role"],
                                         F.col("_row")))
    added = next_ids(merged.filter("id IS NULL").drop("id"), t.accounts, [F.col("username")], "id")
    versions.publish(spark, run_folder(spark, "upsert_accounts"), "v1", {
        "accounts": merged.filter("id IS NOT NULL").unionByName(added)})
    return merged.select(F.col("id").alias("account_id"), "username", "email", "role",
                         "company_name", "contact_name", "phone")


def migrate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy all warehouse tables into a new location, reporting rows per table."""
    return migrate.copy_tables(spark, root, run_folder(spark, "migrate_tables"),
                               tables=TABLE_ORDER)


def export_inventory_csv(spark: SparkSession, root: str) -> DataFrame:
    """The inventory listing written as one CSV file, read back."""
    t = open_warehouse(spark, root)
    listing = stock.inventory_listing(t.products, t.inventory, t.inventory_movements, as_of_col())
    path = export.export_csv(listing, run_folder(spark, "export_inventory_csv"), "position")
    return export.read_csv(spark, path, listing.schema)


def export_selected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Receipts selected in batch actions, with the receipt listing's columns, as CSV."""
    from stockyard.operators.listing import inbound_rows

    t = open_warehouse(spark, root)
    picked = (batch_requests(t.api_requests, "batch-status")
              .unionByName(batch_requests(t.api_requests, "batch-delete"))
              .filter(F.col("source_type") == "inbound")
              .select(F.explode("ids").alias("inbound_number")).distinct())
    rows = inbound_rows(t.inbound_records, t.products).join(picked, "inbound_number", "left_semi")
    rows = rows.select("inbound_number", "supplier", "quantity", "created_at", "status",
                       "product_name", "sku")
    path = export.export_csv(rows, run_folder(spark, "export_selected_rows"), "inbound_number")
    return export.read_csv(spark, path, rows.schema)


# Expected results as DuckDB SQL over the same tables; the tests compare the jobs with them.

MOVEMENTS_FROM_DOCUMENTS_SQL = """
SELECT 'inbound' AS source_type, id AS source_id, product_id, quantity AS qty, created_at,
  'auto' AS note, CAST(0 AS BIGINT) AS change_seq FROM inbound_records
UNION ALL
SELECT 'outbound', id, product_id, -quantity, created_at, 'auto', CAST(0 AS BIGINT)
FROM outbound_records
"""

_CHANGES = """(SELECT DISTINCT ON (change_id) *,
     CASE WHEN source_type = 'outbound' THEN -1 ELSE 1 END AS s,
     CAST(coalesce(old_quantity, 0) AS BIGINT) AS oq, CAST(coalesce(new_quantity, 0) AS BIGINT) AS nq
   FROM doc_changes)"""

MOVEMENTS_FROM_CHANGES_SQL = f"""
WITH c AS {_CHANGES}
SELECT source_type, source_id, change_seq, 'auto' AS note, new_product_id AS product_id,
  s * nq AS qty, changed_at AS created_at FROM c WHERE op = 'insert'
UNION ALL
SELECT source_type, source_id, change_seq, 'adjust', new_product_id, s * (nq - oq), changed_at
FROM c WHERE op = 'update' AND old_product_id IS NOT DISTINCT FROM new_product_id AND nq <> oq
UNION ALL
SELECT source_type, source_id, change_seq, 'relink-old', old_product_id, -s * oq, changed_at
FROM c WHERE op = 'update' AND old_product_id IS DISTINCT FROM new_product_id
UNION ALL
SELECT source_type, source_id, change_seq, 'relink-new', new_product_id, s * nq, changed_at
FROM c WHERE op = 'update' AND old_product_id IS DISTINCT FROM new_product_id
UNION ALL
SELECT source_type, source_id, change_seq, 'delete', old_product_id, -s * oq, changed_at
FROM c WHERE op = 'delete'
"""

MERGE_DOCUMENT_CHANGES_SQL = f"""
WITH c AS {_CHANGES},
last AS (SELECT source_type, source_id, arg_max(op = 'delete', change_seq) AS deleted,
           max(change_seq) AS last_change_seq, arg_max(changed_at, change_seq) AS last_changed_at
         FROM c GROUP BY 1, 2),
sets AS (SELECT source_type, source_id,
           arg_max({{'p': new_product_id, 'q': new_quantity}}, change_seq) AS v
         FROM c WHERE op <> 'delete' GROUP BY 1, 2),
dels AS (SELECT source_type, source_id,
           arg_max({{'p': old_product_id, 'q': old_quantity}}, change_seq) AS v
         FROM c WHERE op = 'delete' GROUP BY 1, 2)
SELECT l.source_type, l.source_id,
  CASE WHEN s.source_id IS NOT NULL THEN s.v.p ELSE d.v.p END AS product_id,
  CASE WHEN s.source_id IS NOT NULL THEN s.v.q ELSE d.v.q END AS quantity,
  l.deleted, l.last_change_seq, l.last_changed_at
FROM last l
LEFT JOIN sets s ON s.source_type = l.source_type AND s.source_id = l.source_id
LEFT JOIN dels d ON d.source_type = l.source_type AND d.source_id = l.source_id
"""

BACKFILL_LEDGER_SQL = f"""
SELECT * FROM ({MOVEMENTS_FROM_DOCUMENTS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM inventory_movements m WHERE m.change_seq = 0
                  AND m.source_type = d.source_type AND m.source_id = d.source_id)
"""

_BATCHES = """(SELECT request_id, ts, regexp_extract(path, '^/api/admin/(inbound|outbound)/', 1) AS source_type,
     CAST(json_extract(body, '$.ids') AS VARCHAR[]) AS ids, json_extract_string(body, '$.status') AS status
   FROM (SELECT DISTINCT ON (request_id) * FROM api_requests
         WHERE method = 'POST' AND regexp_matches(path, '^/api/admin/(inbound|outbound)/{action}$'))
   WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')"""

REPAIR_LEDGER_SQL = f"""
WITH rows AS (
  SELECT source_type, source_id, product_id, qty AS l, 0 AS e FROM inventory_movements
  WHERE source_type IN ('inbound', 'outbound') AND source_id IS NOT NULL
  UNION ALL SELECT source_type, source_id, product_id, 0, qty FROM ({MOVEMENTS_FROM_DOCUMENTS_SQL}))
SELECT source_type, source_id, product_id, CAST(sum(l) AS BIGINT) AS ledger_qty,
  CAST(sum(e) AS BIGINT) AS expected_qty, CAST(sum(e) - sum(l) AS BIGINT) AS correction
FROM rows GROUP BY 1, 2, 3 HAVING sum(e) <> sum(l)
"""

RESTORE_DOCUMENTS_AS_OF_SQL = """
WITH later AS (SELECT DISTINCT ON (change_id) * FROM doc_changes
               WHERE changed_at > TIMESTAMPTZ '2024-12-01 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_type, source_id
                                        ORDER BY change_seq, change_id) AS rn,
             count(*) OVER (PARTITION BY source_type, source_id) AS undone FROM later),
docs AS (SELECT 'inbound' AS source_type, id, product_id, quantity, created_at FROM inbound_records
         UNION ALL SELECT 'outbound', id, product_id, quantity, created_at FROM outbound_records)
SELECT source_type, source_id, old_product_id AS product_id, old_quantity AS quantity, undone
FROM ranked WHERE rn = 1 AND op <> 'insert'
UNION ALL
SELECT source_type, id, product_id, quantity, 0 FROM docs d
WHERE (created_at IS NULL OR created_at <= TIMESTAMPTZ '2024-12-01 00:00:00+00')
  AND NOT EXISTS (SELECT 1 FROM later l WHERE l.source_type = d.source_type AND l.source_id = d.id)
"""

APPLY_BATCH_STATUS_SQL = f"""
WITH b AS {_BATCHES.format(action='batch-status')},
named AS (SELECT source_type, unnest(ids) AS number, ts, request_id, status FROM b
          WHERE len(ids) > 0 AND status IS NOT NULL AND status <> ''),
last AS (SELECT source_type, number, arg_max(status, (ts, request_id)) AS new_status FROM named
         GROUP BY 1, 2),
docs AS (SELECT 'inbound' AS source_type, inbound_number AS number, status FROM inbound_records
         UNION ALL SELECT 'outbound', outbound_number, status FROM outbound_records)
SELECT d.source_type, d.number, coalesce(l.new_status, d.status) AS status,
  l.new_status IS NOT NULL AS changed
FROM docs d LEFT JOIN last l ON l.source_type = d.source_type AND l.number = d.number
"""

APPLY_BATCH_DELETES_SQL = f"""
WITH b AS {_BATCHES.format(action='batch-delete')},
named AS (SELECT DISTINCT source_type, unnest(ids) AS number FROM b),
docs AS (SELECT 'inbound' AS source_type, id AS source_id, inbound_number AS number, product_id,
           quantity, -CAST(quantity AS BIGINT) AS movement_qty FROM inbound_records
         UNION ALL SELECT 'outbound', id, outbound_number, product_id, quantity,
           CAST(quantity AS BIGINT) FROM outbound_records)
SELECT d.* FROM docs d WHERE EXISTS (SELECT 1 FROM named n WHERE n.source_type = d.source_type
                                     AND n.number = d.number)
"""

EXPORT_SELECTED_ROWS_SQL = f"""
WITH picked AS (
  SELECT DISTINCT unnest(ids) AS number FROM (
    {_BATCHES.format(action='batch-status')} UNION ALL {_BATCHES.format(action='batch-delete')})
  WHERE source_type = 'inbound')
SELECT i.inbound_number, NULLIF(i.supplier, '') AS supplier, i.quantity, i.created_at,
  NULLIF(i.status, '') AS status, NULLIF(p.name, '') AS product_name, NULLIF(p.sku, '') AS sku
FROM inbound_records i LEFT JOIN products p ON p.id = i.product_id
WHERE i.inbound_number IN (SELECT number FROM picked)
"""


def _not_null_sql() -> str:
    parts = []
    for name, cols in tables.NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{name}' AS table_name, id, 'not_null:{c}' AS rule FROM {name} "
                         f"WHERE {c} IS NULL")
    for name, cols in tables.UNIQUE.items():
        for c in cols:
            parts.append(f"SELECT '{name}', id, 'unique:{c}' FROM {name} WHERE {c} IN "
                         f"(SELECT {c} FROM {name} WHERE {c} IS NOT NULL GROUP BY {c} "
                         f"HAVING count(*) > 1)")
    for name, refs in tables.REFERENCES.items():
        for c, parent in refs:
            parts.append(f"SELECT '{name}', id, 'ref:{c}' FROM {name} WHERE {c} IS NOT NULL AND "
                         f"{c} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)")
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(parts) + ")"


INTEGRITY_CHECK_SQL = _not_null_sql()


def _copy_report_sql() -> str:
    parts = []
    for name in TABLE_ORDER:
        key = SCHEMAS[name].fieldNames()[0]
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
                     f"count(DISTINCT {key}) AS rows_written, 'ok' AS status FROM {name}")
    return "\nUNION ALL\n".join(parts)


MIGRATE_TABLES_SQL = _copy_report_sql()

UPSERT_ACCOUNTS_SQL = """
WITH u AS (SELECT username, arg_min(struct_pack(c := company_name, n := contact_name, p := phone), id) AS f,
                  arg_max(struct_pack(e := email, r := role), id) AS l
           FROM account_updates GROUP BY username)
SELECT a.id AS account_id, a.username, CASE WHEN u.l IS NULL THEN a.email ELSE u.l.e END AS email,
       CASE WHEN u.l IS NULL THEN a.role ELSE u.l.r END AS role, a.company_name, a.contact_name, a.phone
FROM accounts a LEFT JOIN u USING (username)
UNION ALL
SELECT NULL, username, l.e, l.r, f.c, f.n, f.p FROM u WHERE username NOT IN (SELECT username FROM accounts)
"""

MERGE_DUPLICATE_PRODUCTS_SQL = """
WITH named AS (
  SELECT id, upper(trim(name, ' ')) AS key,
    coalesce(category = 'general' AND regexp_full_match(sku, 'SKU[0-9]{13}'), false) AS automatic
  FROM products),
survivors AS (
  SELECT key, coalesce(min(id) FILTER (NOT automatic), min(id)) AS survivor_id FROM named GROUP BY key)
SELECT n.id AS product_id, survivor_id,
  (SELECT count(*) FROM inbound_records r WHERE r.product_id = n.id) AS receipts,
  (SELECT count(*) FROM outbound_records r WHERE r.product_id = n.id) AS shipments,
  (SELECT count(*) FROM order_items r WHERE r.product_id = n.id) AS order_lines,
  (SELECT count(*) FROM inventory_movements r WHERE r.product_id = n.id) AS ledger_rows,
  CAST(coalesce((SELECT arg_min(coalesce(current_stock, 0), id) FROM inventory i WHERE i.product_id = n.id), 0)
    AS BIGINT) AS stock_moved
FROM named n JOIN survivors USING (key) WHERE automatic AND n.id <> survivor_id
"""
