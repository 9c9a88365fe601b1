"""The stock ledger: movements from documents and from the change feed,
backfill, and the keyed merge of document changes.

Every receipt adds its quantity to its product and every shipment removes
it.  Edits and deletions arrive in a change feed of before and after images;
each change becomes signed corrections, so the ledger's sum always equals
receipts minus shipments as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["source_type", "source_id", "product_id", "qty", "created_at", "note",
                  "change_seq"]
CHANGE_COLUMNS = ["source_type", "source_id", "change_seq", "note", "product_id", "qty",
                  "created_at"]


def movements_from_documents(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """One 'auto' ledger row per receipt (+quantity) and shipment (-quantity),
    whatever its status."""
    def rows(df: DataFrame, source_type: str, sign: int) -> DataFrame:
        return df.select(F.lit(source_type).alias("source_type"), F.col("id").alias("source_id"),
                         "product_id", (F.col("quantity") * F.lit(sign)).cast("int").alias("qty"),
                         "created_at", F.lit("auto").alias("note"),
                         F.lit(0).cast("long").alias("change_seq"))
    return rows(inbound, "inbound", 1).unionByName(rows(outbound, "outbound", -1))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Drop redelivered changes: rows sharing a change_id are one change."""
    return changes.dropDuplicates(["change_id"])


def _sign(source_type: Column) -> Column:
    return F.when(source_type == "outbound", F.lit(-1)).otherwise(F.lit(1)).cast("long")


def change_movements(changes: DataFrame) -> DataFrame:
    """Signed ledger rows of each change (redeliveries must already be removed).

    insert: +s*new on the new product ('auto'); update on the same product:
    s*(new - old) ('adjust', none when 0); update moving products: -s*old on
    the old ('relink-old') and +s*new on the new ('relink-new'); delete: -s*old
    ('delete').  s is +1 for receipts and -1 for shipments; NULL counts as 0.
    """
    s = _sign(F.col("source_type"))
    old_q = F.coalesce(F.col("old_quantity"), F.lit(0)).cast("long")
    new_q = F.coalesce(F.col("new_quantity"), F.lit(0)).cast("long")
    same = F.col("old_product_id").eqNullSafe(F.col("new_product_id"))
    op = F.col("op")

    def mv(product: str, qty: Column, note: str) -> Column:
        return F.struct(F.col(product).alias("product_id"), qty.alias("qty"),
                        F.lit(note).alias("note"))

    entries = F.array(
        F.when(op == "insert", mv("new_product_id", s * new_q, "auto")),
        F.when((op == "update") & same & (new_q != old_q), mv("new_product_id", s * (new_q - old_q),
                                                               "adjust")),
        F.when((op == "update") & ~same, mv("old_product_id", -s * old_q, "relink-old")),
        F.when((op == "update") & ~same, mv("new_product_id", s * new_q, "relink-new")),
        F.when(op == "delete", mv("old_product_id", -s * old_q, "delete")),
    )
    present = F.filter(entries, lambda e: e.isNotNull())
    return (changes.select("source_type", "source_id", "change_seq",
                           F.col("changed_at").alias("created_at"),
                           F.explode(present).alias("_m"))
            .select("source_type", "source_id", "change_seq", "_m.note", "_m.product_id", "_m.qty",
                    "created_at"))


def movements_from_changes(changes: DataFrame) -> DataFrame:
    """Ledger rows of the change feed, counting each change_id once."""
    return change_movements(distinct_changes(changes))


def balance_entries(changes: DataFrame) -> DataFrame:
    """(product_id, qty) entries whose per-product sum is the balance: the
    change movements, plus a zero entry for every product a change names, so
    a product touched only by a no-op edit still has a balance of 0."""
    touched = (changes.select(F.explode(F.array("old_product_id", "new_product_id")).alias("product_id"))
               .filter(F.col("product_id").isNotNull())
               .select("product_id", F.lit(0).cast("long").alias("qty")))
    moves = change_movements(changes).filter(F.col("product_id").isNotNull())
    return moves.select("product_id", "qty").unionByName(touched)


def balances_from_changes(changes: DataFrame) -> DataFrame:
    """(product_id, balance): the sum of change movements per product that a
    change names (redeliveries counted once)."""
    return (balance_entries(distinct_changes(changes)).groupBy("product_id")
            .agg(F.sum("qty").alias("balance")))


def merge_document_changes(changes: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Keyed copy of document quantities after applying the change feed.

    Per (source_type, source_id), changes apply in change_seq order: insert and
    update set product and quantity; delete marks the document deleted and
    keeps its last values (those of the latest insert or update, else the
    delete's before image).  The result does not depend on arrival order or
    redeliveries.  With ``keyed`` (a previous result), a document whose stored
    ``last_change_seq`` is newer than the feed keeps its stored row, so
    merging the same feed again changes nothing.
    """
    ch = distinct_changes(changes)
    sets = F.when(F.col("op") != "delete",
                  F.struct("change_seq", F.col("new_product_id").alias("p"),
                           F.col("new_quantity").alias("q")))
    deletes = F.when(F.col("op") == "delete",
                     F.struct("change_seq", F.col("old_product_id").alias("p"),
                              F.col("old_quantity").alias("q")))
    last = F.struct("change_seq", (F.col("op") == "delete").alias("deleted"), "changed_at")
    merged = (ch.groupBy("source_type", "source_id")
              .agg(F.max(sets).alias("_set"), F.max(deletes).alias("_del"), F.max(last).alias("_last")))
    values = F.coalesce(F.col("_set"), F.col("_del"))
    out = merged.select(
        "source_type", "source_id", values["p"].alias("product_id"), values["q"].alias("quantity"),
        F.col("_last.deleted").alias("deleted"), F.col("_last.change_seq").alias("last_change_seq"),
        F.col("_last.changed_at").alias("last_changed_at"))
    if keyed is None:
        return out
    k = keyed.select(*[F.col(c).alias(f"_k_{c}") for c in out.columns])
    joined = out.join(k, (out["source_type"] == k["_k_source_type"])
                      & (out["source_id"] == k["_k_source_id"]), "full_outer")
    keep_stored = F.col("source_id").isNull() | (
        F.col("_k_last_change_seq").isNotNull()
        & (F.col("_k_last_change_seq") > F.col("last_change_seq")))
    return joined.select(*[F.when(keep_stored, F.col(f"_k_{c}")).otherwise(F.col(c)).alias(c)
                           for c in out.columns])


def backfill_ledger(inbound: DataFrame, outbound: DataFrame, movements: DataFrame) -> DataFrame:
    """'auto' ledger rows for documents that have none (no row with their
    source_type, source_id and change_seq 0)."""
    docs = movements_from_documents(inbound, outbound)
    have = (movements.filter(F.col("change_seq") == 0)
            .select("source_type", "source_id").distinct())
    return docs.join(have, ["source_type", "source_id"], "left_anti").select(*LEDGER_COLUMNS)


def with_ledger_ids(rows: DataFrame, movements: DataFrame, order: list[Column]) -> DataFrame:
    """Give appended ledger rows fresh ids above the current maximum."""
    from stockyard.operators.posting import next_ids

    return next_ids(rows, movements, order, name="id").select("id", *rows.columns)


def ledger_corrections(inbound: DataFrame, outbound: DataFrame, movements: DataFrame) -> DataFrame:
    """Per document and product, the quantity the ledger lacks to add up to the document.

    A document counts on its current product only; one that no longer exists
    counts nowhere.  Ledger rows of no document are left alone.
    """
    def side(rows: DataFrame, ledger: Column, expected: Column) -> DataFrame:
        return rows.select("source_type", "source_id", "product_id",
                           ledger.cast("long").alias("ledger_qty"),
                           expected.cast("long").alias("expected_qty"))

    booked = movements.filter(F.col("source_type").isin("inbound", "outbound")
                              & F.col("source_id").isNotNull())
    documents = movements_from_documents(inbound, outbound)
    return (side(booked, F.col("qty"), F.lit(0))
            .unionByName(side(documents, F.lit(0), F.col("qty")))
            .groupBy("source_type", "source_id", "product_id")
            .agg(F.sum("ledger_qty").alias("ledger_qty"), F.sum("expected_qty").alias("expected_qty"))
            .withColumn("correction", F.col("expected_qty") - F.col("ledger_qty"))
            .filter(F.col("correction") != 0))


def documents_as_of(inbound: DataFrame, outbound: DataFrame, changes: DataFrame,
                    instant: Column) -> DataFrame:
    """Receipts and shipments as they stood at ``instant``, with the number of changes undone.

    The first change after the instant holds a document's earlier values; an
    insert, or a later creation, means that it did not exist yet.
    """
    document = ["source_type", "source_id"]
    undone = (changes.filter(F.col("changed_at") > instant).dropDuplicates(["change_id"])
              .groupBy(*document)
              .agg(F.min_by(F.struct("op", "old_product_id", "old_quantity"),
                            F.struct("change_seq", "change_id")).alias("_first"),
                   F.count(F.lit(1)).alias("undone")))
    now = [df.select(F.lit(kind).alias("source_type"), F.col("id").alias("source_id"), "product_id",
                     "quantity", "created_at")
           for kind, df in (("inbound", inbound), ("outbound", outbound))]
    changed = F.col("_first").isNotNull()
    existed = F.when(changed, F.col("_first.op") != "insert").otherwise(
        F.col("created_at").isNull() | (F.col("created_at") <= instant))
    return now[0].unionByName(now[1]).join(undone, document, "full").filter(existed).select(
        *document, F.when(changed, F.col("_first.old_product_id")).otherwise(F.col("product_id"))
        .alias("product_id"),
        F.when(changed, F.col("_first.old_quantity")).otherwise(F.col("quantity")).alias("quantity"),
        F.coalesce("undone", F.lit(0).cast("long")).alias("undone"))
