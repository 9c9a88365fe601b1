"""Exact deduplication that compares whole texts and stays even under huge groups of copies.

Copies are combined in three steps: within each task before anything moves,
then per (digest, salt) so that a large group is merged by several tasks, and
last across salts, where a group has at most one row per salt.  Every step
groups on the text itself beside its digest, so two texts that only share a
digest are never merged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import SPACE_CLASS, apply_decisions, text_key


def _preference() -> Column:
    """Longest text first, then the smallest id (null ids last), then the text's key, as one number.

    A decimal has a fixed width, so the combining before the shuffle updates it
    in place in a hash table; a struct of both values would need a sort.
    """
    return (F.col("_length").cast("decimal(10,0)") * F.lit(Decimal(10 ** 27))
            - F.coalesce(F.col("_id"), F.lit(2 ** 63 - 1)).cast("decimal(19,0)") * F.lit(Decimal(10 ** 8))
            - F.pmod(F.col("_key"), F.lit(10 ** 8)).cast("decimal(8,0)"))


def mark_copies(docs: DataFrame, salts: int = 16, digest_bits: int = 256) -> DataFrame:
    """One row per document: the document kept for its text, and the group's size.

    Texts are equal when identical after white space is removed; null counts as
    empty.  Of equal texts the longest original stays, then the smallest id
    (null ids last).  Columns: doc_id, text_key, keep_id, group_size, kept,
    text_sha256.  Rows repeated whole, id included, are all marked alike.

    ``digest_bits`` is how much of the digest the grouping uses beside the text.
    """
    rows = (docs.select(F.col("doc_id").cast("long").alias("_id"), text_key().alias("_key"),
                        F.coalesce(F.char_length("text"), F.lit(0)).alias("_length"),
                        F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_CLASS + "+", "")
                        .alias("_content"))
            .withColumn("_sha", F.unhex(F.sha2("_content", 256))))
    digest = F.substring(F.col("_sha"), 1, digest_bits // 8).alias("_digest")
    salted = (rows.select(digest, "_content", "_sha", "_id", "_length", "_key")
              .withColumn("_salt", F.spark_partition_id() % salts)
              .withColumn("_rank", _preference())
              .groupBy("_digest", "_content", "_salt")
              .agg(F.max_by("_id", "_rank").alias("_keep"), F.max("_rank").alias("_rank"),
                   F.count(F.lit(1)).alias("_n")))
    groups = (salted.groupBy("_digest", "_content")
              .agg(F.max_by("_keep", "_rank").alias("keep_id"), F.max("_rank").alias("_best"),
                   F.sum("_n").alias("group_size"))
              .select(F.unhex(F.sha2("_content", 256)).alias("_group"), "keep_id", "_best",
                      "group_size"))
    return (rows.withColumn("_rank", _preference()).select("_id", "_key", "_sha", "_rank")
            .join(groups, F.col("_sha") == F.col("_group"))
            .select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), "keep_id",
                    "group_size", (F.col("_rank") == F.col("_best")).alias("kept"),
                    F.lower(F.hex("_sha")).alias("text_sha256")))


def drop_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """``docs`` with one row left of every group of equal texts, all columns kept."""
    return apply_decisions(docs, mark_copies(docs, salts))
