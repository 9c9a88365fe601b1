"""Expressions and helpers shared by the text operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.operators.ordering import freeze

# Characters that separate words: space and the ASCII controls tab to carriage
# return.  ``bytes.split()`` in Python separates on exactly the same set.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds`` (null id: fold of '')."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit(""))) % folds


def word_count(text: str) -> Column:
    """Number of words in a text column; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text column, empty for null."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def running_total(group: list[str], order: list[Column], rows: DataFrame, amount: Column,
           name: str) -> DataFrame:
    """Add ``name``: the running total of ``amount`` before each row, per ``group``.

    ``rows`` must be frozen, so that partitions stay as they are.  Each
    (partition, group) piece is totalled on its own and starts where the
    earlier partitions of its group end, so a group holding a third of all
    rows is spread over many tasks.  The totals follow ``order`` if the
    partitions do; if they don't, rows are still numbered without gaps.
    """
    here = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("_part", F.spark_partition_id()).withColumn("_amount", amount)
    pieces = (placed.groupBy("_part", *group).agg(F.sum("_amount").alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
              .select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g{i}")
                                                   for i, g in enumerate(group)], "_start"))
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (placed.withColumn("_local", F.coalesce(F.sum("_amount").over(here), F.lit(0)))
            .join(pieces, same)
            .withColumn(name, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_part", "_amount", "_local", "_p", "_start",
                  *[f"_g{i}" for i in range(len(group))]))


def text_key(text: str = "text") -> Column:
    """A 64-bit key of a text; with the document id it names a row of a corpus."""
    return F.xxhash64(F.col(text))


def apply_decisions(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``decided`` keeps, with all their columns.

    ``decided`` has ``doc_id``, ``text_key`` and ``kept`` for every row of
    ``docs``.  Rows are matched on both keys, null ids included.  Of rows
    repeated whole, which no key can tell apart, one stays.
    """
    decided = freeze(decided.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                                    "kept"))
    keyed = docs.withColumn("_text_key", text_key())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    kept = keyed.join(decided.filter(~F.col("kept")), same, "left_anti")
    repeated = freeze(decided.filter("kept").groupBy("_id", "_key").count().filter("count > 1"))
    if repeated.isEmpty():
        return kept.drop("_text_key")
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return kept.join(repeated, same, "left_anti").unionByName(once).drop("_text_key")


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``key``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                   most: int, only: int | None = None) -> DataFrame:
    """(text, label) of about ``most`` labelled documents outside the held-out fold.

    ``only`` restricts them to one label value.  Texts are lists of UTF-8 bytes.
    """
    known = labels.filter(F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
    known = known if only is None else known.filter(F.col(label) == only)
    chosen = bounded_sample(known.select("doc_id", F.col(label).alias("label")), most)
    # The sample is bounded by ``most``, whatever the size of the corpus.
    return docs.select("doc_id", text_bytes("text").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "label")


def per_worker(spark: SparkSession, build: Callable) -> Callable:
    """A function that gives tasks what ``build`` returns, built once in each Python worker.

    It is kept inside a broadcast variable, which outlives the task, so the next
    task of the same worker finds a tokenizer loaded and its memory full.
    ``build`` travels whole: workers need no copy of this package.
    """
    held = spark.sparkContext.broadcast((cloudpickle.dumps(build), {}))

    def get():
        pickled, memory = held.value
        if not memory:
            memory["built"] = pickle.loads(pickled)()
        return memory["built"]

    return get


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key in turn, from batches sorted by ``keys`` that may cut a key in two."""
    held = []
    for b in batches:
        if not len(b):
            continue
        k = b[keys].to_numpy()
        starts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != k[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        for lo, hi in zip([0, *starts], starts):
            yield pd.concat([*held, b.iloc[lo:hi]], ignore_index=True)
            held = []
        held.append(b.iloc[starts[-1] if len(starts) else 0:])
    if held:
        yield pd.concat(held, ignore_index=True)
