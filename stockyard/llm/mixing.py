"""Mixing of sources to target weights, in whole corpus passes.

Documents get hash-random keys and are range-sorted by them within their
source; running word totals, summed per partition and stitched, then tell
which documents lie within the source's budget.  A source whose budget is
larger than its text is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import running_total, text_key, word_count
from stockyard.operators.ordering import freeze, with_position


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size): words each source should give.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them.  A target stops at ``most_epochs`` times its
    source's size; the excess goes to the others by weight until none is above.
    """
    ranked = with_position(sizes, [F.col("source").asc_nulls_last()], "_rank")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")
    ranked = freeze(ranked.withColumn("_weight", F.array(*map(F.lit, weights))[turn].cast("double")))
    cap = F.col("source_size") * most_epochs
    share = 0.0
    while True:
        # Sources above their cap at this share give their excess to the rest.
        full = F.col("_weight") * share >= cap
        left = ranked.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, cap)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0))).first()
        new = (left[0] - left[1]) / left[2] if left[2] else share
        if new <= share:
            break
        share = new
    return ranked.withColumn("target", F.least(F.col("_weight") * share, cap.cast("double"))).drop(
        "_rank", "_weight")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3,
             seed: int = 7, whole: bool = False) -> DataFrame:
    """What the mix takes of every document.

    Columns: doc_id, text_key, source, size (words; null text has none),
    source_size, target, copies (times the document is taken whole) and taken
    (words taken, repeats counted).  Each source gives its target to the word:
    the document in which the budget ends gives its first words only.  With
    ``whole``, that document is taken if more than half of it is within the
    budget, and left otherwise.  The order depends on the ids, texts and
    ``seed`` alone, so reruns agree.
    """
    rows = freeze(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              text_key().alias("text_key"), "source",
                              word_count("text").alias("size"))
                  .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text_key")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, most_epochs).withColumnRenamed("source", "_source")
    order = [F.col("_key"), F.col("doc_id"), F.col("text_key")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = freeze(rows.repartitionByRange(parts, "source", *order))
    placed = running_total(["source"], order, sorted_rows, F.col("size"), "_before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("_epochs") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("_before")))
    out = (placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
           .withColumn("_epochs", epochs.cast("long")).withColumn("_part", part))
    more = F.col("_part") * 2 > F.col("size") if whole else (
        (F.col("_part") == F.col("size")) & (F.col("size") > 0))
    copies = F.col("_epochs") + more.cast("long")
    taken = copies * F.col("size") if whole else (
        F.col("_epochs") * F.col("size") + F.col("_part"))
    return out.select("doc_id", "text_key", "source", "size", "source_size", "target",
                      copies.alias("copies"), taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it whole.

    Documents without words weigh nothing and stay, once for each epoch of their
    source and at least once.
    """
    plan = mix_plan(docs, weights, most_epochs, seed, whole=True)
    copies = F.when(F.col("size") == 0, F.greatest(F.lit(1), "copies")).otherwise(F.col("copies"))
    # Rows repeated whole share a key; each takes the count of one of them.
    counts = (plan.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
              .agg(F.max(copies).alias("_copies")).filter("_copies > 0"))
    return (docs.join(counts, F.col("doc_id").eqNullSafe(F.col("_id"))
                      & (text_key() == F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .drop("_id", "_key", "_copies", "_copy"))
