"""A prefix trie of conversations: which openings they share, and what sharing saves.

A conversation is laid out as rows of a fixed number of turn columns.  SQL's
ROLLUP over these columns groups conversations by their first turn, their first
two, and so on, which yields all nodes of the trie in one aggregation.  Longer
conversations go on in further rows, each keyed by the node at which the row
before it ends.

A node is named by a 128-bit digest of its path: the XOR of its turns' hashes,
each of which includes the turn's place.  Such digests of long paths are put
together from parts, so no task needs to see a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.common import running_total
from stockyard.operators.ordering import freeze

WIDTH = 8
# Rows of one conversation whose digests are put together in one go, and
# conversation ids that make one piece of a list.
_STRETCH = 4096
_PIECE = 1024


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place from 1, p, q, chars) of every turn.

    Turns are ordered by ``turn``, null first, then role and text.  ``p`` and
    ``q`` are two hashes of role and text, null ones being empty, and ``chars``
    counts the text's code points.  Rows without a conv_id belong to no
    conversation and are left out.
    """
    known = conversations.filter(F.col("conv_id").isNotNull())
    rows = known.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only the start of a text is compared between tasks; whole texts break ties within one.
    dealt = (rows.repartitionByRange(parts, *order, F.left("text", F.lit(64)))
             .sortWithinPartitions(*order, "text"))
    turns = freeze(dealt.select(
        "conv_id", F.monotonically_increasing_id().alias("_seq"),
        F.xxhash64("role", "text").alias("p"), F.xxhash64(F.lit(1), "role", "text").alias("q"),
        F.char_length("text").cast("long").alias("chars")))
    return (running_total(["conv_id"], [F.col("_seq")], turns, F.lit(1), "_before")
            .withColumn("place", F.col("_before") + 1).drop("_before", "_seq"))


def graft_openings(turns: DataFrame, opening_of: Column, turns_taken: Column) -> DataFrame:
    """Replace the first turns of each conversation by those of another.

    Both expressions are over ``conv_id``: whose opening a conversation gets, and
    how many turns it has.  If that conversation is absent or shorter, there are
    fewer turns.  Conversations left without turns keep a row with place 0.
    """
    heads = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_turns")).select(
        "conv_id", "_turns", opening_of.alias("_from"), turns_taken.alias("_taken"))
    heads = freeze(heads)
    longest = heads.agg(F.max("_taken")).first()[0] or 0
    donors = heads.select(F.col("conv_id").alias("_id"), F.col("_turns").alias("_has"))
    heads = heads.join(donors, F.col("_from") == F.col("_id"), "left").select(
        "conv_id", "_from", "_taken",
        F.least("_taken", F.coalesce("_has", F.lit(0))).cast("long").alias("_got"))
    opening = turns.filter(F.col("place") <= longest).withColumnRenamed("conv_id", "_id")
    grafted = heads.join(opening, (F.col("_from") == F.col("_id"))
                         & (F.col("place") <= F.col("_taken")))
    own = turns.join(heads, "conv_id").filter(F.col("place") > F.col("_taken")).withColumn(
        "place", F.col("place") - F.col("_taken") + F.col("_got"))
    columns = ["conv_id", "place", "p", "q", "chars"]
    none = heads.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in columns[1:]])
    return grafted.select(*columns).unionByName(own.select(*columns)).unionByName(none)


def _xor(columns: list[Column]) -> Column:
    return reduce(Column.bitwiseXOR, [F.coalesce(c, F.lit(0).cast("long")) for c in columns])


def turn_columns(turns: DataFrame, width: int = WIDTH) -> DataFrame:
    """Lay conversations out as rows of ``width`` turns: t0, t1, ...

    ``row`` counts a conversation's rows from 0, and ``key_p`` and ``key_q`` name
    the node at which the row before ends.
    """
    at = F.greatest(F.col("place") - 1, F.lit(0))
    turn = F.struct(F.xxhash64("place", "p", "q").alias("p"),
                    F.xxhash64(F.lit(1), "place", "p", "q").alias("q"), "chars")
    placed = turns.select("conv_id", F.floor(at / width).alias("row"), (at % width).alias("_at"),
                          F.when(F.col("place") > 0, turn).alias("_turn"))
    laid = placed.groupBy("conv_id", "row").agg(*[
        F.first(F.when(F.col("_at") == i, F.col("_turn")), ignorenulls=True).alias(f"t{i}")
        for i in range(width)])
    laid = freeze(laid.withColumn("_stretch", F.floor(F.col("row") / _STRETCH)))
    names = [f"t{i}" for i in range(width)]
    sides = {s: _xor([F.col(f"{t}.{s}") for t in names]) for s in "pq"}

    def before(columns: dict[str, Column], *keys: str) -> list[Column]:
        w = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
            Window.unboundedPreceding, -1)
        return [F.coalesce(F.bit_xor(c).over(w), F.lit(0).cast("long")).alias(f"_{s}")
                for s, c in columns.items()]

    totals = laid.groupBy("conv_id", "_stretch").agg(*[F.bit_xor(c).alias(s) for s, c in sides.items()])
    starts = totals.select("conv_id", "_stretch", *before(
        {"from_p": F.col("p"), "from_q": F.col("q")}, "conv_id", "_stretch"))
    return (laid.select("*", *before(sides, "conv_id", "_stretch", "row"))
            .join(starts, ["conv_id", "_stretch"])
            .select("conv_id", "row", F.col("_p").bitwiseXOR(F.col("_from_p")).alias("key_p"),
                    F.col("_q").bitwiseXOR(F.col("_from_q")).alias("key_q"), *names))


def roll_up(laid: DataFrame, width: int, aggregates: str) -> DataFrame:
    """Aggregate the conversations below every node of the trie in one ROLLUP.

    Columns: depth, p, q (the node's name), up_p, up_q (its parent's), chars (of
    its last text) and ``aggregates``.
    """
    names = [f"t{i}" for i in range(width)]
    grouped = laid.sparkSession.sql(
        f"SELECT row, key_p, key_q, {', '.join(names)}, {aggregates}, "
        f"{width} - bit_count(grouping_id()) AS level "
        f"FROM {{laid}} GROUP BY row, key_p, key_q, ROLLUP({', '.join(names)})", laid=laid)
    last = F.coalesce(*[F.col(t) for t in reversed(names)])
    # Beyond a conversation's end, and before a row's first turn, there is no new node.
    ends_here = F.get(F.array(*[F.col(t).isNotNull() for t in names]), F.col("level") - 1)
    is_node = F.when(F.col("level") == 0, F.col("row") == 0).otherwise(ends_here)
    nodes = grouped.filter(is_node).withColumn("_last", last)
    for s in "pq":
        nodes = nodes.withColumn(s, _xor([F.col(f"key_{s}"), *[F.col(f"{t}.{s}") for t in names]]))
        nodes = nodes.withColumn(f"up_{s}", _xor([F.col(s), F.col(f"_last.{s}")]))
    return (nodes.withColumn("depth", F.col("row") * width + F.col("level"))
            .withColumn("chars", F.coalesce("_last.chars", F.lit(0).cast("long")))
            .drop("row", "key_p", "key_q", "level", "_last", *names))


def _list_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name, digest = None, None
    for b in batches:
        done = []
        for p, q, ids in zip(b["p"], b["q"], b["ids"]):
            if name == (p, q):
                digest.update(b"," + ids.encode())
                continue
            if name:
                done.append((*name, digest.hexdigest()))
            name, digest = (p, q), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["p", "q", "ends_sha256"])
    if name:
        yield pd.DataFrame([(*name, digest.hexdigest())], columns=["p", "q", "ends_sha256"])


def ends_digests(laid: DataFrame, width: int) -> DataFrame:
    """(p, q, ends_sha256): SHA-256 of the ascending, comma-joined ids that end at a node.

    Ids are first joined in pieces by many tasks, however many conversations
    are alike; one task then only passes a node's pieces through the digest.
    """
    names = [f"t{i}" for i in range(width)]
    final = laid.groupBy("conv_id").agg(F.max_by(F.struct(*[
        _xor([F.col(f"key_{s}"), *[F.col(f"{t}.{s}") for t in names]]).alias(s) for s in "pq"]),
        "row").alias("_end")).select("conv_id", "_end.p", "_end.q")
    order = [F.col("p"), F.col("q"), F.col("conv_id")]
    parts = int(laid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = freeze(final.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    number = running_total(["p", "q"], [F.col("conv_id")], ranged, F.lit(1), "_number")
    pieces = number.withColumn("piece", F.floor(F.col("_number") / _PIECE))
    joined = pieces.groupBy("p", "q", "piece").agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (joined.repartition("p", "q").sortWithinPartitions("p", "q", "piece")
            .select("p", "q", "ids").mapInPandas(_list_digests, "p long, q long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` has conv_id, place (from 1; 0 for a conversation without turns), p,
    q and chars, as ``graft_openings`` returns them.  Columns: conv_id (the
    smallest with this opening), depth (turns in it), parent_conv_id (null for
    the root), n_convs, n_children, n_leaves, saved_tokens and ends_sha256.  The
    last three cover the node's subtree: nodes without children, code points
    that need not be stored again, and a digest of the conversations that end at
    the node.  Without conversations there are no nodes, not even a root.
    """
    laid = freeze(turn_columns(turns, width))
    nodes = freeze(roll_up(laid, width, "count(*) AS n_convs, min(conv_id) AS conv_id"))
    children = nodes.filter("depth > 0").groupBy(F.col("up_p").alias("p"), F.col("up_q").alias("q")
                                                 ).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = freeze(nodes.join(children, ["p", "q"], "left").fillna(0, ["n_children"])
                   .withColumn("_saved", (F.col("n_convs") - 1) * F.col("chars"))
                   .withColumn("_stretch", F.floor(F.col("depth") / _STRETCH)))
    # Every node counts for the smallest conversation that holds it.  A subtree's
    # total is then a sum over its conversations, less what the smallest of
    # them counts above the subtree.
    saved = F.sum("_saved").alias("saved")
    owned = nodes.groupBy("conv_id").agg(saved, F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = roll_up(laid.join(owned.filter("saved > 0 OR leaves > 0"), "conv_id"), width,
                    "sum(saved) AS saved, sum(leaves) AS n_leaves").select(
        "p", "q", "saved", "n_leaves")
    above = Window.partitionBy("conv_id", "_stretch").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = nodes.groupBy("conv_id", "_stretch").agg(saved).select(
        "conv_id", "_stretch", F.coalesce(F.sum("saved").over(earlier), F.lit(0)).alias("_start"))
    counted = (nodes.withColumn("_above", F.coalesce(F.sum("_saved").over(above), F.lit(0)))
               .join(starts, ["conv_id", "_stretch"])
               .withColumn("_above", F.col("_above") + F.col("_start")))
    parents = nodes.filter("n_children > 0").select(
        F.col("p").alias("up_p"), F.col("q").alias("up_q"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (counted.join(below, ["p", "q"]).join(ends_digests(laid, width), ["p", "q"], "left")
            .withColumn("_up", F.when(F.col("depth") > 0, F.col("up_p")))
            .drop("up_p").withColumnRenamed("_up", "up_p").join(parents, ["up_p", "up_q"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved") - F.col("_above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
