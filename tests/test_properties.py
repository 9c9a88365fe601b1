"""Invariants under generated inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockyard.functions.batches import admit_run
from stockyard.functions.columns import (encode_measures, encode_notes, extract_inbound_ref,
                                         extract_pieces, extract_total_volume,
                                         extract_total_weight)
from stockyard.operators import ordering, tables

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _loop(stock, qty):
    out = []
    for q in qty:
        before = stock
        ok = stock >= q
        stock = stock - q if ok else stock
        out.append((ok, before, stock))
    return out, stock


@settings(max_examples=300, deadline=None)
@given(st.integers(-20, 300), st.lists(st.integers(1, 60), max_size=60))
def test_admission_runs_equal_the_sequential_rule(stock, qty):
    acc, before, after, final = admit_run(stock, np.array(qty, dtype=np.int64))
    want, want_final = _loop(stock, qty)
    assert list(zip(acc.tolist(), before.tolist(), after.tolist())) == want
    assert final == want_final


moves = st.lists(st.tuples(st.integers(0, 3), st.integers(-9, 9), st.integers(0, 5)),
                 min_size=1, max_size=80)


@SLOW
@given(moves, st.sampled_from([1, 3, 7]))
def test_running_balance_matches_a_loop_for_any_partitioning(spark, rows, parts):
    data = [(i, key, qty, t) for i, (key, qty, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, key long, qty int, t long")
    got = {r.id: (r.stock_after, r.floored_after) for r in
           ordering.running_balance(df, "key", ["t", "id"], "qty", partitions=parts).collect()}
    want = {}
    for key in {k for _, k, _, _ in data}:
        raw = floor = 0
        for i, _, q, _ in sorted((r for r in data if r[1] == key), key=lambda r: (r[3], r[0])):
            raw += q
            floor = max(0, floor + q)
            want[i] = (raw, floor)
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10**6)), min_size=1, max_size=60,
                unique_by=lambda r: r[1]), st.sampled_from([1, 4]))
def test_positions_are_dense_and_follow_the_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, id long")
    ranked = ordering.with_position(df, [F.col("g").desc(), F.col("id").asc()], partitions=parts)
    got = [(r.position, r.g, r.id) for r in ranked.collect()]
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(got) == [(i + 1, g, i_) for i, (g, i_) in enumerate(want)]


amount = st.one_of(st.none(), st.just(""), st.integers(0, 999).map(str),
                   st.decimals(0, 999, places=2).map(str))
free_text = st.one_of(st.none(), st.just(""), st.text("abc; ,", max_size=8))


@SLOW
@given(st.lists(st.tuples(free_text, amount, amount, amount, amount, amount,
                          st.one_of(st.none(), st.text("AB12-", min_size=1, max_size=6))),
                min_size=1, max_size=20))
def test_measures_and_reference_read_back_from_encoded_notes(spark, rows):
    df = spark.createDataFrame(
        rows, "notes string, pieces string, item_weight string, total_weight string, "
              "item_volume string, total_volume string, ref string")
    packed = df.select("*", encode_notes("notes", encode_measures(
        "pieces", "item_weight", "total_weight", "item_volume", "total_volume"), F.col("ref"))
        .alias("packed"))
    out = packed.select("*", extract_pieces("packed").alias("p"), extract_total_weight("packed").alias("w"),
                        extract_total_volume("packed").alias("v"), extract_inbound_ref("packed").alias("r"))
    for r in out.collect():
        assert r.p == (int(r.pieces.split(".")[0]) if r.pieces else None)
        assert r.w == (float(r.total_weight) if r.total_weight else None)
        assert r.v == (float(r.total_volume) if r.total_volume else None)
        assert r.r == (r.ref if r.ref else None)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 8), st.text("xy", max_size=2)), max_size=30),
       st.lists(st.integers(0, 8), max_size=5))
def test_insert_missing_is_idempotent(spark, rows, existing):
    target = spark.createDataFrame([(k, "old") for k in set(existing)], "k int, v string")
    new = spark.createDataFrame(rows, "k int, v string")
    added = tables.insert_missing(target, new, "k")
    assert added.count() == len({k for k, _ in rows} - set(existing))
    assert tables.insert_missing(target.unionByName(added), new, "k").count() == 0


def test_a_key_with_a_third_of_the_rows_is_split_over_partitions(spark):
    import random

    random.seed(7)
    # Made-up ledger: key 1 holds a third of 6000 movements.
    rows = [(i, 1 if i % 3 == 0 else 2 + i % 50, random.randint(-5, 9), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, key long, qty int, t long")
    spread = (ordering.freeze(df.repartitionByRange(8, F.col("key"), F.col("t"), F.col("id")))
              .withColumn("p", F.spark_partition_id()).filter("key = 1")
              .select("p").distinct().count())
    assert spread > 1
    got = {r.id: (r.stock_after, r.floored_after) for r in
           ordering.running_balance(df, "key", ["t", "id"], "qty", partitions=8).collect()}
    raw, floor = 0, 0
    for i, key, q, _ in rows:
        if key == 1:
            raw, floor = raw + q, max(0, floor + q)
            assert got[i] == (raw, floor)
