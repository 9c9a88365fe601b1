"""Mixing, packing and sharding: budgets, round trips and limits."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stockyard.llm.mixing import mix_documents, mix_plan
from stockyard.llm.packing import (WordTokenizer, join_sequences, pack, pack_with_ids,
                                   plan_sequences, token_pieces)
from stockyard.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, source string, length int, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  two  spaces \n\n and\tlines \n", "x  y   z", "a<|endoftext|> b  <|endoftext|>",
       "it's we'll  's", "été 中文 \x1c \x85 end ", "word " * 3000, "trailing  ", " \n x"]


def rows():
    made = [(i, " ".join(["word"] * (i * 37 % 50 + 1)), f"s{i % 3 if i % 5 else 0}") for i in range(200)]
    return [*made, *((300 + i, t, None) for i, t in enumerate(ODD)), (300, None, None), (None, "a b", "s1")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in rows()], SCHEMA).repartition(4)


def brute_targets(sizes, weights=(1, 2, 3)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: 3 * sizes[s] for s, t in share.items() if t > 3 * sizes[s]}
        if not above:
            return full | share
        full |= above


def test_sources_give_their_targets(docs):
    sizes = defaultdict(int)
    for _, t, s in rows():
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    want, taken = brute_targets(sizes), defaultdict(int)
    got = mix_plan(docs).collect()
    assert len(got) == len(rows())
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1
    again = mix_plan(docs.repartition(3)).select("doc_id", "taken")
    assert sorted(again.collect(), key=str) == sorted(((r["doc_id"], r["taken"]) for r in got), key=str)


def test_mixed_rows_repeat_whole_documents(docs):
    out = mix_documents(docs)
    assert out.columns == docs.columns
    plan = {r["doc_id"]: r for r in mix_plan(docs, whole=True).collect()}
    seen = defaultdict(int)
    for r in out.collect():
        seen[r["doc_id"]] += 1
    for i, r in plan.items():
        if r["size"] and i is not None:
            assert seen[i] == r["copies"]


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mix_plan(none).count() == mix_documents(none).count() == 0
    assert pack(token_pieces(none, TOKENIZER)).count() == 0
    assert assign_shards(none, 100).count() == 0


def test_words_give_the_ids_of_whole_texts():
    known = WordTokenizer(TOKENIZER)
    texts = [t for t in ODD if t is not None]
    want = [e.ids for e in known.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in known.encode_all(texts)] == want


def test_known_words_need_no_new_encoding():
    known = WordTokenizer(TOKENIZER)
    known.encode_all(["Some words, été", "a b."])

    class Model:
        def tokenize(self, text):
            raise AssertionError(f"{text} was encoded again")

    known.later.model = known.later.tokenizer = Model()
    # Each word was seen before, though beside other signs.
    text = "Some été, words. b,"
    want = known.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(known.encode_all([text])[0], "<u4").tolist() == want


def test_cut_words_give_the_ids_of_whole_texts():
    known = WordTokenizer(TOKENIZER)
    known.later.half = known.first.half = 50  # words are forgotten and found again
    # Made up for the test: letters, signs and white space in every order.
    signs = ["a", "Zu", "é", "ɏ", "ɐ", "×", "日本", "1", "²", "'", "'s", "'re,", ",", "_", "<", "\n", "\n\n",
             "\r\n", "\t", " ", "  ", "\x1c", "\x85", "\xa0", "\u3000", "\u0301", "😀"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(5000)]
    want = [e.ids for e in known.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in known.encode_all(texts)] == want


def test_sequences_hold_every_token_once(docs):
    pieces = token_pieces(docs, TOKENIZER, 64, with_ids=True)
    packed = pack(pieces, 64).collect()
    encode = WordTokenizer(TOKENIZER).tokenizer.encode
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.array(r["ids"], "<u4")
        assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        by_doc[r["doc_id"], r["text_key"]].append((r["start"], r["piece"], r["length"], r["ids"]))
    texts = {i: t for i, t, _ in rows()}
    for (i, _), parts in by_doc.items():
        parts.sort()
        want = encode(texts[i] or "", add_special_tokens=False).ids + [2]
        if i != 300:  # this row is there twice
            assert [x for p in parts for x in p[3]] == want
            assert all(p[2] == 64 for p in parts[1:])
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    tokens = sum(r["length"] for r in packed)
    assert len(by_sequence) <= tokens / 64 * 1.03 + 1


def test_sequences_are_joined_in_order(docs):
    packed = pack(token_pieces(docs, TOKENIZER, 64, with_ids=True), 64)
    total = sum(r["length"] for r in packed.select("length").collect())
    assert sum(len(r["ids"]) for r in join_sequences(packed).collect()) == total


def test_plans_use_every_piece():
    counts = {700: 3, 324: 2, 300: 5, 24: 4, 1024: 2, 1: 1}
    used = defaultdict(int)
    for size, first, last, *_ in plan_sequences(counts, 1024):
        assert first == used[size]
        used[size] = last + 1
    assert used == counts


def test_shards_fit_their_limit(docs, spark, scratch):
    limit = 400
    same = spark.createDataFrame([(7, "same row", "s", 1, "x")] * 300, SCHEMA)
    got = assign_shards(docs.union(same), limit).collect()
    assert len(got) == len(rows()) + 300
    size, count = defaultdict(int), defaultdict(int)
    for r in got:
        size[r["shard"]] += r["text_bytes"]
        count[r["shard"]] += 1
    for r in got:
        assert (r["shard_bytes"], r["shard_rows"]) == (size[r["shard"]], count[r["shard"]])
        assert r["shard_bytes"] <= limit or r["shard_rows"] == 1
    names = {r["shard"].split(".")[0] for r in got}
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    write_shards(docs, f"{scratch}/shards", limit)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows())


def test_repeated_rows_are_written_once(spark, scratch):
    docs = spark.createDataFrame([(1, "one and the same text")] * 300, "doc_id long, text string")
    write_shards(docs, f"{scratch}/shards", 400)
    assert spark.read.parquet(f"{scratch}/shards").count() == 300


def test_placed_pieces_carry_their_ids(spark):
    docs = spark.createDataFrame([(i, "some words " * i) for i in (3, 3, 40, 700)], "doc_id long, text string")
    placed = pack_with_ids(docs, TOKENIZER, 256).collect()
    assert all(len(r["ids"]) == r["length"] for r in placed)
    alone = token_pieces(docs, TOKENIZER, 256, with_ids=True).collect()
    key = lambda r: (r["doc_id"], r["piece"], r["ids"])
    assert sorted(map(key, placed)) == sorted(map(key, alone))
