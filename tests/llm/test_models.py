"""Classifiers on held-out rows, the language model and vector search against plain versions."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockyard.llm import language_model, toxicity
from stockyard.llm.language_model import score_texts
from stockyard.llm.languages import identify_languages
from stockyard.llm.quality import score_quality
from stockyard.llm.toxicity import drop_toxic, score_toxicity
from stockyard.llm.vector_search import top_inner_products

ODD = [None, "", " \n", "12 34 !?", "x" * 3_000_000, "中文 рус"]
DOCS = "doc_id long, text string, lang string, score string, quality string, toxicity string"
SYLLABLES = {"aa": "ka lo mi ru ta no".split(), "bb": "sch ein ver ung kt pf".split()}


def made_up_words(pick, lang, n):
    return ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: some shout or repeat themselves (bad), some hold a made-up insult (toxic)."""
    pick, rows, labels = random.Random(4), [], []
    for i in range(600):
        lang = "ab"[i % 2] * 2
        words, good, toxic = made_up_words(pick, lang, 60), i % 5 != 0, i % 7 == 0
        if toxic:
            words[pick.randrange(60)] = "gnorf" + pick.choice(["", "el", "ig", "s"])
        text = " ".join(words) + "."
        rows.append((i, text if good else text.upper().replace(" ", "!! "), lang, "", "", ""))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000 + i, t, None, "", "", "") for i, t in enumerate(ODD)] + [(None, "ka lo", None, "", "", "")]
    return (spark.createDataFrame(rows, DOCS).repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def held_out(df, folds, fold):
    return df.filter(F.crc32(F.col("doc_id").cast("string")) % folds == fold)


def test_languages(corpus):
    docs, _ = corpus
    out = identify_languages(docs)
    assert out.count() == docs.count()
    found = held_out(out, 3, 1).filter("lang IS NOT NULL")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    odd = {r["doc_id"]: r["lang_pred"] for r in out.filter("doc_id >= 1000").collect()}
    assert [odd[1000 + i] for i in range(4)] == ["und"] * 4
    assert out.filter("lang_score NOT BETWEEN 0 AND 1 OR lang_score IS NULL").count() == 0


def test_spans_of_mixed_text(spark, corpus):
    docs, _ = corpus
    pick = random.Random(9)
    text = " ".join(made_up_words(pick, "aa", 30) + made_up_words(pick, "bb", 20))
    mixed = spark.createDataFrame([(5000, text, None, "", "", "")], DOCS)
    spans = identify_languages(docs.union(mixed)).filter("doc_id = 5000").first()["lang_spans"]
    assert [s["lang"] for s in spans] == ["aa", "bb"]
    assert abs(spans[0]["words"] - 30) <= 2


def test_quality(corpus):
    docs, labels = corpus
    out = score_quality(docs, labels)
    assert out.filter("quality BETWEEN 0 AND 1").count() == docs.count()
    found = held_out(out.drop("toxicity").join(labels.withColumnRenamed("quality", "good"), "doc_id"), 3, 1)
    assert found.filter("(quality >= 0.5) = (good = 1)").count() >= 0.95 * found.count()


def test_toxicity(corpus):
    docs, labels = corpus
    out = score_toxicity(docs, labels)
    assert out.filter("toxicity BETWEEN 0 AND 1").count() == docs.count()
    found = held_out(out.join(labels.select("doc_id", "toxic"), "doc_id"), 4, 2)
    assert found.filter("(toxicity >= 0.3) = (toxic = 1)").count() >= 0.95 * found.count()


def test_spaced_and_dotted_insults_are_toxic(spark, corpus):
    docs, labels = corpus
    odd = ["ka lo g n o r f mi", "ka g.n.o.r.f lo", "ka lo mi ru"]
    more = spark.createDataFrame([(7000 + i, t, "aa", "", "", "") for i, t in enumerate(odd)], DOCS)
    left = drop_toxic(docs.union(more), labels)
    assert left.columns == docs.columns
    assert [r["doc_id"] for r in left.filter("doc_id >= 7000").collect()] == [7002]


@pytest.mark.parametrize("alike", [[], "gn rf bl mt sk uz".split()])
def test_insults_with_an_inserted_letter_are_toxic(alike):
    # Made-up insults among made-up words, some of which share letters with them.
    pick, syllables, insults = random.Random(6), SYLLABLES["aa"] + alike, ["gnorf", "blimt", "skaduz"]
    texts = [["".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(60)]
             for _ in range(800)]
    for words in texts[:600:7]:
        words[pick.randrange(60)] = pick.choice(insults)
    texts = [" ".join(words).encode() for words in texts]
    model = toxicity.fit(texts[:600], np.arange(600) % 7 == 0)
    assert (model.score(texts[600:]) >= 0.3).mean() <= 0.02
    for word in insults:
        altered = [f"{word[:at]}{c}{word[at:]}".encode() for at in range(1, len(word)) for c in "bjqwxz"]
        assert (model.score(altered) >= 0.3).mean() >= 0.9


def test_models_without_labels_or_rows(spark, corpus):
    docs, labels = corpus
    for d, known in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        assert score_quality(d, known).count() == score_toxicity(d, known).count() == d.count()
    assert identify_languages(docs.limit(0)).count() == 0
    assert identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()
    assert score_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [2.0 ** -20, 0.05])  # with the second, most words are rare
def test_language_model(corpus, monkeypatch, share):
    monkeypatch.setattr(language_model, "COMMON_WORD", share)
    docs, _ = corpus
    texts = {r["doc_id"]: (r["text"] or "").lower().encode().split() for r in docs.collect()}
    out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    count = Counter(w for i, ws in texts.items() if not out(i) for w in [*ws, None])
    total, kinds = sum(count.values()), len(count)
    better = []
    for r in score_texts(docs).collect():
        tokens = [*texts[r["doc_id"]], None]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(count[w] > 0 for w in tokens))
        assert (r["train_tokens"], r["held_out"]) == (total, out(r["doc_id"]))
        assert r["score"] < 0
        if r["held_out"]:
            better.append(r["score"] > base)
    assert np.mean(better) > 0.8


def test_byte_probabilities_sum_to_one(spark):
    text = b"the cat sat on the mat and the rat sat too " * 30
    key, n = np.unique(language_model._grams([text])[0], return_counts=True)
    count = dict(zip(key.tolist(), n.tolist()))
    contexts = (b"the c", b"zzzzz", b"n the")
    every = {c: [int.from_bytes(c + bytes([b]), "big") for b in range(256)] for c in contexts}
    rows = {k: 0 for keys in every.values() for k in keys} | count
    found = language_model.byte_scores(spark.createDataFrame(list(rows.items()), "key long, n long"))
    log = {r["key"]: r["log"] for r in found.collect()}
    assert len(log) == len(rows)
    for keys in every.values():
        assert sum(10 ** log[k] for k in keys) == pytest.approx(1)


def plain_byte_score(grams, key):
    """log10 probability of one byte after its context, by the definition of the weighted tree."""
    depth = language_model.DEPTH

    def seen(length, bit):
        """Bits that follow the context's last bytes and the bits before, by older bytes."""
        same = (1 << 8 * length) - 1
        return [(k, n) for k, n in grams.items() if (k >> 8) & same == (key >> 8) & same
                and (k & 255) >> 8 - bit == (key & 255) >> 8 - bit]

    def own(rows, bit):
        ones = sum(n for k, n in rows if k >> 7 - bit & 1)
        zeros = sum(n for k, n in rows) - ones
        log = math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1)
        return log - math.log(math.pi), zeros, ones

    def total(rows, length, bit):
        if length == depth:
            return own(rows, bit)[0]
        longer = {}
        for k, n in rows:
            longer.setdefault(k >> 8 * (length + 1) & 255, []).append((k, n))
        rest = sum(total(r, length + 1, bit) for r in longer.values())
        return math.log((math.exp(own(rows, bit)[0]) + math.exp(rest)) / 2)

    log = 0
    for bit in range(8):
        p, mixed, left = .5, 0, 1
        for length in range(depth + 1):
            rows = seen(length, bit)
            estimate, zeros, ones = own(rows, bit)
            if zeros + ones:
                here, weight = (ones + .5) / (zeros + ones + 1), math.exp(
                    estimate - total(rows, length, bit)) / 2
                p = mixed + left * here
                mixed, left = mixed + left * weight * here, left * (1 - weight)
        log += math.log10(p if key >> 7 - bit & 1 else 1 - p)
    return log


def test_byte_scores_match_the_plain_tree(spark):
    keys, n = np.unique(language_model._grams([b"abracadabra", b"a cab", b""])[0], return_counts=True)
    grams = {int(k): int(c) for k, c in zip(keys, n)}
    grams |= {int(k): 0 for k in language_model._grams([b"cadabrx", b"\xff"])[0] if int(k) not in grams}
    found = language_model.byte_scores(spark.createDataFrame(list(grams.items()), "key long, n long"))
    assert {r["key"]: r["log"] for r in found.collect()} == pytest.approx(
        {k: plain_byte_score(grams, k) for k in grams}, abs=1e-6)


def test_subtrees_are_weighed_whole(monkeypatch):
    keys, n = np.unique(language_model._grams([b"the cat sat on the mat, the bat too"])[0], return_counts=True)
    keys = keys.astype(np.int64)
    rows = pd.DataFrame({"key": keys, "n": n, "_shared": keys >> 8 & (1 << 24) - 1})
    rows = rows.sort_values("_shared", ignore_index=True)

    def weighed(batches):
        out = pd.concat(language_model._whole_subtrees(iter(batches)))
        return out.sort_values(["top", "key"], ignore_index=True)

    whole = weighed([rows])
    monkeypatch.setattr(language_model, "_SUBTREE_ROWS", 2)
    pd.testing.assert_frame_equal(weighed([rows.iloc[i:i + 1] for i in range(len(rows))]), whole)


def test_contexts_seen_once_are_learned(spark):
    # Made-up passages beside a long text: the first is in one training text, the second in none.
    texts = {8001: "kalo miru tano " * 200_000, 8000: "qzjvw~kqxjz", 8007: "qzjvw~kqxjz",
             8025: "qxvzj~jkzwq"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(docs).collect()}
    assert [found[i]["held_out"] for i in texts] == [False, False, True, True]
    assert found[8007]["score"] > found[8025]["score"] + 10


@pytest.mark.parametrize("share", [0.001, 2.0])  # with the second, every byte is joined
def test_scores_do_not_depend_on_what_is_sent(corpus, monkeypatch, share):
    docs = corpus[0].filter("doc_id < 200 OR doc_id IN (1000, 1001, 1003, 1005)")
    want = {r["doc_id"]: r["score"] for r in score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "COMMON_BYTE", share)
    assert {r["doc_id"]: r["score"] for r in score_texts(docs).collect()} == pytest.approx(want)


def test_top_inner_products(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 8)) * rng.choice([0.2, 1, 3], (900, 1))
    x[100:200] = x[0]  # ties
    rows = [(i, [float(v) for v in np.float32(x[i])]) for i in range(900)]
    odd = [(2000, None), (2010, []), (2020, [1.0, None] * 4), (2030, [float("nan")] * 8),
           (2040, [float("inf")] * 8), (2050, [1.0, 2.0]), (None, [1.0] * 8)]
    got = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"),
                             F.col("vec_id") % 10 == 0, k=10, query_rows=40, data_rows=300).collect()
    v = np.floor(np.float32(x).astype(float) * 1024).astype(int)
    want = set()
    for q in range(0, 900, 10):
        scores = sorted((-int(v[q] @ v[i]), i) for i in range(900) if i != q)[:10]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in got} == want


def test_quotation_marks_are_no_script(spark):
    # Made-up sentences; curly quotes begin with the same byte as letters of other scripts.
    said = [("en", "the cat and the dog went to the house with the others"),
            ("fr", "le chat et le chien sont dans la maison avec les autres"),
            ("hi", "बिल्ली और कुत्ता घर में थे और वे सो रहे थे")]
    known = [(i, text, lang) for i, (lang, text) in enumerate(said * 40)]
    asked = [(1000, "“the” “cat” “went” “to” “the” “house”", None), (1001, "the cat «went» to “the” house…", None)]
    docs = spark.createDataFrame(known + asked, "doc_id long, text string, lang string")
    for r in identify_languages(docs).filter("doc_id >= 1000").collect():
        assert (r["lang_pred"], len(r["lang_spans"])) == ("en", 1)
