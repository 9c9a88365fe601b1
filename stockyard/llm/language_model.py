"""Scoring of texts by a context-tree weighting model over bytes, beside a word baseline.

A text is its lower-cased words, single-spaced, and an end byte.  Each byte is
eight binary decisions, and every context of up to ``DEPTH`` earlier bytes
keeps zeros and ones seen at each decision.  Context-tree weighting mixes the
Krichevsky-Trofimov estimates of all context lengths by how well each explains
the training texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.common import fold, per_worker, text_bytes, text_key
from stockyard.operators.ordering import stored

DEPTH = 5
END = b"\n"
# Bytes with their contexts and words that are rarer than this share of all
# bytes or training tokens are not sent to every worker, which bounds what is
# sent at any size.  Texts that have them are joined to their scores instead.
COMMON_BYTE = 2.0 ** -23
COMMON_WORD = 2.0 ** -20
# Context bytes that all bytes weighed together have in common.
SHARED = 3
_SUBTREE_ROWS = 200_000
_STEP = 1 << 20
_WORD, _GRAM, _HELD_OUT_GRAM = 0, 1, 2
_HELD_OUT = np.uint64(1 << 63)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` bytes before it (oldest highest), and where each text starts.

    Before a text stand end bytes.
    """
    pad = END * DEPTH
    joined = b"".join([pad + t + END for t in texts]) + bytes(8)
    # Eight bytes from every place on, read as one number.
    windows = np.ndarray(len(joined) - 8, ">u8", joined, strides=(1,))
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes + DEPTH)
    gram = np.concatenate([windows[end - DEPTH - n:end - DEPTH] for end, n in zip(ends, sizes)])
    return gram.astype(np.uint64) >> np.uint64(8 * (7 - DEPTH)), np.cumsum(sizes) - sizes


def _batches(texts) -> Iterator[tuple[int, list[list[bytes]]]]:
    """(first text's number, words of texts) for about ``_STEP`` bytes at a time."""
    held, size, first = [], 0, 0
    for i, t in enumerate(texts):
        held.append(t.lower().split())
        size += len(t)
        if size >= _STEP:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def count_corpus(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word and each byte with its context occur in ``text``.

    Texts that are ``held_out`` have their bytes counted apart and their words not at all.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        keys, counts, held = [], [], 0

        def merged():
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            return key, np.bincount(at, np.concatenate(counts)).astype(np.int64)

        for texts, held_out in ((frame["text"][frame["held_out"] == h], h)
                                for frame in frames for h in (False, True)):
            for _, part in _batches(texts):
                for w in () if held_out else part:
                    words.update(w)
                key, n = np.unique(_grams([b" ".join(w) for w in part])[0], return_counts=True)
                keys.append(key | _HELD_OUT if held_out else key)
                counts.append(n)
                held += len(key)
                if held > 4_000_000 or len(words) > 2_000_000:  # pass on what is counted so far
                    yield rows(words, *merged())
                    words, keys, counts, held = Counter(), [], [], 0
        if keys:
            yield rows(words, *merged())

    def rows(words, key, n):
        hashed = np.fromiter(map(_hash, words), np.int64, len(words))
        kind = np.where(key & _HELD_OUT, _HELD_OUT_GRAM, _GRAM)
        return pd.DataFrame({"kind": np.r_[np.full(len(words), _WORD), kind],
                             "key": np.r_[hashed, (key & ~_HELD_OUT).astype(np.int64)],
                             "n": np.r_[np.fromiter(words.values(), np.int64, len(words)), n]})

    return (texts.select("text", "held_out").mapInPandas(run, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _log_gamma(x, log):
    """Log of the gamma function from 0.5 up, by Stirling's series from 7.5 up.

    Takes a column with Spark's logarithm or an array with numpy's.
    """
    product = x
    for i in range(1, 7):
        product = product * (x + i)
    y = x + 7
    series = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - 1 / (1680 * y ** 7)
    return (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + series - log(product)


def _own(zeros, ones, log=F.log):
    """Log of the Krichevsky-Trofimov probability of a node's zeros and ones."""
    return (_log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log)
            - _log_gamma(zeros + ones + 1, log) - math.log(math.pi))


def _weigh_subtrees(grams: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Weigh all contexts of ``SHARED`` and more bytes of whole subtrees.

    Yields each byte with eight ``v`` values, what these contexts predict for
    its bits (-1 if they were never seen), and then the subtrees' top nodes
    with their zeros, ones and log probability.
    """
    key, n = grams["key"].to_numpy(np.int64), grams["n"].to_numpy(np.float64)
    byte, context = key & 255, np.zeros(len(key), np.int64)
    for back in range(1, DEPTH + 1):  # the last byte highest, so that longer contexts follow shorter ones
        context = context << 8 | key >> 8 * back & 255
    predicted, tops = np.empty((8, len(key))), []
    for bit in range(8):
        prefix, one = 1 << bit | byte >> 8 - bit, byte >> 7 - bit & 1
        node = prefix << 8 * DEPTH | context
        order = np.argsort(node)
        node, ones, zeros = node[order], (n * one)[order], (n * (1 - one))[order]
        first, total, levels = order, None, []
        for length in range(DEPTH, SHARED - 1, -1):
            name = node >> 8 * (DEPTH - length)
            starts = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
            members = np.diff(np.r_[starts, len(name)])
            node, first = node[starts], first[starts]
            zeros, ones = np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
            own = _own(zeros, ones, np.log)
            total = own if total is None else (
                np.logaddexp(own, np.add.reduceat(total, starts)) - math.log(2))
            levels.append((members, zeros + ones, (ones + 0.5) / (zeros + ones + 1),
                           np.exp(own - math.log(2) - total)))
        tops.append(pd.DataFrame({"key": key[first] & (1 << 8 * SHARED + 8) - 256 | prefix[first],
                                  "v0": zeros, "v1": ones, "v2": total}))
        p, mixed, left = np.full(len(node), -1.0), np.zeros(len(node)), np.ones(len(node))
        for members, seen, here, weight in reversed(levels):
            p = np.where(seen > 0, mixed + left * here, p)
            mixed, left = mixed + left * weight * here, left * (1 - weight)
            p, mixed, left = (np.repeat(x, members) for x in (p, mixed, left))
        predicted[bit, order] = p
    values = {f"v{bit}": predicted[bit] for bit in range(8)}
    yield grams.drop(columns=["n", "_shared"]).assign(top=False, **values)
    yield pd.concat(tops).assign(top=True).reindex(
        columns=[*grams.columns.drop(["n", "_shared"]), "top", *values])


def _whole_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weigh rows sorted by their last context bytes, never cutting a subtree in two."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= _SUBTREE_ROWS:
            rows = pd.concat(held, ignore_index=True)
            shared = rows["_shared"].to_numpy()
            cut = int(np.searchsorted(shared, shared[-1]))  # the last subtree may go on
            if cut:
                yield from _weigh_subtrees(rows.iloc[:cut])
            held, size = [rows.iloc[cut:]], 0
    if held and sum(map(len, held)):
        yield from _weigh_subtrees(pd.concat(held, ignore_index=True))


def _weighed(level: DataFrame) -> DataFrame:
    """Add ``own`` and ``total``: log of the mean of that and of the longer contexts' probability."""
    level = level.withColumn("own", _own(F.col("zeros"), F.col("ones")))
    apart = F.abs(F.col("own") - F.col("longer"))
    return level.withColumn("total", F.greatest("own", "longer") + F.log1p(F.exp(-apart)) - math.log(2))


def byte_scores(grams: DataFrame) -> DataFrame:
    """``grams`` with ``log`` in place of ``n``: the log10 probability of each byte after its context.

    ``grams`` holds each byte with its ``DEPTH`` earlier bytes once (``key``)
    and how often it was seen in training (``n``, which may be 0).  A node is a
    context with the bits of the next byte decided so far.  A decision never
    seen after a context is taken as after the longest context that has it.

    Bytes whose last ``SHARED`` context bytes are equal form a subtree of at
    most 2^24 rows, which one task weighs in one pass.  The shorter contexts
    are combined in distributed tables, one for each length.
    """
    kept = [c for c in grams.columns if c != "n"]
    types = dict(grams.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in kept] + ["top boolean"]
                       + [f"v{bit} double" for bit in range(8)])
    shared = F.expr(f"key >> 8 & {(1 << 8 * SHARED) - 1}L")
    trees = stored(grams.withColumn("_shared", shared).repartition("_shared")
                   .sortWithinPartitions("_shared").mapInPandas(_whole_subtrees, schema), "subtrees")

    # From longer contexts up: weigh a context's own estimate against those of its longer ones.
    level = trees.filter("top").select(F.col("key").alias("node"), F.col("v0").alias("zeros"),
                                       F.col("v1").alias("ones"), F.col("v2").alias("total"))
    levels = []
    for length in range(SHARED - 1, -1, -1):
        shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * length + 8) - 1))
        level = _weighed(level.groupBy(shorter.alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("longer")))
        level = stored(level, "contexts")
        levels.insert(0, level)
    # Back down: ``p`` is the prediction if no longer context is known, ``mixed``
    # what this and shorter contexts add to longer ones, ``left`` the weight of those.
    above = None
    for length, level in enumerate(levels):
        seen = F.col("zeros") + F.col("ones")
        # Computed before the join, which then moves fewer columns.
        level = level.select(
            "node", F.when(seen > 0, (F.col("ones") + 0.5) / (seen + 1)).alias("here"),
            F.exp(F.col("own") - math.log(2) - F.col("total")).alias("weight"))
        if above is None:
            level = level.select("*", F.lit(0.5).alias("p"), F.lit(0.0).alias("mixed"),
                                 F.lit(1.0).alias("left"))
        else:
            shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * length) - 1))
            level = level.join(above, shorter == F.col("above")).drop("above")
        above = level.select(
            F.col("node").alias("above"),
            F.coalesce(F.col("mixed") + F.col("left") * F.col("here"), "p").alias("p"),
            (F.col("mixed") + F.col("left") * F.col("weight") * F.col("here")).alias("mixed"),
            (F.col("left") * (1 - F.col("weight"))).alias("left"))

    # Each byte after its last bytes of context, with the eight nodes that it passes.
    ending = F.col("key").bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    grams = trees.filter(~F.col("top"))
    node = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.expr(
        f"ending & ~255L | {1 << bit}L | (ending & 255L) >> {8 - bit}").alias("node")) for bit in range(8)]))
    passed = (grams.select(ending.alias("ending")).distinct().select("ending", node.alias("_n"))
              .join(above, F.col("_n.node") == F.col("above")).groupBy("ending")
              .agg(F.array_sort(F.collect_list(F.struct("_n.bit", "p", "mixed", "left"))).alias("_above")))
    log = F.lit(0.0)
    for bit in range(8):
        short, value = F.col("_above")[bit], F.col(f"v{bit}")
        p = F.when(value < 0, short["p"]).otherwise(short["mixed"] + short["left"] * value)
        log += F.log10(F.when(F.expr(f"key >> {7 - bit} & 1L") == 1, p).otherwise(1 - p))
    return grams.join(passed, ending == F.col("ending")).select(*kept, log.alias("log"))


class _Words(dict):
    """What each word adds to a text's score; for rare words, -1 - their place in ``rare``."""

    def __init__(self, common: dict[int, float]):
        super().__init__()
        self.common, self.rare = common, []

    def __missing__(self, word: bytes) -> float:
        key = _hash(word)
        found = self.common.get(key)
        if found is None:
            found = -1.0 - len(self.rare)
            self.rare.append(key)
        self[word] = found
        return found


def score_texts(docs: DataFrame, folds: int = 10, held_out: int = 0) -> DataFrame:
    """One row per document with its log10 probabilities under both models.

    Learns from texts outside the held-out fold; null texts count as empty.
    Columns: doc_id, text_key, held_out, n_tokens (words and one end), n_known
    (those seen in training), train_tokens, base_score (words drawn one by one,
    0.1 added to each count) and score (the context tree).  Words are told
    apart by a 64-bit hash.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                       (fold("doc_id", folds) == held_out).alias("held_out"),
                       text_bytes("text").alias("text"))
    counts = stored(count_corpus(rows), "counts")
    ends = rows.filter(~F.col("held_out")).count()
    words, tokens, size = counts.agg(
        F.count(F.when(F.col("kind") == _WORD, 1)), F.sum(F.when(F.col("kind") == _WORD, F.col("n"))),
        F.sum(F.when(F.col("kind") != _WORD, F.col("n")))).first()
    tokens, size, kinds = (tokens or 0) + ends, size or 0, words + (ends > 0)

    # Both tables are bounded by the reciprocal of their share.
    often = counts.filter((F.col("kind") == _WORD) & (F.col("n") >= tokens * COMMON_WORD)).toPandas()
    common = dict(zip(often["key"], np.log10(often["n"] + 0.1)))
    grams = (counts.filter(F.col("kind") != _WORD).groupBy("key")
             .agg(F.sum(F.when(F.col("kind") == _GRAM, F.col("n")).otherwise(0)).alias("n"),
                  (F.sum("n") >= size * COMMON_BYTE).alias("common")))
    scores = stored(byte_scores(grams), "byte-scores")
    sent = (scores.filter("common").select("key", "log").toPandas()
            .sort_values("key"))
    model = docs.sparkSession.sparkContext.broadcast(
        (common, sent["key"].to_numpy(np.int64), sent["log"].to_numpy(np.float64)))

    def look_up():
        common, keys, logs = model.value
        return common, pd.Index(keys), np.append(logs, 0.0)  # the last one is for bytes not sent

    worker = per_worker(docs.sparkSession, look_up)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, keys, logs = worker()
        known = _Words(common)
        for frame in frames:
            for first, part in _batches(frame.pop("text")):
                if len(known) > 500_000:
                    known = _Words(common)
                out = frame.iloc[first:first + len(part)].copy()
                n_words = np.array([len(words) for words in part])
                value = np.fromiter(map(known.__getitem__, chain.from_iterable(part)), np.float64,
                                    n_words.sum())
                owner = np.repeat(np.arange(len(part)), n_words)
                rare = np.flatnonzero(value < 0)
                n_rare = np.bincount(owner[rare], minlength=len(part))
                hashes = np.array([known.rare[i] for i in (-1 - value[rare]).astype(np.int64)], np.int64)
                out["n_words"] = n_words
                out["common_score"] = np.bincount(owner, np.maximum(value, 0), len(part))
                out["n_rare"] = n_rare
                out["rare"] = np.split(hashes, np.cumsum(n_rare)[:-1])
                gram, starts = _grams([b" ".join(words) for words in part])
                gram = gram.astype(np.int64)
                at = keys.get_indexer(gram)
                out["common_bytes"] = np.add.reduceat(logs[at], starts)
                left = np.flatnonzero(at < 0)
                out["rare_bytes"] = np.split(gram[left], np.searchsorted(left, starts[1:]))
                yield out

    scored = stored(rows.mapInPandas(
        run, "doc_id long, text_key long, held_out boolean, n_words long, common_score double, "
             "n_rare long, rare array<long>, common_bytes double, rare_bytes array<long>")
        .withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    # A word's training count is the number of its training rows here, as all
    # its occurrences are: common words, which would make large groups, are not.
    same_word = Window.partitionBy("_word")
    rare = (scored.select("_row", F.explode("rare").alias("_word"), "held_out")
            .withColumn("_n", F.count(F.when(~F.col("held_out"), 1)).over(same_word))
            .select("_row", F.log10(F.col("_n") + 0.1).alias("_word_log"),
                    F.when(F.col("_n") > 0, 1).alias("_known"), F.lit(None).cast("double").alias("log")))
    rare_bytes = (scored.select("_row", F.explode("rare_bytes").alias("_gram"))
                  .join(scores, F.col("_gram") == F.col("key"))
                  .select("_row", F.lit(None).cast("double").alias("_word_log"),
                          F.lit(None).cast("int").alias("_known"), "log"))
    rare = (rare.unionAll(rare_bytes).groupBy(F.col("_row").alias("_r"))
            .agg(F.sum("_word_log").alias("_rare_score"), F.count("_known").alias("_rare_known"),
                 F.sum("log").alias("_rare_bytes")))
    all_tokens = F.col("n_words") + 1
    level = math.log10(tokens + 0.1 * (kinds + 1))
    return (scored.join(rare, F.col("_row") == F.col("_r"), "left").select(
        "doc_id", "text_key", "held_out", all_tokens.alias("n_tokens"),
        (F.col("n_words") - F.col("n_rare") + F.coalesce("_rare_known", F.lit(0))
         + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("_rare_score", F.lit(0.0))
         + math.log10(ends + 0.1) - all_tokens * level).alias("base_score"),
        (F.col("common_bytes") + F.coalesce("_rare_bytes", F.lit(0.0))).alias("score")))
