"""Aligning the tokens of two tokenizers, and counting which of them go together.

Both tokenizations of a text cover the same bytes.  Where a token of each ends
at the same byte, the text is cut into groups; tokens of one group are linked.
The aligner runs along the diagonal on which both lists have tokens in step,
comparing ever longer stretches at once, and resolves groups of unequal numbers
one by one, after which the diagonal has shifted.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import per_worker
from stockyard.operators.ordering import freeze, stored

# What a worker remembers, and how many id pairs of texts are looked up together.
_REMEMBERED = 600_000
_REMEMBERED_CHARS = 64
CHUNK_PAIRS = 2_000_000
# Neither vocabulary joins a letter to a following single space or line end, so
# a text can be tokenized part by part.
_PARTS = re.compile(r"(?<=\S)(?=[ \n]\S)")


def in_step(ends_a: list[int], ends_b: list[int], i: int, j: int) -> int:
    """How many tokens from i and j on end at the same bytes, found by doubling steps."""
    run, step = 0, 1
    while step:
        a = ends_a[i + run:i + run + step]
        if len(a) == step and a == ends_b[j + run:j + run + step]:
            run += step
            step *= 2
        else:
            step //= 2
    return run


def align(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups (a from, a to, b from, b to) between the byte offsets where both lists have an end.

    Both lists ascend and have the same last offset.
    """
    groups, i, j = [], 0, 0
    while i < len(ends_a):
        run = in_step(ends_a, ends_b, i, j) if ends_a[i] == ends_b[j] else 0
        groups += [(i + k, i + k + 1, j + k, j + k + 1) for k in range(run)]
        i, j = i + run, j + run
        if i == len(ends_a):
            break
        a, b = i, j
        while ends_a[a] != ends_b[b]:
            if ends_a[a] < ends_b[b]:
                a += 1
            else:
                b += 1
        groups.append((i, a + 1, j, b + 1))
        i, j = a + 1, b + 1
    return groups


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


# What is known of a part: its numbers of A tokens, B tokens, groups and links, the groups
# as text, and its distinct linked ids (a * 2^32 + b) and how often each is linked, as
# 64-bit numbers.  The garbage collector skips plain tuples of these, and there are many.
Aligned = tuple[int, int, int, int, str, bytes, bytes]


class PartAligner:
    """Tokenizes and aligns parts of texts, remembering the short ones."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        symbols = byte_symbols()
        self.bytes_a = {}
        for token, i in self.a.get_vocab().items():
            if all(c in symbols for c in token):
                self.bytes_a[i] = bytes(symbols[c] for c in token)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.known: dict[str, Aligned | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def _align(self, part: str, a: list[int], b: list[int]) -> Aligned | None:
        tokens_a = list(map(self.bytes_a.__getitem__, a))
        tokens_b = list(map(self.bytes_b.__getitem__, b))
        if not b"".join(tokens_a) == b"".join(tokens_b) == part.encode():
            return None
        groups = align(list(accumulate(map(len, tokens_a))), list(accumulate(map(len, tokens_b))))
        said, links = [], []
        for a0, a1, b0, b1 in groups:
            if a1 - a0 == b1 - b0 == 1:
                said.append(f"{a[a0]}|{b[b0]}")
                links.append(a[a0] << 32 | b[b0])
                continue
            in_a, in_b = a[a0:a1], b[b0:b1]
            said.append(f"{','.join(map(str, in_a))}|{','.join(map(str, in_b))}")
            if len(in_a) * len(in_b) >= 100:
                break
            links += [x << 32 | y for x in in_a for y in in_b]
        else:
            if len(set(links)) == len(links):
                pairs, times = links, [1] * len(links)
            else:
                counted = Counter(links)
                pairs, times = counted, counted.values()
            return (len(a), len(b), len(groups), len(links), ";".join(said),
                    array("q", pairs).tobytes(), array("q", times).tobytes())
        return self._align_repeats(a, b, groups)

    def _align_repeats(self, a: list[int], b: list[int], groups: list[tuple]) -> Aligned:
        """Like ``_align``, for long groups: endless repeats, in which few ids are distinct."""
        said, links = [], Counter()
        for a0, a1, b0, b1 in groups:
            in_a, in_b = a[a0:a1], b[b0:b1]
            said.append(f"{','.join(map(str, in_a))}|{','.join(map(str, in_b))}")
            times_b = Counter(in_b).items()
            for x, n in Counter(in_a).items():
                for y, m in times_b:
                    links[x << 32 | y] += n * m
        return (len(a), len(b), len(groups), sum(links.values()), ";".join(said),
                array("q", links).tobytes(), array("q", links.values()).tobytes())

    def _tokenize(self, parts: list[str]) -> Iterator[Aligned | None]:
        in_a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        # The piece model puts a space before every text: take one away, or drop its token.
        in_b = self.b.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
        for p, a, b in zip(parts, in_a, in_b):
            yield self._align(p, a, b if p[0] == " " else b[1:])

    def align_all(self, texts: list[str]) -> Iterator[list[Aligned] | None]:
        """The aligned parts of a space and each text; None if the text has no tokens.

        That is so for empty texts and those that a tokenizer does not give back unchanged.
        """
        split = [_PARTS.split(" " + t) if t else [] for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = list({p for parts in split for p in parts if p not in self.known})
        fresh = dict(zip(new, self._tokenize(new)))
        self.known.update((p, x) for p, x in fresh.items() if len(p) <= _REMEMBERED_CHARS)
        for parts in split:
            found = [self.known[p] if p in self.known else fresh[p] for p in parts]
            yield found if found and None not in found else None


def _summary(parts: list[Aligned] | None) -> tuple:
    if not parts:
        return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
    n_a, n_b, n_groups, n_links, groups, pairs, times = zip(*parts)
    pairs = np.frombuffer(b"".join(pairs), np.int64)
    times = np.frombuffer(b"".join(times), np.int64)
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    return (sum(n_a), sum(n_b), sum(n_groups), sum(n_links),
            hashlib.sha256(";".join(groups).encode()).hexdigest(),
            pairs[first], np.add.reduceat(times[order], first))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<long>, chunk long")


def aligned_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Token and group counts of every document, and the ids that it links.

    ``pairs`` holds each linked id pair once, ``times`` how often it is linked.
    ``chunk`` numbers stretches of documents with about CHUNK_PAIRS pairs.
    """
    kept = per_worker(docs.sparkSession, partial(PartAligner, byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk, held = kept(), TaskContext.get().partitionId() << 32, 0
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                rows = [_summary(x) for x in aligner.align_all(part["_text"].to_pylist())]
                *plain, pairs, times = zip(*rows)
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, plain), *lists,
                     pa.array(np.full(len(rows), chunk, np.int64))],
                    names=[c.split()[0] for c in _ALIGNED.split(", ")])
                held += int(ends[-1])
                if held > CHUNK_PAIRS:
                    chunk, held = chunk + 1, 0

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("_text"))
    return rows.mapInArrow(run, _ALIGNED)


def _weigh(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Look up every link of a chunk's documents in the counts of the chunk's id pairs."""
    counts = counts.sort_values("pair")
    ends = np.cumsum([0, *map(len, texts["pairs"])])
    out = texts.drop(columns=["pairs", "times", "chunk"])
    if not ends[-1]:
        return out.assign(n_best=0, count_sum=0)
    at = np.searchsorted(counts["pair"].to_numpy(), np.concatenate(list(texts["pairs"])))
    times = np.concatenate(list(texts["times"]))
    for name, weight in (("n_best", counts["best"]), ("count_sum", counts["n_docs"])):
        total = np.r_[0, np.cumsum(times * weight.to_numpy(np.int64)[at])]
        out[name] = total[ends[1:]] - total[ends[:-1]]
    return out


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How two tokenizers cut every text, and how common its token links are.

    ``byte_level`` is the path of a byte-level tokenizer (A), ``pieces`` that of
    a piece model with byte fallback (B).  Both see a space and the text.  One
    row per document: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links that occur in as many documents as any link of their A token),
    count_sum (documents that hold a link, summed over the links) and
    groups_sha256 (a digest of the groups' ids, '' without tokens).  Null and
    empty texts, and texts that a tokenizer changes, have no tokens and zeros.
    Rows with equal ids count as separate documents.
    """
    texts = stored(aligned_texts(docs, byte_level, pieces), "aligned-tokens")
    # Counted chunk by chunk first: each chunk later needs only its own pairs.
    here = freeze(texts.select("chunk", F.explode("pairs").alias("pair"))
                  .groupBy("chunk", "pair").agg(F.count(F.lit(1)).alias("_here")))
    counts = here.groupBy("pair").agg(F.sum("_here").alias("n_docs"))
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("_a")).agg(F.max("n_docs").alias("_most"))
    # At most one row per id of a vocabulary.
    counts = counts.join(F.broadcast(highest), token == F.col("_a")).select(
        F.col("pair").alias("_pair"), "n_docs", (F.col("n_docs") == F.col("_most")).alias("best"))
    known = here.join(counts, F.col("pair") == F.col("_pair")).select("chunk", "pair", "n_docs", "best")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, " \
             "n_best long, count_sum long"
    return (texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(_weigh, schema)
            .select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"))
