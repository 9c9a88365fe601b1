"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and that
histogram has at most one row per length however large the corpus is.  The
plan is made from it: for each sequence, a subset-sum search over the lengths
still there finds the fullest combination, which is then removed as often as
the counts allow.  Pieces find their place in the plan by their number within
their length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import per_worker, running_total, text_key
from stockyard.operators.ordering import freeze, stored

END_OF_DOCUMENT = 2
# Words whose ids a worker remembers, and the characters of the longest.
_REMEMBERED, _LONGEST = 1_000_000, 64
# Letters that every version of Unicode knows as letters.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
# A byte-level tokenizer always cuts between a letter and a sign other than an
# apostrophe, and after a line end that stands between two visible characters.
_CUT = re.compile(rf"(?<={_LETTER})(?=[!-&(-/:-@\[-`{{-~\n])|(?<=\S\n)(?=\S)")
_WORD = re.compile(f"{_LETTER}+")


class WordIds(dict):
    """Ids of parts of texts as little-endian unsigned 32-bit numbers, found when first asked for.

    ``before`` stands in front of every part.  With ``inner``, the ids of parts
    inside a text, a part is cut into words and signs where the tokenizer cuts
    it anyway, and plain words go straight to the tokenizer's model.  At most
    ``most`` parts are remembered: half of that in use, and the half before.
    """

    def __init__(self, tokenizer, before: str, most: int, inner: WordIds | None = None,
                 cuts: bool = True):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.half, self.older = most // 2, {}
        self.inner, self.cuts = self if inner is None else inner, cuts
        # How the model spells a space and each letter.
        letters = filter(_WORD.match, map(chr, range(0x250)))
        self.spelled = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                        for c in [" ", *letters]} if cuts else {}

    def __missing__(self, part: str) -> bytes:
        data = self.older.get(part)
        if data is None:
            data = self._find(part)
        if len(part) <= _LONGEST:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[part] = data
        return data

    def _find(self, part: str) -> bytes:
        text = self.before + part
        if not self.cuts:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif _WORD.fullmatch(part):
            ids = [t.id for t in self.model.tokenize(text.translate(self.spelled))]
        else:
            first, *more = _CUT.split(part)
            if more:
                return self[first] + b"".join(map(self.inner.__getitem__, more))
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Ids of whole texts, found word by word.

    A byte-level tokenizer never joins text across a space that another
    character than white space follows, so a text's ids are those of its parts
    between such spaces, and most parts were seen before.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Parts can only be cut further if the tokenizer takes text as it stands.
        cuts = (self.tokenizer.normalizer is None
                and getattr(self.tokenizer.pre_tokenizer, "add_prefix_space", True) is False)
        self.first = WordIds(self.tokenizer, "", _REMEMBERED // 4, cuts=cuts)
        self.later = WordIds(self.tokenizer, " ", _REMEMBERED, self.first, cuts)

    def _encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *later = re.split(r" (?=\S)", text)
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        return [self._encode(t) for t in texts]


def cut_starts(length: int, limit: int) -> list[int]:
    """Where the pieces of a document start: all ``limit`` long but the first, which may be shorter."""
    first = length % limit
    return [*([0] if first else []), *range(first, length, limit)]


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = 1024,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with id 2 and cut it into pieces of at most ``limit`` ids.

    Columns: doc_id, text_key, piece (from 0), start, length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit numbers) and, with ``with_ids``, ids.
    A null text counts as empty and gives the end id alone.  ``tokenizer`` is
    the path of a tokenizer file, the same on every machine.
    """
    schema = "doc_id long, text_key long, piece int, start long, length long, ids_crc32 long"
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    kept = per_worker(docs.sparkSession, partial(WordTokenizer, tokenizer))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept()
        for b in batches:
            for at in range(0, len(b), 500):
                yield pieces(encoder, b.iloc[at:at + 500])

    def pieces(encoder, b):
        out = []
        for doc, key, data in zip(b["doc_id"], b["text_key"], encoder.encode_all(list(b["_text"]))):
            data += end
            starts = cut_starts(len(data) // 4, limit)
            for i, (lo, hi) in enumerate(zip(starts, [*starts[1:], len(data) // 4])):
                ids = data[4 * lo:4 * hi]
                row = (None if pd.isna(doc) else int(doc), key, i, lo, hi - lo, zlib.crc32(ids))
                out.append((*row, np.frombuffer(ids, "<u4").astype(np.int32)) if with_ids else row)
        names = [c.split()[0] for c in schema.split(", ")] + ["ids"] * with_ids
        return pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                       F.coalesce("text", F.lit("")).alias("_text"))
    return rows.mapInPandas(run, schema + (", ids array<int>" if with_ids else ""))


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, used at most ``counts`` times each, whose sum comes nearest to ``room`` from below.

    Bit i of ``reach`` tells whether some combination sums to i.
    """
    reach, mask, steps = 1, (1 << room + 1) - 1, []
    for size in sorted(counts, reverse=True):
        for _ in range(min(counts[size], room // size)):
            more = reach | reach << size & mask
            if more == reach:
                break
            steps.append((size, reach))
            reach = more
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place every length of a histogram into sequences.

    Each round takes the longest length left, fills the room beside it as far
    as any combination can, and repeats that combination while its lengths
    last.  Returns rows (length, first, last, each, sequence, offset): pieces
    numbered first to last of that length go ``each`` to a sequence, counted
    from ``sequence``, side by side from ``offset``.
    """
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest({k: n for k, n in rest.items() if n}, capacity - longest)]
        each = {size: chosen.count(size) for size in chosen}
        times, offset = min(left[size] // n for size, n in each.items()), 0
        for size, n in each.items():
            plan.append((size, used[size], used[size] + times * n - 1, n, sequence, offset))
            offset += size * n
            used[size] += times * n
            left[size] -= times * n
            if not left[size]:
                del left[size]
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, text_key, piece, length, ...).

    Sequences hold at most ``capacity`` ids, without gaps from offset 0; every
    length must be from 1 to ``capacity``.
    """
    pieces = freeze(pieces)
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity) or [(0,) * 6],
        "_size long, _first long, _last long, _each long, _sequence long, _offset long")
    order = [F.col("doc_id"), F.col("text_key"), F.col("piece")]
    numbered = running_total(["length"], order, pieces, F.lit(1), "_number")
    # The plan has a few rows for each of at most ``capacity`` lengths.
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("_size"))
                           & F.col("_number").between(F.col("_first"), F.col("_last")))
    step = F.col("_number") - F.col("_first")
    return (placed
            .withColumn("sequence_id", F.col("_sequence") + F.floor(step / F.col("_each")))
            .withColumn("offset", F.col("_offset") + step % F.col("_each") * F.col("length"))
            .drop("_number", "_size", "_first", "_last", "_each", "_sequence", "_offset"))


def pack_with_ids(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack ``docs``; each placed piece carries its token ids.

    Only the pieces' lengths are sorted and counted; the ids join them at the end.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, with_ids=True)
                    .withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    return pack(pieces.drop("ids"), capacity).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
