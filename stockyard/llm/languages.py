"""Language identification that labels spans of mixed-language text.

Every word is scored for every language its script allows, by counts of its
letter triples in texts of known language.  The best sequence of languages over
the words (Viterbi), in which each switch costs a penalty, gives the spans; a
text's language is the one that covers most of its letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import fold, per_worker

SLOTS = 1 << 16
# First UTF-8 byte from which each script's range of letters begins: Latin, Greek, Cyrillic,
# Armenian and Hebrew, Arabic, South and South-East Asian, kana and Han, Hangul, others.
SCRIPT_STARTS = [0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xEA, 0xEE]
_SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right") - 1
_TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
# Punctuation and symbols outside ASCII: U+0080-00BF, U+2000-2BFF, U+3000-303F, U+FF01-FF0F.
_MARKS = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80-\xaf][\x80-\xbf]|\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f]")
# Letters of text handled at a time.
_STEP = 4_000_000


def _triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts and their letter triples.

    Returns each triple's word and slot, then each word's text and first byte
    (a space for stretches without letters).  A word's edges count as letters.
    """
    parts = [b" " + _MARKS.sub(b" ", t.lower().encode(errors="replace")).translate(_TO_SPACE) + b" "
             for t in texts]
    x = np.frombuffer(b"".join(parts), np.uint8)
    space = x == 32
    word = np.cumsum(space, dtype=np.int32) - 1
    middle = np.flatnonzero(~space)
    slot = (x[middle - 1].astype(np.uint32) * np.uint32(0x9E3779B1)
            + x[middle].astype(np.uint32) * np.uint32(0x85EBCA77)
            + x[middle + 1].astype(np.uint32) * np.uint32(0xC2B2AE3D))
    slot = (slot ^ slot >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    owner = np.repeat(np.arange(len(parts)), [p.count(b" ") for p in parts])
    first = np.append(x[1:], 32)[np.flatnonzero(space)]
    return word[middle], slot, owner, first


@dataclass
class LanguageModel:
    languages: list[str]
    triples: np.ndarray  # log probability by slot and language
    scripts: np.ndarray  # whether a language is written in a script
    switch: float

    def label(self, texts: list[str]) -> list[tuple[str | None, float, list[tuple[int, int, str]]]]:
        """(language, its share of the letters, spans) of each text.

        Spans are (first word, words, language).  A text without letters has no
        language; callers check for letters, this only sees bytes.
        """
        done: list = [(None, 0.0, [])] * len(texts)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        while order:  # texts of like length together, so that few wait for the longest
            size = np.cumsum([len(texts[i]) for i in order])
            taken = max(1, int(np.searchsorted(size, _STEP)))
            for i, found in zip(order[:taken], self._label([texts[i] for i in order[:taken]])):
                done[i] = found
            order = order[taken:]
        return done

    def _label(self, texts: list[str]):
        word, slot, owner, first = _triples(texts)
        count = len(self.languages)
        score = np.stack([np.bincount(word, self.triples[slot, j], len(owner))
                          for j in range(count)], axis=1).astype(float)
        allowed = self.scripts[_SCRIPT[first]]
        score[~allowed & allowed.any(axis=1)[:, None]] -= 1e6
        letters = np.bincount(word, minlength=len(owner))
        real = first != 32
        score, owner, letters = score[real], owner[real], letters[real]
        lengths = np.bincount(owner, minlength=len(texts))
        path = self._best_path(score, lengths)
        cover = np.bincount(owner * count + path, letters, len(texts) * count).reshape(-1, count)
        ends = np.cumsum(lengths)
        for i, (end, n) in enumerate(zip(ends, lengths)):
            if not n:
                yield None, 0.0, []
                continue
            own = path[end - n:end]
            cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            spans = [(int(a), int(b - a), self.languages[own[a]])
                     for a, b in zip(cuts, np.r_[cuts[1:], n])]
            best = int(cover[i].argmax())
            yield self.languages[best], float(cover[i, best] / cover[i].sum()), spans

    def _best_path(self, score: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Language number of every word, all texts advancing one word at a time."""
        starts, order = np.cumsum(lengths) - lengths, np.argsort(-lengths, kind="stable")
        starts, sorted_lengths = starts[order], lengths[order]
        longest = int(sorted_lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-sorted_lengths, -np.arange(longest), side="left")
        total = np.zeros((len(lengths), score.shape[1]))
        came_from = np.zeros(score.shape, np.int8 if score.shape[1] < 128 else np.int32)
        same = np.arange(score.shape[1])
        for t in range(longest):
            n = active[t]
            now, at = total[:n], starts[:n] + t
            best = now.argmax(axis=1)
            moved = now[np.arange(n), best] - self.switch
            came_from[at] = np.where(now >= moved[:, None], same, best[:, None])
            total[:n] = np.maximum(now, moved[:, None]) + score[at]
        path = np.zeros(len(score), np.int64)
        here = total.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            path[at] = here[:n]
            here[:n] = came_from[at, here[:n]]
        return path


def count_triples(docs: DataFrame) -> DataFrame:
    """(lang, slot, n) over all texts: letter triples, and words by script in slots after those."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, texts in b.groupby("lang")["text"]:
                own = totals.setdefault(lang, np.zeros(SLOTS + len(SCRIPT_STARTS), np.int64))
                texts = list(texts)
                for i in range(0, len(texts), 500):
                    _, slot, _, first = _triples(texts[i:i + 500])
                    own[:SLOTS] += np.bincount(slot, minlength=SLOTS)
                    own[SLOTS:] += np.bincount(_SCRIPT[first[first != 32]],
                                               minlength=len(SCRIPT_STARTS))
        for lang, own in totals.items():
            slots = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": own[slots]})

    return (docs.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
            .mapInPandas(run, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")))


def learn_languages(docs: DataFrame, switch: float = 12.0) -> LanguageModel:
    """Count letter triples over all texts of known language.

    What reaches the driver has at most SLOTS rows for each language.
    """
    counts = count_triples(docs).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.zeros((SLOTS + len(SCRIPT_STARTS), len(names)))
    table[counts["slot"], counts["lang"].map({n: i for i, n in enumerate(names)})] = counts["n"]
    triples, words = table[:SLOTS] + 0.5, table[SLOTS:]
    return LanguageModel(names, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         words > 0.01 * words.sum(axis=0), switch)


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_spans, from the texts alone.

    Learns from texts with a known ``lang`` outside the held-out fold.  Null
    texts and those without a letter get ``und`` and score 0, as does every
    text if no language is known.
    """
    known = learn_languages(docs.filter(fold("doc_id", folds) != held_out))
    model = per_worker(docs.sparkSession, lambda: known)
    spans = "array<struct<first_word:int,words:int,lang:string>>"

    @F.pandas_udf(f"lang string, score double, spans {spans}")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model().label(list(texts)), columns=["lang", "score", "spans"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not known.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "lang_score": F.lit(0.0),
                                 "lang_spans": F.array().cast(spans)})
    found = identify(F.when(has_letter, F.col("text")).otherwise(""))
    return (docs.withColumn("_found", found).withColumn("_letter", has_letter)
            .withColumns({
                "lang_pred": F.when(F.col("_letter"), F.coalesce("_found.lang", F.lit("und")))
                .otherwise("und"),
                "lang_score": F.col("_found.score"), "lang_spans": F.col("_found.spans")})
            .drop("_found", "_letter"))
