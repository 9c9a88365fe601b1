"""Toxicity with a subsequence string kernel and a support vector machine.

Two words are alike if they share subsequences of three characters, where up to
two other characters may sit in between, each at a lower weight; insults written
with inserted characters, with dots or letter by letter therefore stay close to
the plain ones, and so do inflected forms.  Training adds copies of the insults
with inserted characters.  The support vector machine works on
similarities to landmark words (Nyström's method).  As those are sums over
subsequences, the trained machine folds into one table of subsequence weights,
and a document is as toxic as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import labelled_texts, per_worker, text_bytes

SLOTS = 1 << 20
GAP_WEIGHT = 0.8
LONGEST_GAP = 2
# Places of a subsequence's three characters, and the weight of that spacing.
SPACINGS = [((0, middle, last), GAP_WEIGHT ** (last - 2))
            for last in range(2, LONGEST_GAP + 3) for middle in range(1, last)]
# Copies with inserted characters for each insult in training.
COPIES = 8
# ASCII characters that are neither letters nor digits nor white space are left out.
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_SPACES = bytes.maketrans(bytes(range(33)), b" " * 33)
# Bytes handled at a time.
_STEP = 1 << 20


def clean(text: bytes) -> bytes:
    """Lower case, without punctuation, with runs of single letters joined to words."""
    joined = np.frombuffer(b" " + text.lower().translate(_SPACES, _MARKS) + b" ", np.uint8)
    gaps = np.flatnonzero(joined == 32)
    single = np.diff(gaps) == 2
    drop = gaps[1:-1][single[:-1] & single[1:]]
    return np.delete(joined, drop).tobytes() if len(drop) else joined.tobytes()


def subsequences(buffer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word number, slot, weight) of every subsequence in a buffer of space-separated words.

    The space before a word counts as its first character and the one after as
    its last.  Words are numbered by the spaces before them.
    """
    breaks = np.cumsum(buffer == 32, dtype=np.int32)
    x = buffer.astype(np.uint32)
    for places, weight in SPACINGS:
        n = len(x) - places[-1]
        if n <= 0:
            continue
        slot = np.zeros(n, np.uint32)
        for p in places:
            slot = slot * np.uint32(0x9E3779B1) + x[p:p + n] + np.uint32(1)
        slot = (slot ^ slot >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(12)
        inside = np.flatnonzero(breaks[places[-1] - 1:places[-1] - 1 + n] == breaks[:n])
        yield breaks[inside], slot[inside], weight


def word_scores(buffer: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each word's summed ``table`` weights (one row per slot), divided by the word's own length."""
    words = int((buffer == 32).sum()) + 1
    total, norm = np.zeros((words, table.shape[1])), np.full(words, 1e-9)
    for word, slot, weight in subsequences(buffer):
        for j in range(table.shape[1]):
            total[:, j] += np.bincount(word, table[slot, j], words) * weight
        norm += np.bincount(word, minlength=words) * weight ** 2
    return total / np.sqrt(norm)[:, None]


@dataclass
class ToxicityModel:
    table: np.ndarray  # weight of every subsequence slot
    slope: float  # turns the worst word's score into a probability
    middle: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; a text without words scores as the mildest."""
        worst = np.full(len(texts), -1.0)
        held, owners, size = [], [], 0

        def close():
            buffer = np.frombuffer(b"".join(held), np.uint8)
            scores = word_scores(buffer, self.table)[:, 0]
            at = np.cumsum([0, *(h.count(b" ") for h in held)])
            np.maximum.at(worst, owners, np.maximum.reduceat(scores[1:], at[:-1]))

        for i, text in enumerate(texts):
            while text is not None:
                part, text = text, None
                if len(part) > _STEP:  # cut a very long text between words
                    cut = part.rfind(b" ", _STEP // 2, _STEP)
                    cut = cut if cut > 0 else _STEP
                    part, text = part[:cut], part[cut:]
                held.append(clean(part))
                owners.append(i)
                size += len(held[-1])
                if size >= _STEP:
                    close()
                    held, owners, size = [], [], 0
        if held:
            close()
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.middle), -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights, bias last, of a linear support vector machine with squared hinge loss (Newton)."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(30):
        near = y * (x @ w) < 1
        xs = x[near] * weight[near, None]
        new = np.linalg.solve(ridge + xs.T @ x[near], xs.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def insert_letters(word: bytes, rng: np.random.Generator, most: int = 2) -> bytes:
    """``word`` with one letter inserted between its characters, in longer words up to ``most``."""
    for _ in range(rng.integers(1, most + 1) if len(word) > 5 else 1):
        places = [i for i in range(1, len(word)) if word[i] & 0xC0 != 0x80]
        if places:
            at = rng.choice(places)
            word = word[:at] + bytes([rng.integers(97, 123)]) + word[at:]
    return word


def fit(texts: list[bytes], toxic: np.ndarray, landmarks: int = 256, rounds: int = 4,
        seed: int = 3) -> ToxicityModel:
    """Train on labelled texts when only some words of a toxic text are toxic.

    Each round takes the worst-scoring words of every toxic text as examples of
    toxicity, also with letters inserted, and words of other texts, the
    worst-scoring included, as counterexamples.  The first round scores words by how much more often
    their subsequences occur in toxic texts.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros((SLOTS, 1), np.float32), 1.0, 3.0 if not toxic.any() else -3.0)
    number: dict[bytes, int] = {}
    bags = [np.unique([number.setdefault(w, len(number)) for w in clean(t).split()]).astype(np.int64)
            for t in texts]
    vocabulary = list(number)
    del number
    flat = np.concatenate(bags)
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    ends = np.cumsum([len(b) for b in bags])
    seen_clean = np.bincount(flat[~toxic[owner]], minlength=len(vocabulary))
    seen_toxic = np.bincount(flat[toxic[owner]], minlength=len(vocabulary))

    def buffer_of(words):
        return np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)

    def score_all(table):
        parts = [word_scores(buffer_of(vocabulary[i:i + 100_000]), table)[1:-1, 0]
                 for i in range(0, len(vocabulary), 100_000)]
        return np.concatenate(parts)

    # Subsequences by the number of toxic and other texts whose words hold them.
    odds = np.zeros((2, SLOTS))
    for i in range(0, len(vocabulary), 100_000):
        for word, slot, weight in subsequences(buffer_of(vocabulary[i:i + 100_000])):
            known = np.minimum(word - 1 + i, len(vocabulary) - 1)
            odds[0] += np.bincount(slot, seen_toxic[known] * weight, SLOTS)
            odds[1] += np.bincount(slot, seen_clean[known] * weight, SLOTS)
    share = toxic.mean()
    table = np.log((odds[0] + share) / share) - np.log((odds[1] + 1 - share) / (1 - share))
    table = table.astype(np.float32)[:, None]
    scores = score_all(table)

    for turn in range(rounds):
        worst = np.concatenate([b[np.argsort(scores[b])[-2 if turn < 2 else -1:]]
                                for b, t in zip(bags, toxic) if t and len(b)])
        worst, count = np.unique(worst[seen_clean[worst] * 20 <= seen_toxic[worst]],
                                 return_counts=True)
        other = np.flatnonzero(seen_clean > 0)
        hard = other[np.argsort(scores[other])[-2000:]]
        other = np.unique(np.r_[hard, rng.choice(other, min(len(other), 10_000), replace=False)])
        if not len(worst):
            break
        marks = np.r_[worst[np.argsort(-count)[:landmarks * 3 // 4]], hard[-landmarks // 4:]]
        parts = [(np.minimum(word - 1, len(marks) - 1), slot, weight) for word, slot, weight
                 in subsequences(buffer_of([vocabulary[i] for i in marks]))]
        used = np.unique(np.concatenate([slot for _, slot, _ in parts]))
        small = np.zeros(SLOTS, np.int32)  # row of a slot in ``dense``; row 0 is for all others
        small[used] = np.arange(1, len(used) + 1)
        dense = np.zeros((len(used) + 1, len(marks)))
        size = np.full(len(marks), 1e-9)
        for word, slot, weight in parts:
            np.add.at(dense, (small[slot], word), weight)
            size += np.bincount(word, minlength=len(marks)) * weight ** 2
        dense /= np.sqrt(size)
        value, vector = np.linalg.eigh(dense.T @ dense)
        whiten = vector / np.sqrt(np.maximum(value, 1e-3)) @ vector.T
        # A word of a single toxic text may be harmless; its altered copies would blur the border.
        sure = seen_toxic[worst] > 1
        copies = [insert_letters(vocabulary[i], rng) for i in np.repeat(worst[sure], COPIES)]
        examples = [vocabulary[i] for i in worst] + copies + [vocabulary[i] for i in other]
        likeness = np.zeros((len(examples), len(marks)))
        own = np.full(len(examples), 1e-9)
        for word, slot, weight in subsequences(buffer_of(examples)):
            word = np.minimum(word - 1, len(examples) - 1)
            hit = np.flatnonzero(small[slot])
            for at in np.array_split(hit, len(hit) // 20_000 + 1):
                np.add.at(likeness, word[at], dense[small[slot[at]]] * weight)
            own += np.bincount(word, minlength=len(examples)) * weight ** 2
        likeness = likeness / np.sqrt(own)[:, None] @ whiten
        y = np.r_[np.ones(len(worst) + len(copies)), -np.ones(len(other))]
        often = np.sqrt(count) * len(other) / np.sqrt(count).sum() / 4
        weights = np.r_[often, np.repeat(often[sure], COPIES) / COPIES, np.ones(len(other))]
        w = _svm(likeness, y, weights)
        table = np.zeros((SLOTS, 1), np.float32)
        table[used, 0] = dense[1:] @ (whiten @ w[:-1])
        scores = score_all(table)

    # Scoring finds an empty word, which counts 0, in every text.
    worst = np.array([scores[b].max(initial=0.0) for b in bags])
    insults = [b[np.argmax(scores[b])] for b, t in zip(bags, toxic) if t and len(b)]
    copies = [insert_letters(vocabulary[i], rng, 1) for i in insults
              if seen_toxic[i] > 1 and seen_clean[i] * 20 <= seen_toxic[i]]
    if copies:
        worst = np.r_[worst, word_scores(buffer_of(copies), table)[1:-1, 0]]
        toxic = np.r_[toxic, np.ones(len(copies), bool)]
    # Cut where toxic and other texts are told apart best, nearer to the others in the gap there.
    # Other texts count more: new ones hold words that training has not seen as harmless.
    order = np.argsort(worst)
    errors = np.r_[0, np.cumsum(toxic[order] / toxic.sum() - 4 * ~toxic[order] / (~toxic).sum())]
    best = np.flatnonzero(errors == errors.min())
    edges = np.r_[worst[order][:1], worst[order], worst[order][-1:]]
    cut = 0.6 * edges[best[0]] + 0.4 * edges[best[-1] + 1]
    return ToxicityModel(table, 8.0, max(float(cut), 0.1) + np.log(0.3 / 0.7) / -8.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   most: int = 2500, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, learned from ``labels.toxic``.

    Training takes about ``most`` toxic and as many other labelled documents,
    none of them from the held-out fold, and only their texts.  Null and empty
    texts score as texts without a toxic word.  Without any labels all score low.
    """
    parts = [labelled_texts(docs, labels, "toxic", folds, held_out, most, only=k).toPandas()
             for k in (1, 0)]
    known = pd.concat(parts, ignore_index=True).sort_values(["label", "text"])
    fitted = fit([bytes(t) for t in known["text"]], known["label"].to_numpy() == 1)
    model = per_worker(docs.sparkSession, lambda: fitted)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model().score([bytes(t) for t in texts]))

    return docs.withColumn(name, toxicity(text_bytes("text")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    scored = score_toxicity(docs, labels, name="_toxicity")
    return scored.filter(F.col("_toxicity") < threshold).drop("_toxicity")
