"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint's 64 bits are split into blocks.  Two fingerprints that differ
in at most ``distance`` bits agree on all but ``distance`` of the blocks, so
joining on every choice of the remaining blocks finds each such pair; the bit
distance is then verified.  Equal fingerprints are collapsed beforehand, and
what leaves a bucket is a tree over its linked fingerprints, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import apply_decisions, text_bytes, text_key
from stockyard.llm.components import connected_components
from stockyard.operators.ordering import freeze

SEED = 42
# Shingles whose bits are unpacked at a time, which bounds memory for long texts.
_STEP = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash over word shingles, repeats included; no words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _STEP):
        part = hashes[at:at + _STEP].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every document; null texts count as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.fromiter((fingerprint(t, shingle) for t in b.pop("_text")), np.int64, len(b))
            yield b.assign(fingerprint=prints)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                       text_bytes("text").alias("_text"))
    return rows.mapInPandas(run, "doc_id long, text_key long, fingerprint long")


def block_masks(distance: int, blocks: int) -> list[int]:
    """Signed bit masks of every choice of ``blocks - distance`` out of ``blocks`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _link(prints: np.ndarray, distance: int) -> list[tuple[np.uint64, np.uint64]]:
    """A tree over each linked set of distinct fingerprints, found by spreading from its first."""
    found, rest = [], prints.astype(np.int64).view(np.uint64)
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for f in front:
                near |= np.bitwise_count(rest ^ f) <= distance
            front, rest = rest[near], rest[~near]
            found += [(root, x) for x in front]
    return found


def _bucket_links(distance: int):
    keys = ["table", "bits", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for b in batches:
            b = b if held is None else pd.concat([held, b], ignore_index=True)
            k = b[keys].to_numpy()
            starts = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]).any(axis=1)])
            held = b.iloc[starts[-1]:]  # the last bucket may go on in the next batch
            yield _links_of(b["fingerprint"].to_numpy(), starts)
        if held is not None:
            yield _links_of(held["fingerprint"].to_numpy(), np.array([0, len(held)]))

    def _links_of(prints, starts):
        found = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            found += _link(prints[starts[i]:starts[i + 1]], distance)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def near_links(prints: DataFrame, distance: int = 3, blocks: int = 6,
               bucket_rows: int = 2000) -> DataFrame:
    """Links (a, b) that connect every pair of fingerprints within ``distance`` bits.

    ``prints`` holds distinct values in ``fingerprint``.  A bucket of more than
    ``bucket_rows`` is dealt into parts by hash, and each pair of parts is
    compared on its own, so no task holds more than about two parts.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m).alias("mask"))
                                for i, m in enumerate(block_masks(distance, blocks))]))
    keyed = (prints.select("fingerprint", masks.alias("_m"))
             .select("fingerprint", "_m.table",
                     F.col("fingerprint").bitwiseAND(F.col("_m.mask")).alias("bits")))
    large = (keyed.groupBy("table", "bits").count().filter(F.col("count") > bucket_rows)
             .withColumn("parts", F.ceil(F.col("count") / bucket_rows).cast("int")).drop("count"))
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    paired = (keyed.join(large, ["table", "bits"], "left")
              .select("table", "bits", "fingerprint", part.alias("_part"),
                      F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
                      .alias("_with"))
              .select("table", "bits", F.least("_part", "_with").alias("low"),
                      F.greatest("_part", "_with").alias("high"), "fingerprint"))
    keys = ["table", "bits", "low", "high"]
    return (paired.repartition(*keys).sortWithinPartitions(*keys, "fingerprint")
            .mapInPandas(_bucket_links(distance), "a long, b long"))


def mark_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint (long), component_id and kept.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``distance`` bits, the document's own
    included.  Texts without words (null, empty) share fingerprint zero and are
    linked like any other.  A component that holds only null ids has a null id.
    ``kept`` marks the document that stands for its component; of several texts
    under that id, one.
    """
    rows = freeze(fingerprints(docs, shingle))
    prints = freeze(rows.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key"))
        .alias("_first")))
    roots = connected_components(near_links(prints, distance))
    rooted = (prints.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select(F.col("fingerprint").alias("_print"), "_first",
                      F.coalesce("root", "fingerprint").alias("_root")))
    smallest = rooted.groupBy("_root").agg(F.min("_first").alias("_stays"))
    component = rooted.join(smallest, "_root").select("_print", "_stays")
    stays = (F.col("doc_id").eqNullSafe(F.col("_stays.doc_id"))
             & F.col("text_key").eqNullSafe(F.col("_stays.text_key")))
    return (rows.join(component, F.col("fingerprint") == F.col("_print"))
            .select("doc_id", "text_key", "fingerprint",
                    F.col("_stays.doc_id").alias("component_id"), stays.alias("kept")))


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document left of every near-duplicate component."""
    return apply_decisions(docs, mark_near_copies(docs, shingle, distance))
