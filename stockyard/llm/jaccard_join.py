"""Linking texts whose sets of word shingles overlap almost entirely.

Every shingle is hashed to one bit of a very wide sketch, and a bit is on if an
odd number of shingles fall on it.  The Hamming distance of two sketches is
then never above the number of shingles in which the sets differ, and a size
bounds that number for a given similarity.  Sketches are cut into more blocks
than two linked sets can differ in, so linked sets agree on whole blocks:
joining on equal blocks loses no link.  Blocks depend on the size, so sets are
joined in bands of similar size.

Sets that share a block form clusters.  Inside a cluster, shorter sketches rule
out most pairs and the rest are verified on the shingles themselves.  What
leaves a cluster is a tree over its linked sets, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import text_bytes, text_key, whole_groups
from stockyard.llm.components import connected_components
from stockyard.operators.ordering import freeze, stored

# Shingles of all sets compared in one group: bounds a task's memory to a few
# times 16 MB, or to a few times the longest text.
GROUP_SHINGLES = 2_000_000
_SHORT_BITS = 2048


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that sums and XORs of them rarely meet by chance."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: bytes, shingle: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text, A-Z in lower case.

    A text of fewer words is one shingle; without words the set is empty.
    """
    words = np.fromiter(map(xxhash.xxh64_intdigest, text.lower().split()), np.uint64)
    if not len(words):
        return words
    width = min(shingle, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mix(out + words[i:i + len(out)])
    return np.unique(out)


def most_apart(total: int, percent: int) -> int:
    """The most shingles in which two linked sets with ``total`` shingles together can differ."""
    return total * (100 - percent) // (100 + percent)


def size_bands(longest: int, percent: int) -> list[int]:
    """Ends of the size bands up to the largest set that can be linked with one of ``longest``.

    They start at the smallest set that can differ from a linked, smaller one.
    """
    ends = [-(-(100 + percent) // (2 * (100 - percent)))]
    while len(ends) < 2 or percent * ends[-2] <= 100 * longest:
        ends.append(max(ends[-1] + 1, ends[-1] * 5 // 4))
    return ends


def block_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's sketch blocks; sets linked at ``percent`` share one.

    A band's sketch has ``spare`` more blocks than a pair can differ in, so
    linked sets agree on that many blocks.  If fewer than ``spare`` blocks hold at
    most one shingle, these say little and are left out: an agreeing block
    remains.  A set takes part in its own band and in those above that have
    sizes with which it can be linked.
    """
    n, keys = len(hashes), []
    ends = size_bands(n, percent)
    for band, (low, high) in enumerate(zip(ends, ends[1:])):
        if n >= high or 100 * n < percent * low:
            continue
        apart = most_apart(2 * (high - 1), percent)
        spare = min(1 + apart // 4, 4 + apart // 100)
        blocks = apart + spare
        # The high half of a hash chooses the block, so sorted hashes lie block by block.
        at = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(at, minlength=blocks)
        bits = np.zeros(blocks, np.uint64)
        full = np.flatnonzero(held)
        bits[full] = np.bitwise_xor.reduceat(_mix(hashes), np.r_[0, np.cumsum(held[full])[:-1]])
        number = np.arange(blocks, dtype=np.uint64) + np.uint64(band << 40)
        telling = held > 1
        chosen = telling if blocks - telling.sum() < spare else np.ones(blocks, bool)
        keys.append(_mix(bits + _mix(number))[chosen])
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def shingle_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, node, keys) of every document.

    ``set_id`` is a 128-bit digest of the set, null if it is empty, and ``node``
    its first half as a number.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text in b.pop("_text"):
                s = shingle_set(text, shingle)
                digest = xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                out.append((len(s), digest, int.from_bytes(digest[:8], "big", signed=True)
                            if digest else 0, block_keys(s, percent)))
            yield b.assign(**dict(zip(["n_shingles", "set_id", "node", "keys"],
                                      map(list, zip(*out)))) if out else
                           dict.fromkeys(["n_shingles", "set_id", "node", "keys"]))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                       text_bytes("text").alias("_text"))
    return rows.mapInPandas(run, "doc_id long, text_key long, n_shingles long, set_id binary, "
                                 "node long, keys array<long>")


def tree_links(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect all linked sets of which at least one ``asks``.

    Spreads from one set to all that are linked with it, then on from those, so
    sets already reached are not compared again.
    """
    size = np.array([len(s) for s in sets])
    short = np.array([np.packbits(np.bincount((s & np.uint64(_SHORT_BITS - 1)).astype(np.int64),
                                              minlength=_SHORT_BITS) & 1 == 1) for s in sets])
    short = short.view(np.uint64)

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(short[others] ^ short[one]).sum(axis=1, dtype=np.int64)
        others = others[apart * (100 + percent) <= (100 - percent) * (size[others] + size[one])]
        if not len(others):
            return others
        every = np.concatenate([sets[i] for i in others])
        place = np.minimum(np.searchsorted(sets[one], every), size[one] - 1)
        ends = np.r_[0, np.cumsum(size[others])[:-1]]
        shared = np.add.reduceat((sets[one][place] == every).astype(np.int64), ends)
        return others[100 * shared >= percent * (size[others] + size[one] - shared)]

    found, rest = [], np.arange(len(sets))
    for start in np.flatnonzero(asks):
        at = np.searchsorted(rest, start)
        if at == len(rest) or rest[at] != start:
            continue
        rest, front = np.delete(rest, at), [start]
        while front and len(rest):
            one = front.pop()
            near = linked(one, rest if asks[one] else rest[asks[rest]])
            found += [(one, i) for i in near]
            front += list(near)
            rest = np.setdiff1d(rest, near, assume_unique=True)
    return found


def _group_links(percent: int, keys: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, keys):
            group = group.drop_duplicates(["set_id", "asks"], ignore_index=True)
            sets = [np.frombuffer(s, np.uint64) for s in group["hashes"]]
            ids = group["set_id"]
            pairs = tree_links(sets, group["asks"].to_numpy(bool), percent)
            yield pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["a", "b"])

    return run


def _links(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    return (rows.select(*keys, "set_id", "asks", "hashes").repartition(*keys)
            .sortWithinPartitions(*keys)
            .mapInPandas(_group_links(percent, keys), "a binary, b binary"))


def _parts(total: Column, group_shingles: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(total / group_shingles)).cast("int")


def cluster_links(members: DataFrame, percent: int, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Links (a, b) between sets that connect all linked sets of each cluster.

    ``members``: cluster, node, set_id, n_shingles and hashes.  A large cluster
    is dealt into parts, each of which also gets the cluster's first set.  Most
    sets of a group of near copies are linked with that one or within their
    part.  Only those that are not are then compared with all other parts.
    """
    total = members.groupBy("cluster").agg(
        _parts(F.sum("n_shingles"), group_shingles).alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    sized = members.join(total, "cluster").withColumn("part", own)
    everywhere = F.when(F.col("node") == F.col("cluster"), F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = sized.withColumn("part", F.explode(F.coalesce(everywhere, F.array("part"))))
    within = freeze(_links(dealt.withColumn("asks", F.lit(True)), ["cluster", "part"], percent))
    large = sized.filter("parts > 1")
    if large.isEmpty():
        return within
    roots = connected_components(within)
    rooted = (large.join(roots.select(F.col("node").alias("_set"), F.col("root").alias("_root")),
                         F.col("set_id") == F.col("_set"), "left")
              .withColumn("_root", F.coalesce("_root", "set_id")).drop("_set"))
    first = (rooted.filter("node = cluster").groupBy("cluster")
             .agg(F.min("_root").alias("_first")))
    apart = rooted.join(first, "cluster").filter("_root != _first").drop("_root", "_first")
    asked = apart.groupBy("cluster").agg(
        _parts(F.sum("n_shingles"), group_shingles).alias("turns"))
    asking = (apart.join(asked, "cluster")
              .withColumn("turn", F.pmod(F.xxhash64("set_id"), F.col("turns")).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    answering = large.join(asked, "cluster").withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    both = asking.withColumn("asks", F.lit(True)).unionByName(
        answering.withColumn("asks", F.lit(False)))
    return within.union(_links(both, ["cluster", "turn", "part"], percent))


def link_similar(docs: DataFrame, shingle: int = 3, percent: int = 90,
                 group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two texts are linked if their sets of distinct ``shingle``-word shingles have
    at least ``percent`` hundredths of their union in common.  ``component_id``
    is the smallest id reachable over links, the document's own included (null
    if all are null).  Texts without words, null ones too, have an empty set and
    are linked with nothing, not even with each other.  Rows with equal ids
    count as separate documents; other columns are ignored.
    """
    rows = stored(shingle_sets(docs, shingle, percent), "shingle-sets")
    known = rows.filter(F.col("set_id").isNotNull())
    blocks = known.select("node", F.explode("keys").alias("key"))
    shared = (blocks.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .filter("low != high").select("key", "low"))
    near = blocks.join(shared, "key").filter("node != low").select(
        F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    clusters = connected_components(near).select(F.col("node").alias("_node"),
                                                 F.col("root").alias("cluster"))
    # One document stands for each set, so only its text is read again.
    chosen = (known.join(clusters, F.col("node") == F.col("_node"))
              .groupBy("cluster", "node", "set_id", "n_shingles")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("_doc")))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(hashes=[shingle_set(t, shingle).tobytes() for t in b.pop("_text")])

    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), text_key().alias("_key"),
                        text_bytes("text").alias("_text"))
    same = (F.col("_id").eqNullSafe(F.col("_doc.doc_id")) & (F.col("_key") == F.col("_doc.text_key")))
    members = freeze(chosen.join(texts, same).select("cluster", "node", "set_id", "n_shingles", "_text")
                     .mapInPandas(hashes, "cluster long, node long, set_id binary, "
                                          "n_shingles long, hashes binary"))
    roots = connected_components(cluster_links(members, percent, group_shingles))
    rooted = known.groupBy("set_id").agg(F.min("doc_id").alias("_low")).join(
        roots.select(F.col("node").alias("_set"), F.col("root").alias("_root")),
        F.col("set_id") == F.col("_set"), "left").withColumn("_root", F.coalesce("_root", "set_id"))
    lowest = rooted.groupBy("_root").agg(F.min("_low").alias("component_id"))
    component = rooted.select("_root", F.col("set_id").alias("_of")).join(lowest, "_root")
    return (rows.join(component.select("_of", "component_id"), F.col("set_id") == F.col("_of"), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))
