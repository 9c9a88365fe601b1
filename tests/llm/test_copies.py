"""Exact and near deduplication against plain-Python versions, odd rows included."""

import re
import hashlib
from itertools import combinations

import pytest
import xxhash

from stockyard.llm.components import connected_components
from stockyard.llm.exact_dedup import drop_copies, mark_copies
from stockyard.llm.simhash import (block_masks, drop_near_copies, fingerprint, mark_near_copies,
                                   near_links)

SCHEMA = "doc_id long, text string, kept string, component_id int"
LONG = "Long texts take several steps to hash. " * 15000


def rows():
    base = [" ".join(f"w{i * 7 % 97}" for i in range(k, k + 300)) for k in range(0, 90, 9)]
    near = [b + " tail" * n for b in base for n in (0, 1)] + [base[0].upper(), base[0].replace(" ", "\t")]
    texts = [None, "", " \n", "a b", "a  b", "ab", "A b", "café  x", LONG, LONG + " ", *near]
    made = [(i, t) for i, t in enumerate(texts)]
    # A repeated row, a repeated id with another text, and null ids.
    return [*made, made[3], (3, "other text"), (None, "ab"), (None, "only null id here")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows()], SCHEMA).repartition(5)


def test_equal_texts_are_grouped(docs):
    groups = {}
    for i, t in rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    for bits in (256, 8):  # with 8 bits many different texts share a digest
        got = mark_copies(docs, salts=3, digest_bits=bits).collect()
        assert len(got) == len(rows())
        by_sha = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
        for r in got:
            own = by_sha[r["text_sha256"]]
            assert (r["keep_id"], r["group_size"]) == (min(own)[2], len(own))


def test_one_row_of_each_text_stays(docs):
    out = drop_copies(docs)
    assert out.columns == docs.columns
    left = [re.sub(r"\s", "", t or "", flags=re.A) for t in (r["text"] for r in out.collect())]
    assert sorted(left) == sorted({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows()})


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = len(words)
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, n - 2))] if n else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def brute_roots(prints, distance=3):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= distance:
            root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def test_fingerprints_and_components(docs):
    own = [(i, brute_print(t)) for i, t in rows()]
    roots = brute_roots({p for _, p in own})
    smallest = {}
    for i, p in own:
        if i is not None:
            smallest[roots[p]] = min(smallest.get(roots[p], i), i)
    got = mark_near_copies(docs)
    assert sorted(((r["doc_id"], r["fingerprint"] % 2 ** 64, r["component_id"]) for r in got.collect()),
                  key=str) == sorted(((i, p, smallest.get(roots[p])) for i, p in own), key=str)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len(set(roots.values()))


def test_large_buckets_are_split_without_losing_links(spark):
    import random
    pick = random.Random(1)
    prints = {sum(1 << b for b in pick.sample(range(64), 2)) | 1 << 63 for _ in range(400)}
    prints |= {pick.getrandbits(64) for _ in range(100)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = near_links(spark.createDataFrame(signed, "fingerprint long"), bucket_rows=20)
    roots = {r["node"] % 2 ** 64: r["root"] for r in connected_components(links).collect()}
    want = brute_roots(prints)
    for a, b in combinations(prints, 2):
        assert (want[a] == want[b]) == (a in roots and roots.get(a) == roots.get(b))


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    roots = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_masks_cover_every_small_difference():
    masks = [m % 2 ** 64 for m in block_masks(3, 6)]
    assert len(masks) == 20
    for bits in ((0, 1, 2), (5, 30, 63), (10, 20, 40)):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mark_copies(none).count() == mark_near_copies(none).count() == 0
    assert drop_copies(none).count() == drop_near_copies(none).count() == 0
    assert fingerprint(b"") == 0


def test_ties_leave_one_row(spark):
    rows = [(3, "c d"), (3, "cd "), (3, " cd"), (None, "e f"), (None, "ef ")]
    left = drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["doc_id"]) for r in left) == ["3", "None"]
