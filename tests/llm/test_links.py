"""Shingle-set links, aligned tokenizers and the conversation trie against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.llm.conversation_trie import graft_openings, ordered_turns, prefix_trie
from stockyard.llm.jaccard_join import block_keys, link_similar, shingle_set
from stockyard.llm.token_alignment import align, align_tokens

TOKENIZERS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f)
              for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def lowest_reachable(ids, links):
    """Union-find: the smallest id reachable from each position."""
    up = list(range(len(ids)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for a, b in links:
        up[top(a)] = top(b)
    groups = defaultdict(list)
    for i in range(len(ids)):
        groups[top(i)].append(ids[i])
    return [min((x for x in groups[top(i)] if x is not None), default=None) for i in range(len(ids))]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def varied_texts():
    """Made-up texts of many lengths, each with copies in which ever more words differ."""
    rng, out = random.Random(3), []
    for size in (1, 2, 3, 9, 11, 12, 13, 20, 40, 80, 160, 400, 1500):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        out += [" ".join(base), " ".join(base).upper()]
        for changes in range(1, 14):
            words = list(base)
            for _ in range(changes * max(1, size // 150)):
                words[rng.randrange(size)] = f"x{rng.randrange(900)}"
            out.append("\t".join(words))
            out.append(" ".join(base + words[:changes]))
    return out


@pytest.mark.parametrize("group_shingles", [2_000_000, 1500])
def test_similar_texts_are_linked(spark, group_shingles):
    texts = [None, "", " \n", *varied_texts()]
    rows = [*enumerate(texts), (40, texts[40]), (41, "another text"), (None, texts[60]), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows],
                                 "doc_id long, text string, keys string, node int, hashes string")
    sets = [shingles(t) for _, t in rows]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2)
             if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) > 0]
    expected = lowest_reachable([i for i, _ in rows], links)
    got = link_similar(docs.repartition(5), group_shingles=group_shingles).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(
        ((i, len(s), c) for (i, _), s, c in zip(rows, sets, expected)), key=key)


def test_linked_sets_share_a_block():
    rng = random.Random(5)
    for size in (9, 10, 19, 20, 57, 200, 999):
        words = [f"w{i}" for i in range(size + 2)]
        one = shingle_set(" ".join(words).encode())
        for _ in range(40):
            # Take away and add as many shingles as a linked set allows.
            apart = 2 * size * 10 // 190
            less = rng.randrange(apart + 1)
            other = set(one.tolist()) - set(rng.sample(one.tolist(), less))
            other |= {rng.getrandbits(64) for _ in range(apart - less)}
            both = set(one.tolist())
            if 10 * len(both & other) >= 9 * len(both | other) and other != both:
                second = np.array(sorted(other), np.uint64)
                assert set(block_keys(one, 90)) & set(block_keys(second, 90))


def test_no_texts_no_links(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_similar(docs).collect() == []
    assert align_tokens(docs, *TOKENIZERS).collect() == []


def test_groups_end_where_both_lists_do():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(1, 60)
        a, b = ({n, *rng.sample(range(1, n + 1), rng.randrange(n))} for _ in range(2))
        a, b = sorted(a), sorted(b)
        cuts = sorted(set(a) & set(b))
        expected = [(sum(x <= lo for x in a), sum(x <= hi for x in a),
                     sum(x <= lo for x in b), sum(x <= hi for x in b))
                    for lo, hi in zip([0, *cuts], cuts)]
        assert align(a, b) == expected


def brute_tokens(text):
    """Ids and bytes of a whole text by both tokenizers, without any shortcut."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(TOKENIZERS[0]), SentencePieceProcessor(model_file=TOKENIZERS[1])
    a.encode_special_tokens = True
    in_a = a.encode(" " + text, add_special_tokens=False)
    in_b = b.encode(text)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbol = {chr(c): c for c in visible}
    symbol.update((chr(256 + i), c) for i, c in enumerate(c for c in range(256) if c not in visible))
    bytes_a = [bytes(symbol[c] for c in t) for t in in_a.tokens]
    bytes_b = []
    for i in in_b:
        piece = b.id_to_piece(i)
        bytes_b.append(bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) and b.is_byte(i)
                       else piece.replace("▁", " ").encode())
    return in_a.ids, bytes_a, in_b, bytes_b


def test_tokens_are_aligned(spark):
    # Made-up texts with unusual spacing, scripts and marks.
    texts = [None, "", "Hello world, hello  world!\nNew line\n\nTwo   spaces ", " leading", "\nstart",
             "tabs\tand\r\nreturns   hard space", "<|endoftext|> <s> </s> <0x0A> <unk>",
             "naïve café 東京都 \U0001f600\U0001f468‍\U0001f469 кот", "a▁b ▁ c", "a" * 900,
             "x\x00y \x1c z\x85 q", "Hello world, hello  world!", "1234567 89 3.14159 == != {}();",
             "the cat\n the dog\n  the end \n", "Thlytist heti tiheed eaen of the world", "　wide",
             "é combined ﬁ x²", " ", "\n"]
    rows = [*enumerate(texts), (2, texts[2]), (None, "Hello world")]
    per_row, docs_with = [], defaultdict(int)
    for i, t in rows:
        groups = []
        if t:
            ids_a, a, ids_b, b = brute_tokens(t)
            if b"".join(a) == b"".join(b) == (" " + t).encode():
                x = y = at_a = at_b = 0
                group = ([], [])
                while x < len(a) or y < len(b):
                    if at_a <= at_b:
                        group[0].append(ids_a[x])
                        at_a, x = at_a + len(a[x]), x + 1
                    else:
                        group[1].append(ids_b[y])
                        at_b, y = at_b + len(b[y]), y + 1
                    if at_a == at_b:
                        groups.append(group)
                        group = ([], [])
        links = [(p, q) for g in groups for p in g[0] for q in g[1]]
        for link in set(links):
            docs_with[link] += 1
        per_row.append((i, groups, links))
    most = defaultdict(int)
    for (p, _), n in docs_with.items():
        most[p] = max(most[p], n)
    expected = []
    for i, groups, links in per_row:
        said = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        expected.append((i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups),
                         len(groups), len(links), sum(docs_with[k] == most[k[0]] for k in links),
                         sum(docs_with[k] for k in links),
                         hashlib.sha256(said.encode()).hexdigest() if groups else ""))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pairs string")
    got = align_tokens(docs.repartition(3), *TOKENIZERS).collect()
    key = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def made_conversations():
    """Made-up turns: shared openings, copies, gaps, nulls and one very long conversation."""
    rng, rows = random.Random(7), []
    for c in [*range(0, 60), *range(100, 130), *range(205, 240), 7000]:
        turns = 70 if c in (0, 7000) else rng.randrange(1, 9)
        for t in range(turns):
            rows.append((c, None if rng.random() < .05 else t, rng.choice(["user", None, "bot"]),
                         rng.choice(["hi", "so", None, "", "a longer text", f"{c}"])))
    rows += [(c, t, "user", f"copied {t}") for c in range(300, 340) for t in range(9)]
    return rows + rows[5:9]


@pytest.mark.parametrize("width", [3, 8])
def test_trie_of_conversations(spark, width):
    rows = made_conversations()
    original = defaultdict(list)
    for c, t, role, text in rows:
        original[c].append((t is not None, t, role or "", text or ""))
    for turns in original.values():
        turns.sort()
    built = {}
    for c in original:
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(t[2:] for t in [*original.get(c - c % 100, [])[:h], *original[c][h:]])
    members = defaultdict(list)
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members[built[c][:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        kids = children[path]
        below[path] = (sum(below[k][0] for k in kids) if kids else 1, own + sum(below[k][1] for k in kids))
    expected = []
    for path, of in members.items():
        ends = ",".join(str(c) for c in of if len(built[c]) == len(path))
        expected.append((of[0], len(path), members[path[:-1]][0] if path else None, len(of),
                         len(children[path]), *below[path], hashlib.sha256(ends.encode()).hexdigest()))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = graft_openings(ordered_turns(table.withColumn("p", F.lit("x")).repartition(4)),
                           F.col("conv_id") - F.col("conv_id") % 100,
                           F.crc32(F.col("conv_id").cast("string")) % 6)
    assert sorted(map(tuple, prefix_trie(turns, width).collect())) == sorted(expected)


def test_trie_without_conversations(spark):
    table = spark.createDataFrame([(None, 1, "user", "no conversation")],
                                  "conv_id long, turn long, role string, text string")
    assert prefix_trie(ordered_turns(table)).collect() == []
