"""Benchmark passages, conversation tries and hard negatives against brute force.

All texts, chat turns and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from rowtide.llm import conversation_trie, hard_negatives, leaked_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTHING = hashlib.sha256().hexdigest()


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks(text: str | None, items: list[tuple], span: int) -> tuple[int, list[str]]:
    """Words of the text inside passages of items, and those items."""
    own, hit, found = words_of(text), set(), set()
    for item, body in items:
        theirs = words_of(body)
        n = min(span, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for at in range(len(own) - n + 1):
            if tuple(own[at:at + n]) in windows:
                hit.update(range(at, at + n))
                found.add(str(item))
    return len(hit), sorted(found)


@pytest.mark.parametrize("span", [10, 4])
def test_leaked_passages(spark, span):
    rng = random.Random(3)
    letters = [rng.choice(["ab", "Cd", "é", "x9", "the"]) + str(rng.randrange(9)) for _ in range(4000)]
    items = [(1, " ".join(letters[:40])), (2, " ".join(letters[30:45])), (10, "Rare, pair"), (11, "soloist"),
             (12, None), (13, "... --"), (14, "a b a b a b a b a b a b a b"), (2, " ".join(letters[30:45]))]
    texts = [None, "", "!?", "RARE-pair here", "one soloist, two soloists", "a b " * 20,
             " ".join(letters[:40]).upper(), "so " + " ".join(letters[20:40]) + " then"]
    for _ in range(60):
        at, n = rng.randrange(60), rng.randrange(1, 30)
        texts.append(" ".join(letters[300:300 + rng.randrange(30)] + letters[at:at + n] + ["end"]))
    texts.append(" ".join(letters * 20))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, row int")
    found = leaked_passages.find_passages(
        docs, spark.createDataFrame(items, "item_id int, text string"), span)
    rows = found.withColumn("n_hit", leaked_passages.covered_words()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["n_hit"], row["items"]) == leaks(texts[row["doc_id"]], items, span)
        assert row["n_words"] == len(words_of(texts[row["doc_id"]]))


def test_no_benchmark_no_leaks(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert [list(r["items"]) for r in leaked_passages.find_passages(docs, items).collect()] == [[], []]
    assert leaked_passages.find_passages(docs.limit(0), items).count() == 0


def trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The nodes of a trie over whole conversations."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in own if len(conversations[c]) == len(path))
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else -1, len(own),
                     len(children.get(path, ())), sum(p not in children for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows)


def made_up_chats() -> dict[int, list[tuple[str, str]]]:
    """Chats that share openings; a third of them are equal."""
    rng, chats = random.Random(8), {}
    for conv in range(0, 600, 2):
        if conv % 3 == 0:
            chats[conv] = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
        else:
            chats[conv] = [(rng.choice(["user", ""]), rng.choice(["hi", "é", "", "why?"]))
                           for _ in range(rng.randrange(1, 7))]
    return chats


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_trie_is_the_same_however_it_is_cut(spark, shards):
    chats = made_up_chats()
    rows = [(c, n, r or None, t or None, 1) for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)],
                                  "conv_id bigint, turn int, role string, text string, depth int")
    paths = conversation_trie.turn_paths(table)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie.prefix_trie(paths).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == trie_rows(chats)


def test_borrowed_openings_and_odd_turns(spark):
    rows = [(10, None, "user", "first"), (10, 1, "user", "a"), (10, 2, None, "b"), (10, 2, None, "b"),
            (11, 1, "user", "own"), (13, 5, None, None), (27, 0, "user", "no base")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    base = [("user", "first"), ("user", "a"), ("", "b"), ("", "b")]
    own = {10: base, 11: [("user", "own")], 13: [("", "")], 27: [("user", "no base")]}
    chats = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 9
        chats[conv] = own.get(conv - conv % 5, [])[:h] + turns[h:]
    found = conversation_trie.prefix_trie(
        conversation_trie.borrow_openings(conversation_trie.turn_paths(table))).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == trie_rows(chats)
    assert conversation_trie.prefix_trie(conversation_trie.turn_paths(table.limit(0))).count() == 0


def best_negatives(rows: list[tuple], positives: int, negatives: int, percent: int) -> list[tuple]:
    """Hard negatives by scoring every pair."""
    width = max(len(v) for _, _, v, _ in rows)
    vectors = {i: np.array([*v, *[0] * (width - len(v))], dtype=object) for i, _, v, _ in rows}
    labels, found = {i: label for i, label, _, _ in rows}, []
    for anchor in {i for i, _, _, is_anchor in rows if is_anchor}:
        scored = sorted((-int(vectors[anchor] @ v), i) for i, v in vectors.items() if i != anchor)
        near = [(-s, i) for s, i in scored if labels[i] == labels[anchor]][:positives]
        for score, positive in near:
            far = [(-s, i) for s, i in scored if labels[i] != labels[anchor]
                   and percent * score <= -100 * s <= 100 * score][:negatives]
            found += [(anchor, positive, n, i, score, s) for n, (s, i) in enumerate(far, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 1000, 1 << 40])
def test_hard_negatives(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(2)
    centres = rng.integers(-size, size, (4, 9))
    limit = min(size, 1 << 26)  # keeps the sums within 64 bits
    rows = []
    for i in range(400):
        vector = (centres[rng.integers(4)] + rng.integers(-size, size, 9) // 2) % (2 * limit) - limit
        rows.append((i, int(rng.integers(3)) % 2, [int(x) for x in vector[:9 if i % 50 else 4]], i % 9 == 0))
    odd = [(None, 1, [1], True), (900, None, [1], True), (901, 1, None, True), rows[9]]
    table = spark.createDataFrame([*rows, *odd], "id bigint, label bigint, vector array<bigint>, is_anchor boolean")
    found = hard_negatives.mine_hard_negatives(table, 4, 3, 60)
    assert sorted(map(tuple, found.collect())) == best_negatives(rows, 4, 3, 60)
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_vectors_with_missing_parts_are_left_out(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([math.inf],), ([None],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(hard_negatives.scaled(table.v)).collect()] == [
        [128, -1], None, None, None, None, []]
