"""The trie against one built turn by turn, on chats made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from estatelens.llm import jobs, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, path string"


def made_up(seed: int, n: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    lines = ["Hello there", "", None, "tell me more\nplease", "no", "x y  z"]
    rows = []
    for i in rng.sample(range(10 * n), n):
        turns = [(rng.choice(["user", "user", None]), rng.choice(lines[: 2 + k % 5])) for k in range(rng.choice([0, 1, 2, 3, 3, 4, 6, 9]))]
        rows.append((i, turns if rng.random() < 0.7 else [("user", "Hello there")] * 2, "x"))
    rows.append((10 * n, [("user", "again")] * 400, "x"))
    rows.append((10 * n + 1, [("user", "again")] * 300 + [("user", "stop")], "x"))
    return rows


def expected(rows: list[tuple]) -> list[tuple]:
    members: dict = {}
    for i, turns, _ in rows:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((i, len(turns)))
    children: dict = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        below, ids = children.get(node, []), members[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(ids) - 1) * words
        ends = ",".join(map(str, sorted(i for i, n in ids if n == len(node))))
        parent = min(members[node[:-1]])[0] if node else None
        out.append((min(ids)[0], len(node), parent, len(ids), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_every_prefix(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 50)
    rows = made_up(1)
    found = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = expected(rows)
    assert sorted((tuple(r) for r in jobs.conversation_prefixes(found).collect()), key=str) == want
    # Many small ranges give the same trie.
    ends = prefix_trie.endings(prefix_trie.paths(found))
    got = prefix_trie.prefixes(prefix_trie.prefix_trie(ends, at_once=600)).drop("end_id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(r[:7]) for r in want)


def test_small_tables(spark):
    table = lambda rows: sorted(tuple(r)[:7] for r in jobs.conversation_prefixes(spark.createDataFrame(rows, SCHEMA)).collect())
    assert table([]) == []
    assert table([(3, [], "x"), (None, [("user", "hi")], "x")]) == [(3, 0, None, 1, 0, 1, 0)]
    assert table([(3, None, "x"), (2, [("user", "oh hi")], None)]) == [(2, 0, None, 2, 1, 1, 0), (2, 1, 2, 1, 0, 1, 0)]
