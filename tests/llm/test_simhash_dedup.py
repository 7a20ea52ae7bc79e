"""SimHash groups against a brute-force version (texts made up for the test)."""

from __future__ import annotations

import random

import pytest
import xxhash

from estatelens.llm import simhash_dedup as sh
from estatelens.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeÄé") for _ in range(4))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one two"), (5, "ONE Two")]
    for i in range(6, 90):
        if i % 3 and i > 10:
            words = rng.choice(rows[8:])[1].split() if len(rows) > 9 else [word()]
            words[rng.randrange(len(words))] = word()
            rows.append((i, " ".join(words)))
        else:
            rows.append((i, " ".join(word() for _ in range(300))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string").repartition(3)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints, 2)
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in sh.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) < len(prints) - 3


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_are_complete(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, -1}
    for _ in range(25):
        v = rng.getrandbits(64)
        for _ in range(4):
            values.add(v - 2**64 if v >> 63 else v)
            v ^= 1 << rng.randrange(64)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in sh.links(frame, max_bits).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}


def test_long_chain_and_empty(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert sh.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
