"""Byte-exact removal of repeats against a brute-force version (texts made up for the test)."""

from __future__ import annotations

import random

import pytest

from estatelens.llm import substring_dedup as sd


def brute_force(rows, length):
    first = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p : p + length], i)
    out = {}
    for i, b in texts.items():
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            if first[b[p : p + length]] < i:
                gone[p : p + length] = [True] * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), runs)
    return out


def made_up_texts(seed, count=60):
    rng = random.Random(seed)
    words = ["the", "of", "éa", "ing", "tion", "zu", "ß", "or", "\n", "a"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    passages = [text(rng.randint(3, 30)) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "ab" * 200), (4, "x" + "ab" * 90)]
    for i in range(5, count):
        kind = rng.random()
        if kind < 0.2 and len(rows) > 8:
            copy = list(rng.choice(rows[5:])[1])
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice("qxyz")
            rows.append((i, "".join(copy)))
        else:
            rows.append((i, text(rng.randint(5, 60)) + rng.choice(passages) + text(rng.randint(0, 40)) + rng.choice(passages)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,task_bytes,block", [(1, 16 << 20, 1 << 20), (2, 3000, 700), (3, 700, 1 << 20)])
def test_matches_brute_force(spark, seed, task_bytes, block):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, spans string, at int").repartition(3)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in sd.without_repeats(docs, 50, task_bytes, block).collect()}
    assert got == brute_force(rows, 50)


def test_passage_settled_in_one_task_is_found_by_another(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    near, far = [], []
    for i in range(0, 160, 4):
        passage, ending = text(90), text(60)
        copy = text(60) + passage + ending
        # The copy with the greater id comes first; the third text leaves the passage a few bytes further on.
        near += [(i + 2, copy), (i + 1, copy), (i + 3, text(60) + passage + text(60))]
        far.append((i + 1000, text(60) + passage + text(60)))
    tasks = spark.sparkContext.parallelize([near, far], 2).flatMap(lambda rows: rows)
    docs = spark.createDataFrame(tasks, "doc_id long, text string")
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in sd.without_repeats(docs).collect()}
    assert got == brute_force(near + far, 50)


def test_empty_table(spark):
    assert sd.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
