"""Secret spans against the rules' own expressions (all texts and credentials are made up for the test)."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from estatelens.llm import secret_scan as ss


def plain_spans(text):
    found = []
    for rank, rule in enumerate(ss.RULES):
        for m in re.finditer(rule.find, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), rank, m.end(), rule.kind))
    return sorted(found)


def made_up_texts():
    rng = random.Random(8)
    parts = ["password", "PassWd", "secret", "token", "API_key", "apikey", "=", ":", " ", " = ", '"', "'", "AKIA", "AKIAB3", "é", "\n", ",", "ghp_", "-----BEGIN RSA PRIVATE KEY-----", "x"]
    run = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    more = [lambda: run("0123456789abcdef", rng.randint(1, 40)), lambda: run("ABCXYZ019", rng.randint(1, 40)), lambda: run("aZ9+/_.=-", rng.randint(1, 30))]
    texts = [None, "", "token = token = abcdefghijklmnop", "password=" + " " * 5000 + "abcdefghijkl", "f" * 5000, "ſecret=abcdefghijklmn"]
    for _ in range(400):
        texts.append("".join(rng.choice(parts) if rng.random() < 0.7 else rng.choice(more)() for _ in range(rng.randint(1, 60))))
    return texts


def test_matches_the_expressions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in ss.find_secrets(docs).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 300


@pytest.mark.parametrize("lane", [5, 64])
def test_lanes_do_not_matter(monkeypatch, lane):
    automaton = ss.Automaton([r.signal or r.find for r in ss.RULES])
    data = np.frombuffer("\n".join(t or "" for t in made_up_texts()[:60]).encode(), np.uint8)
    whole = automaton.hits(data)
    monkeypatch.setattr(ss, "LANE_BYTES", lane)
    assert set(whole) <= set(automaton.hits(data)) and len(whole)


def test_empty(spark):
    assert ss.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
