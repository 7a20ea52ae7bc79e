"""Mixing against a plain search for each source's rates, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re

import pytest

from estatelens.llm.source_mixing import mix

SCHEMA = "doc_id long, source string, text string, size string"


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        source = rng.choice(["web"] * 12 + ["books", "code", "Éclair", None, "", "news"])
        n = 4000 if i in (5, 50) else rng.choice([0, 1, 3, 20, 90, 300])
        rows.append((i, source, None if i % 97 == 0 else " \n".join(["word"] * n), "x"))
    return rows


def expected_targets(sizes: dict, weights, most) -> dict:
    """Shares out again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, excess = dict.fromkeys(order, 0.0), set(), float(sum(sizes.values()))
    while excess > 1e-9:
        free = {s: weight[s] for s in order if s not in full}
        for s, w in free.items():
            target[s] += excess * w / sum(free.values())
        excess = 0.0
        for s in free:
            if target[s] > most * sizes[s]:
                excess, target[s] = excess + target[s] - most * sizes[s], most * sizes[s]
                full.add(s)
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_mix(spark, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix(docs.repartition(7)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t, _ in rows}
    by_source: dict = {}
    for i, s, *_ in rows:
        by_source.setdefault(s, []).append(size[i])
    target = expected_targets({s: sum(v) for s, v in by_source.items()}, (1, 2, 3), 3)
    assert sorted(r["doc_id"] for r in got) == sorted(size)
    taken, uneven = dict.fromkeys(by_source, 0), dict.fromkeys(by_source, 0)
    for r in got:
        s = r["source"]
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == sum(by_source[s])
        assert r["target"] == pytest.approx(target[s]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
        uneven[s] += r["size"] > 0 and r["taken"] % r["size"] > 0
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 * target[s] for s in taken)
    assert max(uneven.values()) <= 1
    # The rates have the form that entropy balancing gives, with one multiplier a source.
    for s in by_source:
        low, high = -50.0, math.log(3)
        words = lambda m: sum(n * min(3.0, math.exp(min(m * n, 9.0))) for n in by_source[s])
        for _ in range(200):
            low, high = ((low + high) / 2, high) if words((low + high) / 2) < target[s] else (low, (low + high) / 2)
        for r in got:
            if r["source"] == s and r["size"]:
                assert r["rate"] == pytest.approx(min(3.0, math.exp(min(high * r["size"], 9.0))), rel=1e-3, abs=1e-4)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix(docs.repartition(3)).collect()), key=str)


def test_repeated_rows_and_no_words(spark):
    same = [(1, "a", "one two three", "x")] * 4 + [(None, "b", "four", "x"), (2, None, None, "x")]
    got = mix(spark.createDataFrame(same, SCHEMA)).collect()
    assert len(got) == 6 and sum(r["taken"] for r in got) == 13
    assert [r["taken"] for r in mix(spark.createDataFrame([(1, "a", " ", "x"), (2, "b", None, "x")], SCHEMA)).collect()] == [0, 0]
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []


def test_plan_runs_no_python(spark):
    plan = mix(spark.createDataFrame([(1, "a", "one", "x")], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
