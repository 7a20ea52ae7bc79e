"""Leaked benchmark items against a brute-force version (texts made up for the test)."""

from __future__ import annotations

import random
import re

from estatelens.llm.decontamination import leaks, without_leaks


def shingles(text, width):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}, len(words)


def brute_force(docs, items):
    found = {}
    for item_id, text in items:
        width = min(5, shingles(text, 1)[1])
        own = shingles(text, width)[0] if width else set()
        for doc_id, body in docs:
            n = len(own & shingles(body, width)[0]) if own else 0
            if own and n >= 0.8 * len(own):
                found[doc_id, item_id] = max((n / len(own), n, len(own)), found.get((doc_id, item_id), (0, 0, 0)))
    return {(d, i, n, m) for (d, i), (_, n, m) in found.items()}


def made_up_tables():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcéß1") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(40)] + [(90, None), (91, ""), (92, "?!"), (0, "one more text of this item id")]
    items.append(items[3])
    docs = [(0, None), (1, ""), (2, "-- ")]
    for i in range(3, 120):
        words = [word() for _ in range(rng.choice([0, 5, 400]))]
        for _ in range(rng.randint(0, 3)):
            part = (rng.choice(items)[1] or "").upper().split()
            part = part[rng.randint(0, 2) :]
            for _ in range(rng.randint(0, 2)):
                if part:
                    part[rng.randrange(len(part))] = word()
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words)))
    return docs, items


def test_matches_brute_force(spark):
    docs, items = made_up_tables()
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, words string").repartition(3)
    b = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    expected = brute_force(docs, items)
    got = leaks(d, b).collect()
    assert {tuple(r)[:4] for r in got} == expected and len(got) == len(expected) > 30
    clean = without_leaks(d, b)
    assert clean.columns == d.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted({i for i, _ in docs} - {r[0] for r in expected})


def test_runs_without_python(spark):
    docs, items = made_up_tables()
    plan = leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert not re.search("Python|Pandas|Arrow", plan._jdf.queryExecution().executedPlan().toString())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words that stay here now")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert leaks(docs, items).count() == 0 and without_leaks(docs, items).count() == 1
    assert leaks(docs.limit(0), docs.select(docs.doc_id.alias("item_id"), "text")).count() == 0


def test_rows_without_id_are_judged_by_text(spark):
    item = "seven made up words stand in here"
    rows = [(None, f"before it {item} and after", 1), (None, "a clean text of some other words", 2), (None, None, 3), (5, item, 4), (6, "clean", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaked int")
    clean = without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert clean.columns == docs.columns and sorted(r["leaked"] for r in clean.collect()) == [2, 3, 5]
