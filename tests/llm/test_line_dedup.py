"""Deleted lines against brute force (texts made up for the test)."""

from __future__ import annotations

import random

from estatelens.llm.line_dedup import repeated_lines, without_repeated_lines


def covered(rows):
    """Lines that stand earlier."""
    seen, gone = set(), set()
    for i, text in sorted(rows):
        for k, line in enumerate((text or "").split("\n")):
            if line.strip() in seen:
                gone.add((i, k))
            if line.strip():
                seen.add(line.strip())
    return gone


def made_up_texts():
    rng = random.Random(2)
    line = lambda: " ".join(rng.choice(["a", "the", "of", "é"]) for _ in range(rng.choice([2, 3, 4, 12])))
    runs = [[line() for _ in range(rng.randint(1, 7))] for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "\n \n"), (3, "x y\nx y\nx y\nx y")]
    for i in range(4, 80):
        lines = [line() for _ in range(rng.randint(0, 6))] + rng.choice(runs) + [""] + [line()] + rng.choice(runs)
        rows.append((i, "\n".join(lines)))
    return rows


def test_runs_are_found(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, start int").repartition(4)
    blank = {(i, k) for i, t in rows for k, line in enumerate((t or "").split("\n")) if not line.strip()}
    got = {(r["doc_id"], k) for r in repeated_lines(docs).collect() for k in range(r["start"], r["stop"])} - blank
    assert got == covered(rows)
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts.keys() == dict(rows).keys() and texts[0] is None and texts[1] == ""
    for i, text in rows[1:]:
        left = [s for k, s in enumerate(text.split("\n")) if s.strip() and (i, k) not in got]
        assert [s for s in texts[i].split("\n") if s.strip()] == left


def test_short_line_repeated_alone(spark):
    rows = [(1, "one\nread more here\ntwo"), (2, "three\nread more here\nfour"), (3, "five\n\none\ntwo\nsix")]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: rows[0][1], 2: "three\nfour", 3: "five\n\nsix"}


def test_empty(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_python_worker_is_fed_by_the_join(spark, capsys):
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "two")], "doc_id long, text string")
    without_repeated_lines(docs).explain()
    above_join = capsys.readouterr().out.split("Join", 1)[0]
    assert above_join and "Python" not in above_join
