"""The whole pipeline on documents, labels and items made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def write_tables(spark, folder, docs):
    rng = random.Random(9)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, _gone string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("zzorken" in (t or ""))) for i, t, *_ in docs if rng.random() < 0.9]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = "which of these seven invented words stands in the exam paper twice"
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(4)
    text = lambda n: "\n".join(" ".join("".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(12)) for _ in range(n))
    row = lambda i, t: (i, t, "en" if i % 3 else None, "s", len(t) if t else None, "x")
    docs = [row(i, text(8) + ("\nzzorken you" if i % 5 == 0 else "")) for i in range(200)]
    item = "which of these seven invented words stands in the exam paper twice"
    copy = docs[1][1]
    docs += [row(300, None), row(301, ""), row(302, text(3) + " " + item + " " + text(2)), row(303, copy), row(304, copy.replace("\n", " ") + " end")]
    assert write_tables(spark, scratch, docs) == item
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = lambda frame: {r["doc_id"] for r in frame.select("doc_id").collect()}
    before, expected = ids(kept), {i for i, *_ in docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, kept, scratch))
        assert after.columns == kept.columns
        if name == "toxicity":
            expected -= {i for i in range(0, 200, 5)}
        elif name == "line_dedup":
            texts = {r["doc_id"]: r["text"] for r in after.collect()}
            assert texts[303] == "" and texts[300] is None and texts[1] == copy
        elif name == "near_duplicates":
            expected -= {301, 303, 304}  # emptied or null texts form one group
        else:
            expected -= {302}
        assert ids(after) == expected, name
        kept = after
    pieces = corpus_pipeline.run(spark, scratch)
    assert ids(pieces) == expected < before


def test_documents_without_id_stay(spark):
    text = "a text of some words that stands twice in this small table"
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, "quite another one")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, text), (0, "quite another one"), (1, text)]


def test_identical_rows_leave_one(spark):
    one, two = "a text of some words that stands twice in this small table", "quite another text that has no id at all"
    rows = [(1, one, "x"), (1, one, "x"), (1, one, "x"), (2, one, "x"), (3, "the third one stands alone", "x"), (None, two, "x"), (None, two, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_rows string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[4], rows[5], rows[7]]))
