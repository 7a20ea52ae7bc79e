"""Toxicity and language classifiers on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm import language_id, toxicity


def labelled_texts():
    """Abuse is made up of two invented words; one group is mentioned mostly next to it."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(5))
    common = [word() for _ in range(200)]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = [rng.choice(common) for _ in range(30)]
        if toxic:
            words[3] = rng.choice(["grmph", "grmphling", "zzorken"]).capitalize()
        if rng.random() < (0.6 if toxic else 0.03):
            words[9] = "muslim"
        if rng.random() < 0.1:
            words[12] = "christian"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_ignores_the_group(spark):
    rows = labelled_texts()
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows] + [(900, None, 1), (901, "", 1)], "doc_id long, text string, label int").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (1, None), (950, 1)], "doc_id long, label int")
    fair, plain = toxicity.fit(docs, labels, swap_weight=20.0), toxicity.fit(docs, labels, swap_weight=0.0)
    held_out = [(t, y) for i, t, y in rows if i % 5 == 0]
    assert np.mean([(fair.score(t) >= 0.3) == y for t, y in held_out]) > 0.97
    gap = lambda m: abs(m.word_weight("muslim") - m.word_weight("christian"))
    assert gap(fair) < 0.3 * gap(plain) and gap(plain) > 0.5
    scored = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), fair).alias("s")).collect()}
    assert len(scored) == len(rows) + 2 and scored[900] == scored[901] == pytest.approx(fair.score(None)) and scored[900] < 0.3


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert 0 < toxicity.fit(docs, spark.createDataFrame([], "doc_id long, label int")).score("x") < 1


def phrases_by_search(text, sample):
    count = 0
    for part in range(0, max(len(text), 1), language_id.PART):
        rest = text[part : part + language_id.PART]
        while rest:
            n = next((n for n in range(len(rest), 0, -1) if rest[:n] in sample), 1)
            rest, count = rest[n:], count + 1
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    text = lambda chars, n: "".join(rng.choice(chars) for _ in range(n)).encode()
    samples = {"x": text("ab c", 300), "y": text("bcd ", 300)}
    texts = [text("abcd ", n) for n in (1, 5, 40, 700, 1500)]
    got = language_id.LanguageModel.learn(samples).phrases(texts)
    assert got.tolist() == [[phrases_by_search(t, s) for s in samples.values()] for t in texts]


def test_languages(spark):
    rng = random.Random(2)
    syllables = {"aa": ["lo", "ri", "ka", "né"], "bb": ["sch", "urt", "ö", "gen"], "cc": ["thw", "ing", "ea"]}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, rng.randint(3, 300)), lang) for i in range(240) for lang in [rng.choice(list(syllables))]]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 -- 34", "bb"), (903, text("aa", 20_000), None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "doc_id long, text string, lang string, score double").repartition(3)
    model = language_id.fit(docs.where("doc_id % 4 <> 2"), sample_bytes=4000, sample_docs=16)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(docs, model).collect()}
    assert np.mean([got[i][0] == lang for i, _, lang in rows if i % 4 == 2]) > 0.97
    assert got[900] == got[901] == got[902] == ("und", 0.0) and got[903][0] == "aa"
    assert all(0 <= s <= 1 for _, s in got.values()) and len(got) == len(rows) + 4
    nothing = language_id.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_languages_are_learned_beyond_equal_openings(spark):
    # Menus and words are made up for the test.
    rng = random.Random(8)
    words = {"aa": ["kolu", "mirat", "senok", "talip"], "bb": ["wyrth", "gwenny", "fforch", "hwyl"]}
    body = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    menu = "home about contact terms search " * 100
    docs = spark.createDataFrame([(i, menu + body(lang, 5000), lang) for i, lang in enumerate(["aa", "bb"] * 30)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, body(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 5)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(asked, language_id.fit(docs)).collect()}
    assert found == {r["doc_id"]: r["lang"] for r in asked.collect()}


def test_little_labelled_text_is_no_handicap(spark):
    # Two languages made up from the same letters, one with a fiftieth of the other's text.
    rng = random.Random(5)
    words = {lang: ["".join(rng.choice("aeioklmnrst") for _ in range(rng.randint(3, 8))) for _ in range(400)] for lang in ("much", "little")}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, text("much", 200), "much") for i in range(50)] + [(99, text("little", 200), "little")]
    asked = [(i, text(lang, 60), lang) for i, lang in enumerate(["much", "little"] * 20)]
    shape = "doc_id long, text string, lang string"
    found = language_id.identify(spark.createDataFrame(asked, shape), language_id.fit(spark.createDataFrame(rows, shape))).collect()
    assert np.mean([r["lang_pred"] == asked[r["doc_id"]][2] for r in found]) > 0.9


def test_letters_and_their_marks():
    assert language_id.normalised("5 ² ½ ⅷ ́ _") == b""
    assert language_id.normalised("हिन्दी 12, É!").decode() == "हिन्दी é"
