"""Toxicity scores from a classifier that is indifferent to who is talked about.

A logistic regression over the distinct words of a text and their beginnings,
fitted on labelled documents.  Labelled data tends to mention some groups mostly
in abuse, so a plain classifier learns their names as toxic.  Against that, each
identity term in the labelled texts is swapped for every other term of its kind,
and the fit pays for the change in score.  Neutral mentions then score alike,
whichever group they name.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from estatelens.session import stored

PREFIXES = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
WORDS_REMEMBERED = 500_000
STEPS, RATE = 400, 0.1

#: Terms that name groups of people, by kind; the terms of a kind can stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens", "natives"),
    ("old", "young", "disabled", "blind", "deaf"),
)


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def score(self, text: str | None, known: dict[str, float] | None = None) -> float:
        """Score from 0 to 1; ``known`` remembers the weights of words between texts."""
        known, total = {} if known is None else known, self.bias
        for word in set(WORD.findall((text or "").lower())):
            weight = known.get(word)
            if weight is None:
                weight = known[word] = self.word_weight(word)
            total += weight
        return 1 / (1 + math.exp(-min(max(total, -500.0), 500.0)))


def word_features(word: str) -> list[str]:
    return [word] + [f"{word[:n]}*" for n in PREFIXES if len(word) > n]


def _sample(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Up to so many labelled ids of each class, picked by hash."""
    pick = lambda label: labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
    return pick(1).union(pick(0))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 6000, max_features: int = 4000, swap_weight: float = 1.0) -> ToxicityModel:
    """Fit on the labelled documents (``labels``: doc_id and label, 0 or 1).

    At most ``rows_per_class`` documents of each class are used, which bounds
    what the driver holds; the share of toxic documents comes from all labels.
    Without labels of both classes every text scores the share of toxic labels.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).dropDuplicates(["doc_id"])
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    bias = math.log(share / (1 - share))
    if len(totals) < 2:
        return ToxicityModel(bias, {})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample's size is bounded by its parameter, so it can go to every task.
    sample = stored(texts.join(F.broadcast(_sample(labels, rows_per_class)), "doc_id"))
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("word <> ''")
    parts = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIXES]
    named = words.select("label", F.explode(F.array("word", *parts)).alias("feature")).where("feature is not null")
    counts = named.groupBy("feature").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where("n >= 5")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(bias, {})
    common = sizes[1] / (sizes[0] + sizes[1])
    distance = F.abs(F.col("toxic") - F.col("n") * common) / F.sqrt(F.col("n") * common * (1 - common))
    chosen = counts.withColumn("z", distance).where("z > 4").orderBy(F.desc("z"), "feature").limit(max_features)
    features = {r["feature"] for r in chosen.collect()} | {f for kind in IDENTITY_TERMS for t in kind for f in word_features(t)}
    number = {f: i for i, f in enumerate(sorted(features))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = (number.get(f) for w in set(WORD.findall(text.lower())) for f in word_features(w))
                rows.append([i for i in found if i is not None])
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "found": pa.array(rows, pa.list_(pa.int32()))})

    table = sample.select("text", "label").mapInArrow(encode, "label int, found array<int>").toArrow()
    found = table.column("found").combine_chunks()
    column = found.flatten().to_numpy()
    row = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    label = table.column("label").to_numpy().astype(float)
    weights, offset = _regression(row, column, label, len(number), _swaps(column, number), swap_weight)
    # The sample has more toxic documents than the corpus; the bias makes up for it.
    offset += bias - math.log(common / (1 - common))
    return ToxicityModel(offset, {f: float(weights[i]) for f, i in number.items() if abs(weights[i]) > 1e-3})


def _swaps(column: np.ndarray, number: dict[str, int]) -> list[tuple[list[int], list[int], int]]:
    """For each identity term in the texts and each other term of its kind: their features, and how many texts have the first."""
    seen = np.bincount(column, minlength=len(number))
    ids = lambda term: [number[f] for f in word_features(term)]
    return [(ids(a), ids(b), int(seen[number[a]])) for kind in IDENTITY_TERMS for a in kind for b in kind if a != b and seen[number[a]]]


def _regression(row, column, label, width, swaps, swap_weight) -> tuple[np.ndarray, float]:
    """Minimise log loss plus ridge plus the squared score change of all swaps (Adam)."""
    weights, n = np.zeros(width + 1), len(label)
    change = np.zeros((len(swaps), width + 1))
    for k, (a, b, _) in enumerate(swaps):
        np.add.at(change[k], a, 1)
        np.add.at(change[k], b, -1)
    often = np.array([s[2] for s in swaps], dtype=float) / n
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        total = np.bincount(row, weights[column], n) + weights[-1]
        miss = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - label) / n
        slope = np.r_[np.bincount(column, miss[row], width), miss.sum()]
        slope[:-1] += 1e-4 * weights[:-1]
        slope += 2 * swap_weight * ((often * (change @ weights)) @ change) if len(swaps) else 0
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts score by the bias alone."""
    known: dict[str, float] = {}

    def run(texts: pd.Series) -> pd.Series:
        if len(known) > WORDS_REMEMBERED:
            known.clear()
        return texts.map(lambda t: model.score(t, known)).astype(float)

    return F.pandas_udf(run, DoubleType())(F.coalesce(text.cast("string"), F.lit("")))
