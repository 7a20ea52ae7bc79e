"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of a sample of its
labelled text.  A text is parsed greedily against it: each phrase is the longest
match with the sample, then the next phrase begins.  The fewer phrases a text
needs, the closer it is to the language.  A small sample has shorter matches, so a phrase
counts with the bits that name a place in the sample; the lowest sum wins.  All
texts of a batch advance together, one byte at a time, through transition arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Runs of anything but letters and their marks, such as accents and vowel signs.
NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
PART = 512
TASK_BYTES = 8 << 20


def normalised(text: str | None) -> bytes:
    """Lower-case letters in UTF-8, anything else as single spaces.  Marks alone are no text."""
    found = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return found.encode() if any(map(str.isalpha, found)) else b""


def suffix_automaton(text: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the smallest automaton of all substrings; row 0 is the start, 0 means none."""
    steps, link, length, last = [[0] * width], [-1], [0], 0
    for c in text.tolist():
        new, p = len(steps), last
        steps.append([0] * width)
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and not steps[p][c]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(steps[q].copy())
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and steps[p][c] == q:
                    steps[p][c] = copy
                    p = link[p]
        last = new
    return np.array(steps, dtype=np.int32)


@dataclass(frozen=True)
class LanguageModel:
    classes: np.ndarray
    #: Per language: at state and byte class, twice the next state's row, plus one where a new phrase begins.
    parses: dict[str, np.ndarray]
    #: Per language: what a phrase costs, the bits that name a place in its sample.
    costs: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, bytes]) -> LanguageModel:
        seen = sorted(set(b"".join(samples.values())))
        classes = np.full(256, len(seen) + 1, dtype=np.int32)
        classes[seen] = np.arange(1, len(seen) + 1)
        width, parses = len(seen) + 2, {}
        for language, sample in sorted(samples.items()):
            steps = suffix_automaton(classes[np.frombuffer(sample, np.uint8)], width)
            fresh = steps == 0
            fresh[0] = True
            parse = np.where(fresh, steps[0], steps) * (2 * width) + fresh
            parse[:, 0] = np.arange(len(steps)) * (2 * width)  # padding changes nothing
            parses[language] = parse.astype(np.int32).ravel()
        return cls(classes, parses, np.log2([len(samples[language]) + 1 for language in parses]))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """How many phrases each text needs (rows), by language (columns); long texts are parsed in parts."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        parts = np.maximum(-(-sizes // PART), 1)
        first = np.cumsum(parts) - parts
        padded = np.zeros(int(parts.sum()) * PART, dtype=np.int32)
        data = self.classes[np.frombuffer(b"".join(texts), np.uint8)]
        padded[np.arange(len(data)) + np.repeat(first * PART - (np.cumsum(sizes) - sizes), sizes)] = data
        columns = np.ascontiguousarray(padded.reshape(-1, PART).T)
        found = []
        for parse in self.parses.values():
            state, count = np.zeros(columns.shape[1], np.int32), np.zeros(columns.shape[1], np.int32)
            for column in columns:
                state = parse[state + column]
                count += state & 1
                state >>= 1
            found.append(np.add.reduceat(count, first))
        return np.stack(found, axis=1)


def fit(docs: DataFrame, sample_bytes: int = 40_000, sample_docs: int = 64) -> LanguageModel:
    """Learn each language from ``docs`` (doc_id, text, lang).

    Of each language, at most ``sample_docs`` documents are used, one from each of
    as many hash ranges, and ``sample_bytes`` of their text in equal shares.
    A hash picks where in the text a share begins, as many texts open alike.
    Rows without text or language don't count.
    """
    share = max(1, sample_bytes // sample_docs)
    known = docs.where("text is not null and lang is not null and doc_id is not null")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(sample_docs)).alias("place")
    # A document's rank by hash decides; texts of a few words say little.
    start = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - 4 * share, F.lit(0)) + 1) + 1
    part = F.substring("text", start.cast("int"), F.lit(4 * share))
    known = known.select("lang", place, part.alias("text"), F.xxhash64("doc_id", F.lit(1)).alias("h"))
    rank = F.struct((F.length("text") < share).alias("short"), "h", "text").alias("pick")
    picked = known.select("lang", "place", rank).groupBy("lang", "place").agg(F.min("pick").alias("pick")).collect()
    samples: dict[str, list[bytes]] = {}
    for r in sorted(picked, key=lambda r: (r["lang"], r["place"])):
        if text := normalised(r["pick"]["text"]):
            samples.setdefault(r["lang"], []).append(text)
    return LanguageModel.learn({k: b" ".join(t[: max(share, sample_bytes // len(v))] for t in v)[:sample_bytes] for k, v in samples.items()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score.

    ``lang_pred`` is "und" with score 0 for texts that are null or have no
    letters, and if no language was learned.  Ties go to the first language in
    alphabetical order.  The score, from 0.5 to 1, is the runner-up's share of
    the phrases that the best two need.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shipped.value.parses, UNKNOWN], dtype=object)
        for batch in batches:
            texts = [normalised(t.as_py()) for t in batch.column("text")]
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            sizes = np.cumsum([len(t) for t in texts]) // TASK_BYTES
            for turn in np.unique(sizes) if len(names) > 1 else []:
                rows = np.array([i for i in np.flatnonzero(sizes == turn) if texts[i]], dtype=np.int64)
                if len(rows):
                    count = shipped.value.phrases([texts[i] for i in rows]) * shipped.value.costs
                    best[rows] = count.argmin(axis=1)
                    two = np.sort(np.c_[count, np.full(len(rows), 10 * count.max())] if count.shape[1] == 1 else count, axis=1)[:, :2]
                    score[rows] = two[:, 1] / two.sum(axis=1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
