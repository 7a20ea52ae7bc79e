"""Repeated lines and runs of lines.

Every line has a name of its own, so each line that stands earlier is found, on
its own or not.  Runs, found by winnowing, take the blank lines between repeated
lines with them.

Each pair of neighbouring lines has a hash; of every few pairs in a row the one
with the smallest hash is chosen.  That choice depends on the lines alone, so a
run of lines that stands in two places has chosen pairs in common.  Equal pairs
are brought together, each match is extended line by line to both sides, and all
but the first occurrence are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.columns import to_batch, whole_partition


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _later(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Which rows have a name that another row has at an earlier document or line."""
    order = np.lexsort((rows["start"], rows["doc_id"], rows["name"]))
    name, doc, start = (rows[k][order] for k in ("name", "doc_id", "start"))
    later = np.zeros(len(order), dtype=bool)
    if len(order):
        fresh = np.r_[True, name[1:] != name[:-1]]
        first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        later[order] = (doc != doc[first]) | (start != start[first])
    return later


def _runs(text: str, window: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names of a text's runs of lines with the first and last line of each."""
    lines = [(i, s) for i, line in enumerate(text.split("\n")) if (s := line.strip())]
    if not lines:
        return []
    at = np.array([i for i, _ in lines])
    own = np.array([xxhash.xxh64_intdigest(s) for _, s in lines], dtype=np.uint64)
    found = [(own, at, at)]
    pairs = _joined(own[:-1], own[1:])
    if len(pairs) >= window:
        chosen = np.unique(np.arange(len(pairs) - window + 1) + np.lib.stride_tricks.sliding_window_view(pairs, window).argmin(axis=1))
    else:
        chosen = np.arange(len(pairs))
    found.append((pairs[chosen], at[chosen], at[chosen + 1]))
    # A longer run has a name of its own, so extending a match means finding the longer name elsewhere too.
    for to_left in (True, False):
        first, last, name = chosen, chosen + 1, pairs[chosen]
        for _ in range(window - 1):
            inside = first > 0 if to_left else last < len(at) - 1
            first, last, name = first[inside], last[inside], name[inside]
            first, last = (first - 1, last) if to_left else (first, last + 1)
            name = _joined(name, own[first]) if to_left else _joined(~own[last], name)
            found.append((name, at[first], at[last]))
    return found


def repeated_lines(docs: DataFrame, window: int = 2) -> DataFrame:
    """Runs of lines of each document that stand earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    Found is every such line, however short.  Lines are equal if they are without
    white space at their ends.  Blank lines don't count, but go with a repeated run
    around them: always if it has at least ``window`` + 1 lines, else if winnowing
    chooses it.  Returns doc_id, start and stop (line
    numbers from 0, stop exclusive); runs may overlap.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (name, np.full(len(name), doc_id), first, last)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for name, first, last in _runs(text.as_py() or "", window)
            ]
            if not found:
                continue
            name, doc_id, start, stop = (np.concatenate(x) for x in zip(*found))
            rows = {"name": name.view(np.int64), "doc_id": doc_id, "start": start, "stop": stop + 1}
            # What repeats within the batch is settled here; of each name one row goes on, so no name gathers many.
            later = _later(rows)
            spread = _joined(rows["start"].astype(np.uint64), rows["doc_id"].astype(np.uint64)).view(np.int64)
            yield to_batch(**rows | {"name": np.where(later, spread, rows["name"]), "later": later})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is None:
            return
        settled = rows.pop("later")
        later = settled.copy()
        later[~settled] = _later({k: v[~settled] for k, v in rows.items()})
        yield to_batch(**{k: rows[k][later] for k in ("doc_id", "start", "stop")})

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = texts.mapInArrow(emit, "name long, doc_id long, start long, stop long, later boolean")
    return runs.repartition("name").mapInArrow(compare, "doc_id long, start long, stop long")


def without_repeated_lines(docs: DataFrame, window: int = 2) -> DataFrame:
    """The documents with later repeats of lines deleted, all columns and rows kept.

    A document that only repeats earlier ones ends up with an empty text; a null
    text stays null.
    """
    runs = repeated_lines(docs, window).distinct()
    gone = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("_gone"))
    # Spark's own functions cut the texts: with a Python worker fed by the join, a task was seen not to end.
    lines = F.when(gone["_gone"].isNotNull(), F.split(docs["text"], "\n", -1))
    # As a struct, the documents may have columns of any name.
    found = docs.join(gone, "doc_id", "left").select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), gone["_gone"].alias("gone"), lines.alias("lines"))
    numbers = F.sequence(F.lit(0).cast("long"), F.size("lines").cast("long") - 1)
    cut = F.flatten(F.transform("gone", lambda run: F.sequence(run["start"], run["stop"] - 1)))
    stay = F.transform(F.array_except(numbers, cut), lambda i: F.get("lines", i.cast("int")))
    text = F.when(F.col("lines").isNull(), F.col("doc")["text"]).otherwise(F.array_join(stay, "\n"))
    return found.select([(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
