"""Packing of tokenised documents into fixed-length training sequences.

Which lengths go together is a cutting-stock problem: the sequences are the
stock, the pieces of documents the orders.  Piece lengths are counted in steps
of a few tokens; a linear program over patterns (how many pieces of each length
class one sequence takes) minimises the number of sequences.  Patterns are
generated as needed: the program's prices make finding the best new one a
knapsack problem, solved by dynamic programming.  The driver only sees the
histogram, whose size the capacity bounds.  Rounded down, the solution says how
many sequences follow each pattern; what that leaves over, a few hundred
sequences at most, is filled largest piece first.  Pieces are then ranked within
their length class, and rank intervals map them to sequences.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.session import shared_dir, shuffle_partitions

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REFACTOR_EVERY = 200
#: On much longer white space the fast encoder overflows its stack.
LONG_TEXT = 100_000
LONG_SPACE = re.compile(r"\s{%d}" % (LONG_TEXT // 2))


def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE vocabulary, given as the JSON text of a ``tokenizers`` file.

    Gives the ids that ``tokenizers`` gives, several times as fast.
    """
    spec = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # The file writes each byte as one character: itself if printable, else from 256 up.
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def has_long_space(text: str) -> bool:
    """Whether only the slower encoder of ``tokenizers`` can read a text."""
    return len(text) >= LONG_TEXT and LONG_SPACE.search(text) is not None


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Each document's token ids, cut into pieces of at most ``capacity``.

    ``end_id`` follows each document's own ids; a null text has no others.
    Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), doc_tokens
    and, if asked for, ids in that binary form.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shipped.value)
        marks = encoding.special_tokens_set
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                if has_long_space(text):
                    found = Tokenizer.from_str(shipped.value).encode(text, add_special_tokens=False).ids
                else:
                    found = encoding.encode(text, allowed_special="all") if any(m in text for m in marks) else encoding.encode_ordinary(text)
                found.append(end_id)
                ids = np.array(found, dtype="<u4")
                for start in range(0, len(ids), capacity):
                    raw = ids[start : start + capacity].tobytes()
                    rows.append((doc_id, start, len(raw) // 4, zlib.crc32(raw), len(ids), raw if with_ids else None))
            columns = [list(c) for c in zip(*rows)] or [[]] * 6
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            types = [pa.int64()] * 5 + [pa.binary()] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of highest total price that fits (unbounded knapsack)."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fit = sizes <= r
        if not fit.any():
            continue
        gain = value[r - sizes[fit]] + prices[fit]
        k = int(np.argmax(gain))
        if gain[k] > value[r - 1] + 1e-12:
            value[r], taken[r] = gain[k], k
        else:
            value[r], taken[r] = value[r - 1], -1
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            pattern[taken[r]] += 1
            r -= int(sizes[taken[r]])
    return float(value[room]), pattern


def cutting_patterns(sizes: list[int], counts: list[int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces taken of each size) and how many sequences follow each; all pieces are placed.

    ``sizes`` are distinct, ascending and at most ``room``.
    """
    size, demand = np.array(sizes), np.array(counts, dtype=float)
    if not len(size):
        return []
    columns = np.diag((room // size).astype(float))
    inverse = np.linalg.inv(columns)
    used = inverse @ demand
    pivots = 0
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, size, room)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(ratio))
        columns[:, leaves] = pattern
        pivots += 1
        if pivots % REFACTOR_EVERY:
            row = inverse[leaves] / change[leaves]
            inverse -= np.outer(change, row)
            inverse[leaves] = row
        else:
            inverse = np.linalg.inv(columns)
        used = np.maximum(inverse @ demand, 0)
    whole = np.floor(used + 1e-6).astype(np.int64)
    left = np.array(counts) - (columns.astype(np.int64) @ whole)
    for k in np.flatnonzero(left < 0):  # rounding took one too many
        for j in np.flatnonzero((columns[k] > 0) & (whole > 0)):
            while left[k] < 0 and whole[j] > 0:
                whole[j] -= 1
                left += columns[:, j].astype(np.int64)
    plan = [({sizes[i]: int(columns[i, j]) for i in np.flatnonzero(columns[:, j])}, int(whole[j])) for j in np.flatnonzero(whole)]
    while left.any():
        free, taken = room, {}
        for i in np.flatnonzero(left)[::-1]:
            if n := min(int(left[i]), free // sizes[i]):
                taken[sizes[i]] = n
                free -= n * sizes[i]
        copies = min(int(left[sizes.index(s)]) // n for s, n in taken.items())
        for s, n in taken.items():
            left[sizes.index(s)] -= n * copies
        plan.append((taken, copies))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, step: int = 16) -> DataFrame:
    """Place pieces (doc_id, start, length and any more columns) into sequences of at most ``capacity``.

    Adds sequence_id and offset: a sequence's pieces follow one another from 0
    without gaps.  ``step`` is the width of a length class, a divisor of
    ``capacity``; smaller steps waste less and make the linear program larger.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    size, buckets = F.ceil(F.col("length") / step).cast("int"), max(64, shuffle_partitions(spark))
    pieces = pieces.withColumns({"_size": size, "_bucket": F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)).cast("int")}).checkpoint()
    counts = pieces.groupBy("_size", "_bucket").agg(F.count("*").alias("n")).checkpoint()
    histogram = sorted(tuple(r) for r in counts.groupBy("_size").agg(F.sum("n")).collect())
    plan = cutting_patterns([s for s, _ in histogram], [n for _, n in histogram], capacity // step)
    shares, reached, sequence = [], dict.fromkeys((s for s, _ in histogram), 0), 0
    for pattern, copies in plan:
        for s, each in pattern.items():
            shares.append((s, reached[s], reached[s] + each * copies, each, sequence))
            reached[s] += each * copies
        sequence += copies
    shares = spark.createDataFrame(shares, "_size int, _from long, _to long, _each long, _first long")
    # Ranks within a length class: within a bucket of it, after all earlier buckets.  Both tables are bounded by classes and buckets.
    earlier = Window.partitionBy("_size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_size", "_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_size", "_bucket").orderBy("doc_id", "start"))
    ranked = pieces.withColumn("_rank", within).join(F.broadcast(before), ["_size", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))
    placed = ranked.join(F.broadcast(shares), "_size").where("_rank >= _from and _rank < _to")
    placed = placed.withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    return placed.drop("_size", "_bucket", "_rank", "_before", "_from", "_to", "_each", "_first")
