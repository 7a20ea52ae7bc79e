"""Near duplicates by SimHash, found by range join over bit counts.

A fingerprint has a bit set where over half the hashes of a text's word
shingles have it.  Two fingerprints link if they differ in few bits.  To find
links without comparing all pairs, each fingerprint becomes a point: the number
of set bits in each of its segments.  Flipping one bit moves the point by one
step along one axis, so the Manhattan distance of two points never exceeds the
number of differing bits.  Fingerprints whose points lie that close share a cell
when both also enter the cells half the way around them; the exact bit distance
then decides.  Equal fingerprints are one row throughout, so a group of copies
costs no more than a single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.components import connected_components
from estatelens.session import shared_dir

BITS, SEGMENTS = 64, 16
SEGMENT_BITS = BITS // SEGMENTS
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of a text; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(len(words) - words_per_shingle, 0)
    set_bits = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, last + 1, SHINGLES_AT_ONCE):
        until = min(begin + SHINGLES_AT_ONCE, last + 1)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + words_per_shingle]), HASH_SEED) for i in range(begin, until)]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > last + 1, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every document, over its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _cells(fp: Column, reach: int) -> Column:
    """The cells within ``reach`` steps of a fingerprint's point, as numbers in base SEGMENT_BITS + 1."""
    base = SEGMENT_BITS + 1
    digit = [F.bit_count(F.shiftrightunsigned(fp, SEGMENT_BITS * i).bitwiseAND(F.lit(2**SEGMENT_BITS - 1))).cast("long") for i in range(SEGMENTS)]
    home = sum((d * F.lit(base**i) for i, d in enumerate(digit)), F.lit(0).cast("long"))
    cells = F.array(home)
    for _ in range(reach):
        # A cell's own digits say where it can still move.
        moves = F.array(*[F.lit(base**i) for i in range(SEGMENTS)])
        cells = F.array_distinct(
            F.flatten(
                F.transform(
                    cells,
                    lambda c: F.concat(
                        F.array(c),
                        F.transform(F.filter(moves, lambda m: F.floor(c / m) % base < SEGMENT_BITS), lambda m: c + m),
                        F.transform(F.filter(moves, lambda m: F.floor(c / m) % base > 0), lambda m: c - m),
                    ),
                )
            )
        )
    return cells


def links(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs a, b of distinct values of ``fingerprint`` that differ in at most ``max_bits`` bits."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    enter = lambda name, reach: classes.select(F.col("fingerprint").alias(name), F.explode(_cells(F.col("fingerprint"), reach)).alias("cell"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # With an uneven distance either end may be the one that reaches further.
    ordered = F.col("a") < F.col("b") if near == far else F.col("a") != F.col("b")
    found = enter("a", near).join(enter("b", far), "cell").where(ordered & close)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``docs`` has doc_id (a unique integer) and text.  Returns doc_id, fingerprint
    and component_id: the smallest doc_id that a chain of links reaches, the
    document's own included.  Null texts and texts without words have
    fingerprint zero and link like any other.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, words_per_shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
