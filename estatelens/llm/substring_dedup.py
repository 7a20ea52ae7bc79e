"""Removal of text that already stands in an earlier document, to the byte.

Every byte covered by a ``length``-byte string that also starts in a document
with a smaller id is removed.  The search is prefix doubling as in distributed
suffix sorting: positions carry a name for the string that starts there, Spark
brings equal names together, positions whose name is unique leave, and the rest
get names of longer strings until ``length`` is reached.  Two things keep that
affordable on a large corpus:

* Names are 64-bit hashes of the strings instead of dense ranks, so a longer
  name needs no exchange to look up the rank at the growing offset.
* Only positions that are the smallest of their surroundings (a choice that
  depends on nothing but the text) enter the first rounds.  Each stands for all
  strings of the full length around it, 17 on average.

Rounds: 18 bytes at the chosen positions; then 34 bytes to either side, and the
whole surroundings at once; then single strings of the full length, only where a
repeat begins or ends.  Before each exchange a task keeps one row for a string
it has seen often, so that a passage found in a third of all documents does not
end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.columns import BLOCKS, from_blocks, packed_texts, slices_of, to_batch, to_blocks, unpacked, utf8_bytes
from estatelens.session import shuffle_partitions

GRAM = 18
BLOCK = 1 << 20
TASK_BYTES = 32 << 20
PARTS_PER_PARTITION = 4

COVERED, LEFT, RIGHT = 1, 2, 4
SEEN_LEFT, SEEN_RIGHT = 8, 16
FLAG_BITS = 5
STEP_BITS = 7
AT_SHIFT = FLAG_BITS + 2 * STEP_BITS

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hasher:
    """Hashes of any substring of a block from running sums of its bytes."""

    def __init__(self, block: int, length: int):
        self.block, size = block, block + length
        self.up = _powers(_MULTIPLIER, size)
        self.down = _powers(pow(_MULTIPLIER, -1, 2**64), size)

    def sums(self, block: np.ndarray) -> np.ndarray:
        out = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * self.up[: len(block)], out=out[1:])
        return out

    def names(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((sums[stop] - sums[start]) * self.down[start])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def _anchors(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, length: int, hasher: _Hasher) -> dict[str, np.ndarray]:
    """A row for each chosen position: its name, the names around it, and which strings it stands for."""
    width, half = length - GRAM + 1, (length - GRAM) // 2
    found = []
    for begin in range(0, len(data), hasher.block):
        block = data[begin : begin + hasher.block + length - 1]
        if len(block) < length:
            break
        sums = hasher.sums(block)
        grams = len(block) - GRAM + 1
        names = _mixed((sums[GRAM:] - sums[:grams]) * hasher.down[:grams])
        keyed = (names & ~np.uint64(0xFFFFFF)) | np.arange(grams, dtype=np.uint64)
        chosen = (_smallest_of(keyed, width) & np.uint64(0xFFFFFF)).astype(np.int64)
        first, last = np.searchsorted(offsets, [begin, begin + len(chosen)], side="right") - 1
        last = min(int(last), len(ids) - 1)
        edges = np.clip(offsets[first : last + 2] - begin, 0, len(chosen))
        doc = np.repeat(np.arange(first, last + 1), np.diff(edges))
        inside = np.flatnonzero(np.arange(len(chosen)) + begin + length <= offsets[doc + 1])
        if not len(inside):
            continue
        at = chosen[inside]
        new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        lo, hi, at, doc = inside[new], inside[np.r_[new[1:], len(inside)] - 1], at[new], doc[inside[new]]
        span = hasher.names(sums, lo, hi + length) + (hi - lo).astype(np.uint64) * np.uint64(_MULTIPLIER)
        left = np.where(at - lo >= half, hasher.names(sums, np.maximum(at - half, 0), at + GRAM) % np.uint64(255) + np.uint64(1), np.uint64(0))
        right = np.where(at - hi <= half, hasher.names(sums, at, np.minimum(at + GRAM + half, len(block))) % np.uint64(255) + np.uint64(1), np.uint64(0))
        found.append(
            {
                "name": (names[at] >> np.uint64(16)).view(np.int64),  # 48 bits do, as the names around it count too
                "around": ((span & ~np.uint64(0xFFFF)) | (left << np.uint64(8)) | right).view(np.int64),
                "doc_id": ids[doc],
                "at": ((lo + begin - offsets[doc]) << AT_SHIFT) | ((hi - lo) << (FLAG_BITS + STEP_BITS)) | ((at - lo) << FLAG_BITS),
            }
        )
    if not found:
        return {}
    return {k: np.concatenate([f[k] for f in found]) for k in found[0]}


def _shared(name: np.ndarray, side: np.ndarray, span: np.ndarray, doc: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows share name and side with another span, and the first row of each name and side.

    Of rows with equal spans the smallest document comes first, so the first row is never a covered one.
    """
    order = np.lexsort((doc, span, side, name))
    n, s, x = name[order], side[order], span[order]
    fresh = np.r_[True, (n[1:] != n[:-1]) | (s[1:] != s[:-1])]
    change = np.r_[False, x[1:] != x[:-1]] & ~fresh
    starts = np.flatnonzero(fresh)
    several = np.logical_or.reduceat(change | seen[order], starts)
    shared, first = np.empty(len(name), bool), np.zeros(len(name), bool)
    shared[order] = several[np.cumsum(fresh) - 1]
    first[order[starts]] = True
    exists = side > 0
    return shared & exists, first & exists


def _judged(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers whose name is not unique, their flags, and which of them must speak for others."""
    order = np.argsort(rows["name"])
    n = rows["name"][order]
    same = n[1:] == n[:-1]
    seen_before = (rows["at"][order] & (SEEN_LEFT | SEEN_RIGHT)) > 0
    picked = order[np.r_[False, same] | np.r_[same, False] | seen_before]
    if not len(picked):
        return picked, picked, picked.astype(bool)
    name, around, doc, at = (rows[k][picked] for k in ("name", "around", "doc_id", "at"))
    span = around >> 16
    order = np.lexsort((doc, span, name))
    n, s = name[order], span[order]
    fresh = np.r_[True, (n[1:] != n[:-1]) | (s[1:] != s[:-1])]
    flags = np.zeros(len(picked), dtype=np.int64)
    flags[order] = doc[order] > doc[order][fresh][np.cumsum(fresh) - 1]
    speaks = np.zeros(len(picked), bool)
    for side, flag, seen in ((around >> 8 & 255, LEFT, SEEN_LEFT), (around & 255, RIGHT, SEEN_RIGHT)):
        shared, first = _shared(name, side, span, doc, (at & seen) > 0)
        flags |= np.where(shared, flag, 0)
        speaks |= first
    return picked, flags, speaks


def _emit_anchors(length: int, task_bytes: int, block: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(block, length)
        for batch in batches:
            for part in slices_of(batch, "text", task_bytes):
                rows = _anchors(*utf8_bytes(part.column("text")), part.column("doc_id").to_numpy(), length, hasher)
                if not rows:
                    continue
                picked, flags, speaks = _judged(rows)
                around = rows["around"][picked]
                done = ((flags & LEFT > 0) | (around >> 8 & 255 == 0)) & ((flags & RIGHT > 0) | (around & 255 == 0)) & (flags > 0)
                covered = flags & COVERED > 0
                settled = covered | done
                # What is settled here travels on with its flags; a row that speaks for others also stays in the search.
                stays = np.ones(len(rows["at"]), bool)
                stays[picked[settled & (covered | ~speaks)]] = False
                marked = rows["at"].copy()
                marked[picked] |= np.where(flags & LEFT, SEEN_LEFT, 0) | np.where(flags & RIGHT, SEEN_RIGHT, 0)
                out = np.where(covered, COVERED, flags)[settled] | rows["at"][picked[settled]]
                kept = np.flatnonzero(stays)
                yield to_blocks(
                    np.r_[rows["name"][kept], out >> AT_SHIFT] % parts,
                    name=np.r_[rows["name"][kept], np.zeros(len(out), np.int64)],
                    around=np.r_[rows["around"][kept], np.zeros(len(out), np.int64)],
                    doc_id=np.r_[rows["doc_id"][kept], rows["doc_id"][picked[settled]]],
                    at=np.r_[marked[kept], out],
                )

    return run


def _compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = from_blocks(batches)
    if rows is None:
        return
    settled = rows["at"] & (COVERED | LEFT | RIGHT) > 0
    if settled.any():
        yield to_batch(doc_id=rows["doc_id"][settled], at=rows["at"][settled])
    rows = {k: v[~settled] for k, v in rows.items()}
    picked, flags, _ = _judged(rows)
    hit = flags > 0
    if hit.any():
        plain = rows["at"][picked[hit]] & ~np.int64(SEEN_LEFT | SEEN_RIGHT)
        yield to_batch(doc_id=rows["doc_id"][picked[hit]], at=plain | np.where(flags[hit] & COVERED, COVERED, flags[hit]))


def _merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of each document joined."""
    if not len(doc):
        return doc, start, stop
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    rank = np.cumsum(np.r_[0, doc[1:] != doc[:-1]])
    lift = rank * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(stop + lift)
    fresh = np.flatnonzero(np.r_[True, (start + lift)[1:] > reach[:-1]])
    return doc[fresh], start[fresh], (reach - lift)[np.r_[fresh[1:], len(doc)] - 1]


def _emit_strings(length: int, task_bytes: int, block: int, parts: int):
    """Strings of the full length where a repeat may begin or end, and the spans known to be repeats."""
    half = (length - GRAM) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(block, length)
        for batch in batches:
            for part in unpacked(batch, task_bytes):
                data, offsets = utf8_bytes(part.column("text"))
                ids, marks = part.column("doc_id").to_numpy(), part.column("marks")
                row = np.repeat(np.arange(len(ids)), np.diff(marks.offsets.to_numpy()))
                at = marks.flatten().to_numpy()
                lo, steps, to = at >> AT_SHIFT, at >> (FLAG_BITS + STEP_BITS) & 127, at >> FLAG_BITS & 127
                covered = at & COVERED > 0
                doc, start, stop = _merged(row[covered], lo[covered], (lo + steps + length)[covered])
                # Strings that reach far enough to the left of the position, or to the right of it.
                row, lo, steps, to, at = (x[~covered] for x in (row, lo, steps, to, at))
                from_ = np.where(at & LEFT, 0, np.maximum(to - half, 0))
                until = np.where(at & RIGHT, steps, np.minimum(to - half, steps))
                count = np.maximum(until - from_ + 1, 0)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row = np.repeat(row, count)
                where = np.unique(offsets[row] + np.repeat(lo + from_, count) + step)
                row = np.searchsorted(offsets, where, side="right") - 1
                name = np.empty(len(where), dtype=np.int64)
                for begin in range(0, len(data), hasher.block):
                    a, b = np.searchsorted(where, [begin, begin + hasher.block])
                    if a < b:
                        near = where[a:b] - begin
                        name[a:b] = hasher.names(hasher.sums(data[begin : begin + hasher.block + length - 1]), near, near + length).view(np.int64)
                at = where - offsets[row]
                later, _ = _later(name, ids[row])
                keep = ~later
                doc2, start2, stop2 = _merged(np.r_[doc, row[later]], np.r_[start, at[later]], np.r_[stop, at[later] + length])
                yield to_blocks(
                    np.r_[name[keep], start2] % parts,
                    name=np.r_[name[keep], np.zeros(len(start2), np.int64)],
                    doc_id=np.r_[ids[row[keep]], ids[doc2]],
                    start=np.r_[at[keep], start2],
                    stop=np.r_[np.zeros(keep.sum(), np.int64), stop2],
                )

    return run


def _later(name: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a name that a smaller document has too, and the order by name and document."""
    order = np.lexsort((doc, name))
    later = np.zeros(len(name), bool)
    if len(name):
        n, d = name[order], doc[order]
        fresh = np.r_[True, n[1:] != n[:-1]]
        later[order] = d > d[fresh][np.cumsum(fresh) - 1]
    return later, order


def _compare_strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = from_blocks(batches)
        if rows is None:
            return
        known = rows["stop"] > 0
        doc, start, stop = (rows[k][known] for k in ("doc_id", "start", "stop"))
        name, d, s = (rows[k][~known] for k in ("name", "doc_id", "start"))
        later, _ = _later(name, d)
        doc, start, stop = _merged(np.r_[doc, d[later]], np.r_[start, s[later]], np.r_[stop, s[later] + length])
        if len(doc):
            yield to_batch(doc_id=doc, start=start, stop=stop)

    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _check_length(length: int) -> None:
    if not GRAM + 2 <= length <= GRAM + 2**STEP_BITS - 2 or length % 2:
        raise ValueError(f"length must be even, from {GRAM + 2} to {GRAM + 2**STEP_BITS - 2}")


def repeated_spans(docs: DataFrame, length: int = 50, task_bytes: int = TASK_BYTES, block_bytes: int = BLOCK) -> DataFrame:
    """Byte spans of each document that repeat earlier documents.

    ``docs`` has ``doc_id`` (a unique integer) and ``text``.  Returns doc_id,
    start and stop (bytes, stop exclusive); spans of a document may overlap.
    Texts that are null, empty or shorter than ``length`` have none.  Repeats
    within one document do not count, and rows without an id take no part.  Two strings are taken as equal if their
    64-bit hashes are.  A task looks at ``task_bytes`` of text at a time and
    hashes ``block_bytes`` of it at once; neither changes the result.
    """
    _check_length(length)
    docs = _texts(docs)
    return _repeats(docs, packed_texts(docs), length, task_bytes, block_bytes)


def _repeats(docs: DataFrame, packed: DataFrame, length: int, task_bytes: int, block_bytes: int) -> DataFrame:
    parts = PARTS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    anchors = docs.mapInArrow(_emit_anchors(length, task_bytes, block_bytes, parts), BLOCKS)
    marks = anchors.repartition("part").mapInArrow(_compare_anchors, "doc_id long, at long")
    marks = marks.groupBy("doc_id").agg(F.collect_list("at").alias("marks"))
    strings = packed.join(marks, "doc_id").mapInArrow(_emit_strings(length, task_bytes, block_bytes, parts), BLOCKS)
    return strings.repartition("part").mapInArrow(_compare_strings(length), "doc_id long, start long, stop long")


def _cut(task_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in unpacked(batch, task_bytes):
                data, offsets = utf8_bytes(part.column("text"))
                ids, spans = part.column("doc_id").to_numpy(), part.column("spans")
                flat = spans.flatten().to_numpy()
                row = np.repeat(np.arange(len(ids)), np.diff(spans.offsets.to_numpy()))
                row, start, stop = _merged(row, flat >> 31, (flat >> 31) + (flat & (2**31 - 1)))
                bounds = np.searchsorted(row, np.arange(len(ids) + 1))
                removed = np.bincount(row, stop - start, len(ids)).astype(np.int64)
                kept, raw = [], data.tobytes()
                for i in range(len(ids)):
                    at, pieces = int(offsets[i]), []
                    for k in range(bounds[i], bounds[i + 1]):
                        pieces.append(raw[at : offsets[i] + start[k]])
                        at = int(offsets[i] + stop[k])
                    pieces.append(raw[at : offsets[i + 1]])
                    kept.append(b"".join(pieces))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": ids, "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": np.diff(bounds)}
                )

    return run


def without_repeats(docs: DataFrame, length: int = 50, task_bytes: int = TASK_BYTES, block_bytes: int = BLOCK) -> DataFrame:
    """Each document without the bytes that repeat earlier documents.

    Returns per document doc_id, kept (binary: the remaining bytes joined, which
    may part a multi-byte character), n_bytes, n_removed and n_spans (removed
    runs).  A null text counts as empty.
    """
    _check_length(length)
    docs = _texts(docs)
    # Both joins take their texts from one exchange.
    packed = packed_texts(docs)
    # A span travels as one number, start and length.
    span = F.shiftleft("start", 31) + F.col("stop") - F.col("start")
    spans = _repeats(docs, packed, length, task_bytes, block_bytes).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    none = F.array().cast("array<bigint>")
    joined = packed.join(spans, "doc_id", "left").withColumn("spans", F.coalesce("spans", none))
    return joined.mapInArrow(_cut(task_bytes), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
