"""Arrow columns as numpy arrays, and the other way round; compact forms for exchanges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the offsets that part them.

    Text i is ``data[offsets[i]:offsets[i + 1]]``; a null text is empty.
    """
    packed = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[packed.offset : packed.offset + len(packed) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = int(bounds[0]) if len(bounds) else 0
    return whole[start : int(bounds[-1])] if len(packed) else whole[:0], bounds - start


def to_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def whole_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray] | None:
    """The numeric columns of all batches of one partition, or None if it is empty."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return None
    table = pa.Table.from_batches(found)
    return {name: table.column(name).to_numpy() for name in table.column_names}


@F.pandas_udf(BinaryType())
def _pack(text: pd.Series) -> pd.Series:
    packer = zstandard.ZstdCompressor(level=1)
    return text.map(lambda t: packer.compress((t or "").encode()))


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs`` with each text compressed, for exchanges; a null text becomes empty."""
    return docs.select("doc_id", _pack("text").alias("text"))


def unpacked(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with the texts, as binary, that ``packed_texts`` compressed.

    Comes in runs of rows that end once their texts hold ``most_bytes`` together.
    """
    unpacker, column = zstandard.ZstdDecompressor(), batch.schema.get_field_index("text")
    start, size, texts = 0, 0, []
    for i, text in enumerate(batch.column("text"), 1):
        texts.append(unpacker.decompress(text.as_py()))
        size += len(texts[-1])
        if size >= most_bytes or i == batch.num_rows:
            yield batch.slice(start, i - start).set_column(column, "text", pa.array(texts, pa.large_binary()))
            start, size, texts = i, 0, []


#: What ``to_blocks`` makes.
BLOCKS = "part int, names string, block binary"


def to_blocks(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """The rows as one compressed block for each value of ``part``.

    For exchanges of many small rows: grouped by byte position, whole-number
    columns shrink to their few varying bytes, which rows in a shuffle don't.
    """
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    table = np.stack([c.astype(np.int64, copy=False) for c in columns.values()])[:, order]
    pack = lambda rows: pa.compress(np.ascontiguousarray(rows.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1)), "zstd", asbytes=True)
    stops = [*starts[1:], len(order)]
    blocks = [(b - a).to_bytes(8) + pack(np.ascontiguousarray(table[:, a:b])) for a, b in zip(map(int, starts), map(int, stops))]
    names = pa.array([",".join(columns)] * len(found), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), names, pa.array(blocks, pa.binary())], ["part", "names", "block"])


def from_blocks(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray] | None:
    """The rows of all blocks of one partition, or None if there are none."""
    found, names = [], []
    for batch in batches:
        for name, block in zip(batch.column("names").to_pylist(), batch.column("block").to_pylist()):
            names, n = name.split(","), int.from_bytes(block[:8])
            raw = pa.decompress(block[8:], len(names) * n * 8, "zstd", asbytes=True)
            planes = np.frombuffer(raw, np.uint8).reshape(len(names), 8, n).transpose(0, 2, 1)
            found.append(np.ascontiguousarray(planes).reshape(len(names), -1).view(np.int64))
    return dict(zip(names, np.concatenate(found, axis=1))) if found else None


def slices_of(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most_bytes`` together (one row at least)."""
    if not batch.num_rows:
        return
    _, offsets = utf8_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop
