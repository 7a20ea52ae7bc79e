"""Exact top-k search by inner product, by branch and bound over columns.

Candidates lie in vertical layout, one array per dimension.  A query adds up its
products dimension block by block.  After each block, what the remaining
dimensions can still add is at most the product of the two remaining lengths;
candidates that cannot reach the k-th best any more leave, and the survivors'
columns are compacted before the next block.  The k best carry over from batch
to batch, so later batches shrink sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.columns import to_batch
from estatelens.session import stored

DIMENSIONS_AT_ONCE = 16
QUERIES_AT_ONCE = 128
EXACT = 2.0**53


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale)


def _by_length(batch: pa.RecordBatch, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors of a batch, by number of dimensions."""
    ids, lists = batch.column("vec_id").to_numpy(), batch.column("vector")
    lengths = np.diff(lists.offsets.to_numpy())
    flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
    found = {}
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        found[int(n)] = ids[rows], scaled(flat[(ends[rows] - n)[:, None] + np.arange(n)], scale)
    return found


class _Search:
    """The k best of all candidates seen so far, for each query of one dimensionality."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.order = np.argsort(-np.abs(queries).sum(axis=0), kind="stable")
        self.queries = queries[:, self.order]
        self.cuts = [*range(0, queries.shape[1], DIMENSIONS_AT_ONCE), queries.shape[1]]
        self.rest = self._rest(self.queries)
        self.largest = float(np.abs(queries).max(initial=0))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def _rest(self, rows: np.ndarray) -> list[np.ndarray]:
        """Each row's length over the dimensions after each block, a little enlarged against rounding."""
        return [np.sqrt((rows[:, c:] ** 2).sum(axis=1)) * (1 + 1e-9) for c in self.cuts[1:]]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        vectors = vectors[:, self.order]
        rest = self._rest(vectors)
        number = np.float64 if self.largest * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < EXACT else np.int64
        columns, queries = np.ascontiguousarray(vectors.T).astype(number), self.queries.astype(number)
        for begin in range(0, len(self.ids), QUERIES_AT_ONCE):
            first = queries[begin : begin + QUERIES_AT_ONCE, : self.cuts[1]] @ columns[: self.cuts[1]]
            for q, score in enumerate(first, begin):
                self._narrow(q, queries[q], score, columns, rest, ids)

    def _narrow(self, q: int, query: np.ndarray, score: np.ndarray, columns: np.ndarray, rest: list[np.ndarray], ids: np.ndarray) -> None:
        scores, best_ids = self.best[q]
        floor = scores[-1] if len(scores) == self.k else -np.inf
        alive = np.flatnonzero(ids != self.ids[q])
        score = score[alive]
        for block in range(1, len(self.cuts)):
            slack = rest[block - 1][alive] * self.rest[block - 1][q]
            if len(alive) > self.k:
                floor = max(floor, np.partition(score - slack, -self.k)[-self.k])
            stay = score + slack >= floor
            alive, score = alive[stay], score[stay]
            if block + 1 < len(self.cuts):
                a, b = self.cuts[block : block + 2]
                score = score + query[a:b] @ columns[a:b, alive]
        scores, best_ids = np.r_[scores, score.astype(np.int64)], np.r_[best_ids, ids[alive]]
        top = np.lexsort((best_ids, -scores))[: self.k]
        self.best[q] = scores[top], best_ids[top]


def _finite(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & whole


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, queries_per_pass: int = 20_000) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query vector, exactly.

    ``vectors`` has vec_id (a unique integer) and vector (an array of numbers);
    ``is_query`` picks the queries among them.  Components count as
    floor(scale * x), so scores are whole numbers.  A query is not its own
    candidate.  Vectors that are null or hold a null or non-finite component take
    no part, and only vectors of equal length are compared.  Returns query_id,
    rank (from 1; ties to the smaller vec_id), vec_id and score.

    Each pass over the table answers about ``queries_per_pass`` queries, which
    is all that is ever on the driver or broadcast: a pass is stored, and its
    queries are released, before the next one begins.
    """
    spark = vectors.sparkSession
    number = F.col("vector").cast("array<double>")
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & _finite(F.col("vector"))
    )
    asking = sound.where("asks").select("vec_id", "vector")
    passes = -(-asking.count() // queries_per_pass)
    schema = "query_id long, vec_id long, score long"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for turn in range(passes):
        block = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow().combine_chunks()
        queries = [x for b in block.to_batches() for x in _by_length(b, scale).items()]
        shipped = spark.sparkContext.broadcast(
            {n: tuple(np.concatenate(p) for p in zip(*[v for m, v in queries if m == n])) for n in {n for n, _ in queries}}
        )

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            searches = {n: _Search(*q, k) for n, q in shipped.value.items()}
            for batch in batches:
                for n, rows in _by_length(batch, scale).items():
                    if n in searches:
                        searches[n].add(*rows)
            for s in searches.values():
                sizes = [len(ids) for _, ids in s.best]
                if sum(sizes):
                    scores, ids = (np.concatenate(x) for x in zip(*s.best))
                    yield to_batch(query_id=np.repeat(s.ids, sizes), vec_id=ids, score=scores)

        found = sound.select("vec_id", "vector").mapInArrow(run, schema).withColumn("rank", rank)
        best = best.union(stored(found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")))
        shipped.destroy()
    return best
