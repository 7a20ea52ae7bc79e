"""Benchmark items found inside training documents, in plain DataFrame operations.

A test item counts as leaked if a document contains most of its word shingles,
however long the document is.  Items are partitioned by size.  Each has a
MinHash sketch: its smallest shingle hashes, as many as an item of its partition
can miss and still count, plus one.  So a document that contains an item holds at
least one hash of the sketch, and no leak is lost in the search.  Sketch hashes
are small by construction, so most document shingles drop out before the join.
Exact containment of all shingles then decides each candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import stored

WORDS_PER_SHINGLE = 5


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    found = F.array_remove(F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+"), "")
    # A value that depends on the task is computed once, not anew for each shingle inside the expressions that use it.
    return F.when(F.spark_partition_id() >= 0, found)


def _shingles(words: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words; none if there are fewer words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, width)]))


def _sketches(benchmark: DataFrame, width: int, share: float) -> DataFrame:
    """Items whose shingles have ``width`` words, with sketch and size partition."""
    counted = F.size("words") >= width if width == WORDS_PER_SHINGLE else F.size("words") == width
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(counted)
    items = items.select("item_id", F.array_sort(F.array_distinct(_shingles("words", width))).alias("shingles")).distinct()
    items = items.select(F.xxhash64("item_id", "shingles").alias("item"), "*", F.size("shingles").alias("n"))
    items = items.withColumn("size_class", F.floor(F.log2("n")))
    needed = F.ceil(F.col("n") * share - 1e-9)
    return items.withColumns({"needed": needed, "sketch": F.slice("shingles", 1, (F.col("n") - needed + 1).cast("int"))})


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Documents that contain at least ``share`` of the five-word shingles of a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Case and
    punctuation don't count.  Items of fewer than five words must occur whole;
    null texts and texts without words neither contain nor are contained, and
    documents without an id are left out.
    Returns doc_id, item_id, n_shared, n_shingles and containment, a row for each
    pair; rows repeated in either table give one.
    """
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text")
    size = F.least(F.size(_words(F.col("text"))), F.lit(WORDS_PER_SHINGLE)).alias("width")
    widths = sorted(r["width"] for r in benchmark.select(size).distinct().collect() if (r["width"] or 0) > 0)
    found = []
    for width in widths:
        items = stored(_sketches(benchmark, width, share))
        bounds = items.groupBy("size_class").agg(F.max(F.element_at("sketch", -1)).alias("top"))
        top = bounds.agg(F.max("top")).scalar()
        texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
        hashes = texts.select("doc_id", F.explode(_shingles("words", width)).alias("hash"))
        sketches = items.select("item", F.explode("sketch").alias("hash"))
        candidates = stored(hashes.where(F.col("hash") <= top).join(sketches, "hash").select("doc_id", "item").distinct())
        # Hashing the texts again moves only the shingles that some item has; joining candidates with texts would move the texts.
        shared = hashes.join(items.select("item", F.explode("shingles").alias("hash")), "hash").join(candidates, ["doc_id", "item"])
        shared = shared.groupBy("doc_id", "item").agg(F.count_distinct("hash").alias("n_shared"))
        found.append(shared.join(items.select("item", "item_id", "n", "needed"), "item").where("n_shared >= needed"))
    if not found:
        none = docs.limit(0).join(benchmark.limit(0).select("item_id"), F.lit(False), "left")
        return none.selectExpr("doc_id", "item_id", "0L n_shared", "0L n_shingles", "0D containment")
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    whole = whole.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("n_shared", F.col("n").cast("long").alias("n_shingles")), F.col("n_shared") / F.col("n")).alias("s"))
    return whole.select("doc_id", "item_id", "s.*", (F.col("s.n_shared") / F.col("s.n_shingles")).alias("containment"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, all columns kept.

    doc_id is a whole number.  Rows without one are judged by their text alone,
    and rows that share one are judged together.
    """
    # A number made of the text stands in for a missing id; ids from 2^62 on are left to these.
    of_text = F.xxhash64(docs["text"]).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    known = F.coalesce(docs["doc_id"].cast("long"), of_text)
    found = leaks(docs.select(known.alias("doc_id"), docs["text"]), benchmark, share)
    leaked = found.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, known == leaked["leaked"], "left_anti")
