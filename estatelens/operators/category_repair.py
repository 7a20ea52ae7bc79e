"""Misspelt categories and the known ones that were meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_CATEGORIES = ["<1H OCEAN", "INLAND", "ISLAND", "NEAR BAY", "NEAR OCEAN"]
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def comparable(text: Column) -> Column:
    """The text without the case of A to Z, outer white space and widths of inner white space."""
    single = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.translate(F.regexp_replace(single, "^ | $", ""), LETTERS, LETTERS.lower())


def distinct_ids(rows: DataFrame, key: str, column: str, count: str) -> DataFrame:
    """typed and ``count``: how many different keys come with each text of ``column``."""
    pairs = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("typed"), key).distinct()
    return pairs.groupBy("typed").agg(F.count(key).alias(count))


def repair(typed: DataFrame, known: list[str] = KNOWN_CATEGORIES, max_edits: int = 2) -> DataFrame:
    """Add edits and meant to rows with a text in ``typed``.

    edits is the smallest number of inserted, deleted or replaced characters that turns
    the text into a known category; meant is that category, or null if it takes more than
    ``max_edits`` or two are equally near.  Each text is compared with the known ones only.
    """
    nearest = F.array(*[F.struct(F.levenshtein("_text", comparable(F.lit(k))).alias("edits"), F.lit(k).alias("known")) for k in known])
    found = typed.withColumn("_text", comparable(F.col("typed"))).withColumn("_near", F.array_sort(nearest))
    found = found.withColumn("edits", F.col("_near")[0]["edits"])
    clear = (F.col("edits") <= max_edits) & F.coalesce(F.get("_near", F.lit(1))["edits"] > F.col("edits"), F.lit(True))
    return found.withColumn("meant", F.when(clear, F.col("_near")[0]["known"])).drop("_text", "_near")
