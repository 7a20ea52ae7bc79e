"""Mixing text sources to target weights by entropy balancing, in plain DataFrame operations.

Every source has a target: the words that the mix takes from it.  Each document has
a rate, how often it is taken.  Of all rates that meet the targets, those are chosen
that differ least, in relative entropy, from taking each document once.  They have the
form ``exp(multiplier * words)``, no more than a document may repeat, with one
multiplier for each source: where a source has to grow, long documents repeat first,
and where it has to shrink, few long ones go rather than many short ones, so that as
many documents as possible stay as they are.

The multipliers solve the convex dual problem.  Newton's method finds them for all
sources at once: each step is one aggregation over the counts of documents by source
and size.  Sums are exact decimals, so the result doesn't depend on their order.

Rates become copies: the whole part is taken for sure, and the remaining words go to
documents in a random order that favours large fractions.  The last of them is taken
in part, so every source meets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Pieces of the random order of a source; only one of them is sorted.
PIECES = 1 << 14
MOST_STEPS = 100
TOLERANCE = 1e-7


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words between white space, of every document."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """source, source_size and target, in words, of every source.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    words of all of them.  No target exceeds ``most`` times its source's size; what is
    beyond goes to the other sources by weight.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    each = each.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
    # In order of limit by weight, a source is at its limit if the level of the sources after it is higher.
    # Each source's level supposes that those before it are at theirs; the true level is the highest.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before, all_ = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    used = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(all_) - used("limit")) / (F.sum("weight").over(all_) - used("weight"))
    each = each.withColumn("level", level).withColumn("level", F.max("level").over(all_))
    return each.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.col("multiplier") * F.col("size")))


def _multipliers(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``targets`` with each source's multiplier."""
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    highest = F.lit(float(most))
    at_limit = F.col("target") >= F.col("source_size") * highest
    # A word at least is in every document that counts, so these ends hold the solution between them.
    state = targets.withColumns(
        {
            "low": F.when(F.col("target") > 0, F.least(F.lit(0.0), F.ln(F.try_divide("target", "source_size")))).otherwise(0.0),
            "high": F.ln(highest),
            "multiplier": F.when(at_limit & (F.col("source_size") > 0), F.ln(highest)).otherwise(0.0),
        }
    )
    exact = lambda c: F.sum(c.cast("decimal(38,6)")).cast("double")
    words = F.col("n") * F.col("size") * _rate(most)
    slope = F.when(F.exp(F.col("multiplier") * F.col("size")) < most, words * F.col("size")).otherwise(0.0)
    state = stored(state)
    for _ in range(MOST_STEPS):
        found = counts.join(state.select(F.col("source").alias("_source"), "multiplier"), F.col("source").eqNullSafe(F.col("_source")))
        found = found.groupBy(F.col("source").alias("_source")).agg(exact(words).alias("taken"), exact(slope).alias("slope"))
        state = state.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        done = F.coalesce(F.abs(F.col("taken") - F.col("target")) <= F.col("target") * TOLERANCE, F.lit(True))
        short = F.col("taken") < F.col("target")
        state = state.withColumns({"low": F.when(short, F.col("multiplier")).otherwise(F.col("low")), "high": F.when(short, F.col("high")).otherwise(F.col("multiplier")), "done": done})
        # Newton's step on the logarithm of the words; halve the interval where it would leave it.
        step = F.col("multiplier") + F.ln(F.try_divide("target", "taken")) * F.try_divide("taken", "slope")
        inside = F.coalesce((step > F.col("low")) & (step < F.col("high")), F.lit(False))
        better = F.when(F.col("done"), F.col("multiplier")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(state.withColumn("multiplier", better).drop("taken", "slope"))
        if state.where("not done").isEmpty():
            break
    return state.select("source", "source_size", "target", "multiplier")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How much of every document a mix of its sources takes.

    ``docs`` has doc_id, source and text; a null text has no words, and a null source is
    a source.  Returns doc_id, source, size, source_size, target (see
    :func:`source_targets`), rate and taken: the words taken from the document, repeats
    counted.  That is a multiple of its size, but for one document of each source, and
    at most ``most`` times its size.  Each row counts as a document; the same table
    gives the same mix.
    """
    sizes = stored(document_sizes(docs))
    duals = stored(_multipliers(sizes, stored(source_targets(sizes, weights, most)), most)).withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    luck = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    rated = sizes.join(duals, same).drop("_source").withColumn("rate", _rate(most))
    rated = rated.withColumn("whole", F.floor("rate")).withColumn("rest", F.col("rate") - F.col("whole"))
    # Rising with luck / rest, the order of sampling by unequal rates, and between 0 and 1.
    turn = F.when((F.col("rest") > 0) & (F.col("size") > 0), luck / (luck + F.col("rest")))
    rated = rated.withColumn("turn", turn).withColumn("piece", F.floor(F.col("turn") * PIECES).cast("int"))
    pieces = rated.groupBy("source", "piece").agg(
        F.sum("size").alias("words"), F.sum(F.col("whole") * F.col("size")).alias("sure"), F.first("target").alias("target")
    )
    source = Window.partitionBy("source")
    before = source.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("left", F.round("target").cast("long") - F.sum("sure").over(source)).where("piece is not null")
    pieces = pieces.withColumn("room", F.col("left") - F.coalesce(F.sum("words").over(before), F.lit(0)))
    # The piece in which the words run out; earlier ones are taken whole.
    last = pieces.where("room > 0").groupBy(F.col("source").alias("_source")).agg(F.max("piece").alias("last"), F.min_by("room", F.col("room")).alias("room"))
    placed = rated.join(last, same, "left").drop("_source")
    cut = placed.where("piece = last")
    ahead = source.orderBy("turn", "size", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    gone = F.coalesce(F.sum("size").over(ahead), F.lit(0))
    cut = cut.withColumn("more", F.greatest(F.lit(0), F.least(F.col("size"), F.col("room") - gone)))
    others = placed.where(~F.coalesce(F.col("piece") == F.col("last"), F.lit(False)))
    others = others.withColumn("more", F.when(F.col("piece") < F.col("last"), F.col("size")).otherwise(0))
    taken = (F.col("whole") * F.col("size") + F.col("more")).cast("long").alias("taken")
    return others.unionByName(cut).select("doc_id", "source", "size", "source_size", "target", "rate", taken)
