"""How far two tables' columns differ in distribution.

The cumulative shares of a number column need its values in order.  Equal values
are counted first, then the counts are range-partitioned by value, and a small
table of each task's sums carries the running totals from task to task, so no
column ever passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import shuffle_partitions, stored


def distribution_shift(first: DataFrame, second: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """field, n_first, n_second, mean_first, mean_second and distance, a row for each column.

    The distance lies between 0 (equal distributions) and 1.  For numbers it is the
    largest difference between the shares of values up to any x
    (Kolmogorov-Smirnov); for texts, half the summed difference between the
    shares of each text (total variation).  Texts have no mean.  Null values don't
    count; if either side has none but nulls, the distance is null.
    """
    spark = first.sparkSession
    entries = [F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    entries += [F.struct(F.lit(c).alias("field"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
    side = lambda df, a, b: df.select(F.inline(F.array(*entries))).select("*", F.lit(a).alias("a"), F.lit(b).alias("b"))
    values = side(first, 1, 0).union(side(second, 0, 1)).where("number is not null or text is not null")
    counts = values.groupBy("field", "number", "text").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    placed = counts.repartitionByRange(shuffle_partitions(spark), "field", "number", "text")
    placed = stored(placed.withColumn("part", F.spark_partition_id()))

    # At most one row for each task and field.
    parts = placed.groupBy("field", "part").agg(
        F.sum("a").alias("part_a"), F.sum("b").alias("part_b"),
        F.sum(F.col("number") * F.col("a")).alias("sum_a"), F.sum(F.col("number") * F.col("b")).alias("sum_b"),
    )
    of_field = Window.partitionBy("field")
    earlier = of_field.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "field", "part",
        *[F.coalesce(F.sum(f"part_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in "ab"],
        *[F.sum(f"part_{s}").over(of_field).alias(f"n_{s}") for s in "ab"],
        *[F.sum(f"sum_{s}").over(of_field).alias(f"total_{s}") for s in "ab"],
    )
    upto = Window.partitionBy("field", "part").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({f"upto_{s}": F.sum(s).over(upto) for s in "ab"}).join(F.broadcast(parts), ["field", "part"])
    share = lambda column, s: column / F.nullif(F.col(f"n_{s}"), F.lit(0))
    gap = F.abs(share(F.col("before_a") + F.col("upto_a"), "a") - share(F.col("before_b") + F.col("upto_b"), "b"))
    apart = F.abs(share(F.col("a"), "a") - share(F.col("b"), "b"))
    result = summed.groupBy("field").agg(
        F.max("n_a").alias("n_first"), F.max("n_b").alias("n_second"),
        F.max(share(F.col("total_a"), "a")).alias("mean_first"), F.max(share(F.col("total_b"), "b")).alias("mean_second"),
        F.when(F.col("field").isin(texts), F.sum(apart) / 2).otherwise(F.max(gap)).alias("distance"),
    )
    fields = spark.createDataFrame([(c,) for c in [*numbers, *texts]], "field string")
    return fields.join(result, "field", "left").fillna(0, ["n_first", "n_second"])
