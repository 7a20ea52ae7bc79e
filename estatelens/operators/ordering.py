"""Numbering rows within groups when one group may hold a third of the table.

A window partitioned by the group sends every row of a group to one task.
Here the rows are range-partitioned on (group, order keys) instead, so a
large group is spread over many tasks in sorted order:

1. ``repartitionByRange`` + ``sortWithinPartitions`` give each row a place
   (task index, position in task) consistent with the wanted order;
2. the numbered rows are checkpointed to the shared folder, which fixes those
   positions even if a task is re-run on another executor;
3. a small table of (task, group) -> first position and row count, with a
   running sum per group over task order, gives each piece its offset;
4. ordinal = offset + position - first position + 1.

The small table has at most (groups + tasks) rows, and each group in it at
most one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import shared_dir, shuffle_partitions

# Largest table of pieces that is broadcast; a bigger one is joined by shuffle.
BROADCAST_BYTES = 64 << 20


def number_within_groups(
    df: DataFrame,
    group: str,
    order: list[Column],
    ordinal: str = "ordinal",
    total: str | None = "total",
    n_parts: int | None = None,
) -> DataFrame:
    """Add ``ordinal`` (1..n within each group, in ``order``) and ``total``
    (the group's row count).  Rows tied on every key take consecutive
    ordinals in any order."""
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = n_parts or shuffle_partitions(spark)
    keys = [F.col(group).asc_nulls_last(), *order]
    placed = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pieces = placed.groupBy("_part", F.col(group).alias("_grp")).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    by_group = Window.partitionBy("_grp")
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if total:
        pieces = pieces.withColumn("_total", F.sum("_n").over(by_group))
    # Groups are texts of any length; the numbers beside them take 40 bytes.
    size = pieces.agg(F.sum(F.coalesce(F.octet_length(F.col("_grp").cast("string")), F.lit(0)) + 40)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        pieces = F.broadcast(pieces)
    joined = placed.join(
        pieces, (placed["_part"] == pieces["_part"]) & placed[group].eqNullSafe(pieces["_grp"]), "inner"
    )
    out = joined.withColumn(ordinal, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop(placed["_part"]).drop(pieces["_part"]).drop("_pos", "_grp", "_first", "_n", "_before", "_total")
