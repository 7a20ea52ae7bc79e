"""The latest earlier record of the same group, for each of many moments.

A window over a group would send all its rows to one task, and one user may have a third of
them.  So time is cut into slots.  Within a slot, a window finds the latest record; where
it has none yet, the answer is the latest record of the slots before it, which a
small table gives: one row for each group and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(moments: DataFrame, records: DataFrame, group: str, at: str, value: str, slot: str = "hour") -> DataFrame:
    """``moments`` with ``value``, a column of ``records``, of the latest record before each.

    Both tables have ``group`` and ``at``, a timestamp.  Only records strictly earlier
    count, of the same group; there must be at most one for a group and time.  Moments
    without a group, a time or an earlier record have a null.
    """
    kind = records.schema[value].dataType
    slot_of = lambda df: df.withColumn("_slot", F.date_trunc(slot, at))
    asked = slot_of(moments.withColumns({"_record": F.lit(None).cast(kind), "_asks": F.lit(True)}))
    known = slot_of(records.select(group, at, F.col(value).alias("_record")).where(F.col("_record").isNotNull())).withColumn("_asks", F.lit(False))
    rows = known.unionByName(asked.where(F.col(group).isNotNull() & F.col(at).isNotNull()), allowMissingColumns=True)
    slots = rows.groupBy(group, "_slot").agg(F.max_by("_record", F.when(~F.col("_asks"), F.col(at))).alias("_last"))
    earlier = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(group, "_slot", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # At one time, moments come before records.
    within = Window.partitionBy(group, "_slot").orderBy(at, F.desc("_asks")).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_here", F.last("_record", ignorenulls=True).over(within)).where("_asks").join(slots, [group, "_slot"])
    found = found.withColumn(value, F.coalesce("_here", "_before"))
    nobody = asked.where(F.col(group).isNull() | F.col(at).isNull()).withColumn(value, F.lit(None).cast(kind))
    return found.select(*moments.columns, value).unionByName(nobody.select(*moments.columns, value))
