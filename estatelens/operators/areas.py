"""Connected areas of places that lie densely together.

Density clustering: a place with enough others around it is core, and core places near
each other form one area.  Districts on the same spot are one place throughout.  Places
are put into cubes around the globe whose edge is the radius, so only those in
neighbouring cubes are compared, and there is no seam at the date line.  How many pairs
that gives depends on how many different spots lie within the radius, and not on how
many districts share them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.components import connected_components
from estatelens.operators.neighbours import AXES, EARTH_RADIUS_KM, _on_globe, _with_axes, great_circle_km
from estatelens.session import stored


def near_spots(spots: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of different spots at most ``radius_km`` apart, in whole metres: the
    columns of ``spots`` as structs a and b, and km."""
    # A chord is shorter than its arc, so spots that near differ by at most one cube along each axis.
    edge = max(min((radius_km + 0.001) / EARTH_RADIUS_KM, 4.0), 1e-9)
    place = {a: F.floor(F.col(a) / edge).cast("long").alias(f"c{a}") for a in AXES}
    row = F.struct(*spots.columns)
    cubes = _with_axes(spots)
    here = cubes.select(*place.values(), row.alias("a"))
    step = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    around = cubes.select(*place.values(), row.alias("b"))
    for a in AXES:
        around = around.select("*", step.alias("_d")).withColumn(f"c{a}", F.col(f"c{a}") + F.col("_d")).drop("_d")
    km = F.round(great_circle_km(F.col("a.longitude"), F.col("a.latitude"), F.col("b.longitude"), F.col("b.latitude")), 3)
    # Spots take little room in their file but much in memory, so neither side is broadcast.
    pairs = here.hint("merge").join(around, [f"c{a}" for a in AXES]).where("a.longitude <> b.longitude or a.latitude <> b.latitude")
    return pairs.select("a", "b", km.alias("km")).where(F.col("km") <= radius_km)


def connected_areas(rows: DataFrame, key: str, radius_km: float = 5.0, least: int = 10) -> DataFrame:
    """``key``, area_id and is_core of each distinct key with a place on the globe.

    A row is core if at least ``least`` rows, itself included, lie within ``radius_km``.
    Core rows that near belong to one area, and so do chains of them; others join the
    nearest core row within the radius, ties by the smaller key.  area_id is the smallest key
    among an area's core rows, null without an area.
    """
    if not (radius_km >= 0 and math.isfinite(radius_km)):
        raise ValueError("radius_km must be a number from 0 up")
    # Adding zero makes minus zero plain zero, so that equal coordinates are one spot.
    on_globe = _on_globe(rows.select(key, *[(F.col(c) + 0.0).alias(c) for c in ("longitude", "latitude")])).dropDuplicates([key])
    spots = stored(on_globe.groupBy("longitude", "latitude").agg(F.min(key).alias("spot"), F.count("*").alias("n")))
    pairs = stored(near_spots(spots, radius_km))
    others = pairs.groupBy(F.col("a.spot").alias("spot")).agg(F.sum("b.n").alias("others"))
    core = stored(spots.join(others, "spot", "left").where(F.col("n") + F.coalesce("others", F.lit(0)) >= least).select("spot"))
    is_core = lambda side: core.select(F.col("spot").alias(f"core_{side}")).hint("merge")
    reached = stored(pairs.join(is_core("b"), F.col("b.spot") == F.col("core_b")).join(is_core("a"), F.col("a.spot") == F.col("core_a"), "left"))
    links = reached.where("core_a is not null").select(F.col("core_a").alias("a"), F.col("core_b").alias("b"))
    areas = connected_components(links).withColumnRenamed("node", "spot")
    nearest = reached.where("core_a is null").groupBy(F.col("a.spot").alias("spot")).agg(F.min(F.struct("km", "core_b"))["core_b"].alias("via"))
    joins = core.select("spot", F.col("spot").alias("via"), F.lit(True).alias("is_core")).unionByName(nearest.withColumn("is_core", F.lit(False)))
    named = joins.join(areas.withColumnRenamed("spot", "via"), "via", "left").select("spot", F.coalesce("component", "via").alias("area_id"), "is_core")
    placed = spots.join(named, "spot", "left").select("longitude", "latitude", "area_id", F.coalesce("is_core", F.lit(False)).alias("is_core"))
    return on_globe.join(placed, ["longitude", "latitude"]).select(key, "area_id", "is_core")
