"""The places nearest to each point on the globe, without comparing all pairs.

Places are put into a tree of cubes around the unit sphere, which has no seam at
the date line and no poles.  Points in one cube descend the tree as a group, a
join for each level, and only then does each point choose among its group's cubes.
A cube is left out once enough other places are surely nearer than anything in
it, so each point keeps a handful of cubes however many places there are, and the
result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import stored

EARTH_RADIUS_KM = 6371.0
AXES = "xyz"
#: Halvings of each axis from one level to the next, and in total at most.
STEP, DEEPEST = 2, 20
#: The tree ends where no cube holds more places than this.
PLACES_PER_CUBE = 64
#: Distances are rounded to metres; a metre more on the unit sphere, so that places tied after rounding stay.
SLACK = 2e-3 / EARTH_RADIUS_KM


def _on_globe(df: DataFrame) -> DataFrame:
    return df.where("longitude between -180 and 180 and latitude between -90 and 90")


def _with_axes(df: DataFrame) -> DataFrame:
    """Add the unit vector of longitude and latitude."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube that holds a unit vector, with ``level`` halvings of each axis."""
    side = 2**level
    place = lambda axis: F.least(F.floor((F.col(axis) + 1) / 2 * side), F.lit(side - 1)).cast("long")
    return place("x") * side * side + place("y") * side + place("z")


def great_circle_km(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Distance on a sphere between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half(lon, to_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _box(low: str, high: str) -> list[Column]:
    """The smallest box around the unit vectors of a group."""
    return [f(a).alias(f"{name}_{a}") for a in AXES for name, f in ((low, F.min), (high, F.max))]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((v * v for v in parts), F.lit(0.0)))


def _nearest_cubes(reached: DataFrame, k: int, by: list[str], keep: list[str]) -> DataFrame:
    """Of the cubes that each group of points has reached, those that may hold one of the ``k``
    places nearest to any of its points.

    A group is named by the columns ``by`` and lies in the box from_x..to_z.  ``bound`` is a
    distance within which each of its points has ``k`` places.
    """
    gaps = [F.greatest(F.col(f"low_{a}") - F.col(f"to_{a}"), F.col(f"from_{a}") - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES]
    reach = [F.greatest(F.col(f"high_{a}") - F.col(f"from_{a}"), F.col(f"to_{a}") - F.col(f"low_{a}")) for a in AXES]
    measured = reached.select(*by, *keep, "cube", "n", "bound", _length(gaps).alias("near"), _length(reach).alias("far"))
    group = Window.partitionBy(*by)
    within = measured.where(F.col("near") <= F.col("bound") + SLACK).withColumn("within", F.sum("n").over(group.orderBy("far")))
    # Null while fewer than k places are left: then the bound stays.
    closer = F.min(F.when(F.col("within") >= k, F.col("far"))).over(group)
    kept = within.withColumn("bound", F.least("bound", closer)).where(F.col("near") <= F.col("bound") + SLACK)
    return kept.select(*by, *keep, F.col("cube").alias("parent"), "bound")


def nearest_places(points: DataFrame, places: DataFrame, k: int, key: str) -> DataFrame:
    """The ``k`` places nearest to each point: the points' columns, then rank,
    distance_km (great circle, in whole metres) and the places' other columns.

    Both tables have longitude and latitude in degrees; rows elsewhere than on the
    globe take no part.  ``key`` names the places' unique key, which decides ties.
    Fewer than ``k`` places are returned only if there are no more.
    """
    others = [c for c in places.columns if c not in ("longitude", "latitude")]
    # Where many places share a spot, only those with the smallest keys can be among the nearest.
    at_spot = F.row_number().over(Window.partitionBy("longitude", "latitude").orderBy(key))
    first = _on_globe(places).withColumn("_n", at_spot).where(F.col("_n") <= k)
    spots = stored(_with_axes(first.groupBy("longitude", "latitude").agg(F.collect_list(F.struct(key, *[c for c in others if c != key])).alias("here"))))
    levels = range(STEP, DEEPEST + 1, STEP)
    cubes = F.inline(F.array(*[F.struct(F.lit(v).alias("level"), _cube(v).alias("cube"), _cube(v - STEP).alias("parent")) for v in levels]))
    tree = spots.select(*AXES, F.size("here").alias("n"), cubes).groupBy("level", "cube", "parent")
    tree = stored(tree.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("spots"), *_box("low", "high")))
    fullest = {r["level"]: r["most"] for r in tree.groupBy("level").agg(F.max("spots").alias("most")).collect()}
    leaf = next((v for v in levels if fullest.get(v, 0) <= PLACES_PER_CUBE), DEEPEST)

    points = stored(_on_globe(points))
    asked = _with_axes(points.select("longitude", "latitude").distinct()).withColumn("group", _cube(leaf))
    groups = asked.groupBy("group").agg(*_box("from", "to"))
    # No two places are farther apart than 2.
    open_cubes = groups.select("*", F.lit(0).cast("long").alias("parent"), F.lit(2.0).alias("bound"))
    for level in range(STEP, leaf + 1, STEP):
        children = tree.where(F.col("level") == level).drop("level", "spots")
        open_cubes = _nearest_cubes(open_cubes.join(children, "parent"), k, ["group"], groups.columns[1:])
    single = asked.select("group", "longitude", "latitude", *[F.col(a).alias(f"{end}_{a}") for a in AXES for end in ("from", "to")])
    shared = open_cubes.select("group", F.col("parent").alias("cube"), "bound").join(children.drop("parent"), "cube")
    open_cubes = _with_axes(_nearest_cubes(single.join(shared, "group"), k, ["longitude", "latitude"], []))
    spots = spots.select(F.col("longitude").alias("to_lon"), F.col("latitude").alias("to_lat"), _cube(leaf).alias("parent"), *[F.col(a).alias(f"to_{a}") for a in AXES], "here")
    # Spots beyond the bound go before their distance on the globe is worked out and ranked.
    near = open_cubes.join(spots, "parent").where(_length([F.col(f"to_{a}") - F.col(a) for a in AXES]) <= F.col("bound") + SLACK)
    away = great_circle_km(F.col("longitude"), F.col("latitude"), F.col("to_lon"), F.col("to_lat"))
    pairs = near.select("longitude", "latitude", F.round(away, 3).alias("distance_km"), F.inline("here"))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("longitude", "latitude").orderBy("distance_km", key)))
    found = ranked.where(F.col("rank") <= k).groupBy("longitude", "latitude").agg(F.collect_list(F.struct("rank", "distance_km", *others)).alias("_found"))
    return points.join(found, ["longitude", "latitude"]).select(*[points[c] for c in points.columns], F.inline("_found"))
