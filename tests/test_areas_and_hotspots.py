"""Areas against comparing all pairs, hotspots against all possible draws."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.operators.areas import connected_areas, near_spots
from estatelens.operators.hotspots import price_hotspots


def km(a, b) -> float:
    (lon, lat), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(h, 1))), 3)


def plain_areas(places: dict, radius: float, least: int) -> dict:
    near = {i: [j for j in places if km(places[i], places[j]) <= radius] for i in places}
    core = {i for i in places if len(near[i]) >= least}
    area: dict = {}
    for i in sorted(core):
        waiting = [i] if i not in area else []
        while waiting:
            j = waiting.pop()
            if j not in area:
                area[j] = i
                waiting += [k for k in near[j] if k in core]
    border = {i: min(((km(places[i], places[j]), j) for j in near[i] if j in core), default=(0, None))[1] for i in places if i not in core}
    return {i: (area[i] if i in core else area.get(border[i]), i in core) for i in places}


@pytest.mark.parametrize("radius, least", [(5, 6), (0, 2), (60, 25)])
def test_areas_equal_all_pairs(spark, radius, least):
    rng = random.Random(radius)
    centres = [(-118.2, 34.0), (-118.05, 34.02), (179.98, 10.0), (-179.99, 10.01), (30.0, 89.97), (0.0, 0.0)]
    places = {}
    for i in range(400):
        lon, lat = rng.choice(centres)
        places[i] = (round(lon + rng.gauss(0, 0.04), 2), round(min(lat + rng.gauss(0, 0.04), 90.0), 2)) if rng.random() < 0.9 else (rng.uniform(-180, 180), rng.uniform(-90, 90))
    places = {i: (lon, lat) for i, (lon, lat) in places.items() if abs(lon) <= 180}
    odd = [(900, None, 1.0), (901, 181.0, 1.0), (902, math.nan, 1.0)]
    rows = [(i, *p) for i, p in places.items()] * 2 + odd
    table = spark.createDataFrame(rows, "district_id long, longitude double, latitude double").repartition(5)
    got = {r["district_id"]: (r["area_id"], r["is_core"]) for r in connected_areas(table, "district_id", radius, least).collect()}
    assert got == plain_areas(places, radius, least)


def test_hotspots_equal_all_draws(spark):
    rng = np.random.default_rng(6)
    cells = [(i, j) for i in range(4) for j in range(3)] + [(50, 50)]
    price = {c: float(round(p, 2)) for c, p in zip(cells, rng.normal(200, 40, len(cells)))}
    rows = [(*c, p) for c, p in price.items()] + [(1, 3, None), (2, 3, math.nan)]
    found = price_hotspots(spark.createDataFrame(rows, "cell_lon long, cell_lat long, mean_price double")).collect()
    all_prices = np.array(list(price.values()))
    assert len(found) == 12
    for r in found:
        own = r["cell_lon"], r["cell_lat"]
        around = [p for c, p in price.items() if c != own and max(abs(c[0] - own[0]), abs(c[1] - own[1])) == 1]
        assert r["n_neighbours"] == len(around) and r["neighbour_price"] == pytest.approx(np.mean(around))
        away = np.mean(around) - all_prices.mean()
        assert r["local_i"] == pytest.approx((price[own] - all_prices.mean()) * away / all_prices.var())
        draws = np.array([np.mean(d) for d in combinations([p for c, p in price.items() if c != own], len(around))])
        assert r["p_value"] == pytest.approx((np.abs(draws - all_prices.mean()) >= abs(away) - 0.01).mean(), abs=0.015)


def test_shuffled_prices_have_no_hotspots(spark):
    prices = np.random.default_rng(1).permutation(np.arange(900.0))
    shape = "cell_lon long, cell_lat long, mean_price double"
    found = price_hotspots(spark.createDataFrame([(i // 30, i % 30, float(p)) for i, p in enumerate(prices)], shape)).toPandas()
    assert 0.02 < (found["p_value"] < 0.05).mean() < 0.09
    same = price_hotspots(spark.createDataFrame([(0, 0, 5.0), (0, 1, 5.0)], shape)).collect()
    assert [(r["local_i"], r["p_value"]) for r in same] == [(None, 1.0)] * 2
    assert price_hotspots(spark.createDataFrame([], shape)).collect() == []


def test_spots_are_compared_without_a_broadcast(spark, scratch):
    rows = spark.range(500).select(F.col("id").alias("spot"), (F.col("id") / 100).alias("longitude"), F.lit(36.0).alias("latitude"))
    rows.write.parquet(f"{scratch}/spots")
    pairs = near_spots(spark.read.parquet(f"{scratch}/spots"), 5.0)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    # 0.01 degrees are about 0.9 km here, so a spot has five neighbours on each side.
    assert pairs.count() == 2 * sum(500 - i for i in range(1, 6))
