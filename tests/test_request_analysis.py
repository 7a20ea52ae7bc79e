"""Drift, comparable districts and repriced history against brute-force versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from estatelens import schemas as S
from estatelens.operators import neighbours
from estatelens.operators.drift import distribution_shift
from estatelens.operators.neighbours import nearest_places
from estatelens.plans import scoring, training
from estatelens.plans.models import ForestSettings, load_bundle

PLACES = "id long, longitude double, latitude double, price double"


def brute_force_nearest(point, places, k):
    (lon, lat), (la, lo) = np.radians(point), np.radians([[p[2] for p in places], [p[1] for p in places]])
    h = np.sin((la - lat) / 2) ** 2 + np.cos(lat) * np.cos(la) * np.sin((lo - lon) / 2) ** 2
    km = np.round(2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1))), 3)
    return sorted((d, p[0]) for d, p in zip(km.tolist(), places))[:k]


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_places_equal_brute_force(spark, k):
    rng = np.random.default_rng(7)
    dense = np.round(rng.normal([-120, 37], 0.3, (600, 2)), 2)
    wide = np.column_stack([rng.uniform(-180, 180, 60), rng.uniform(-90, 90, 60)])
    # Many places on one spot, both sides of the date line, the poles, and one that is nowhere.
    special = [(10.0, 10.0)] * 40 + [(180.0, 0.0), (-180.0, 0.0), (0.0, 90.0), (90.0, -90.0), (200.0, 0.0)]
    places = [(i, float(x), float(y), float(i)) for i, (x, y) in enumerate([*dense.tolist(), *wide.tolist(), *special])]
    asked = [*dense[:40].tolist(), *wide[:20].tolist(), [10.0, 10.0], [179.99, 0.1], [5.0, 89.9], [-125.0, 37.0], [-125.0, 37.0]]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(asked)] + [(999, 0.0, 91.0), (998, None, 1.0)], "request long, longitude double, latitude double")
    found = nearest_places(points, spark.createDataFrame(places, PLACES), k, "id").collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["request"], r["rank"])):
        assert r["price"] == r["id"]
        got.setdefault(r["request"], []).append((r["distance_km"], r["id"]))
    valid = [p for p in places if p[1] <= 180]
    assert got == {i: [pytest.approx(x) for x in brute_force_nearest(p, valid, k)] for i, p in enumerate(asked)}


def test_points_in_one_cube_look_for_places_together(spark, monkeypatch):
    rng = np.random.default_rng(11)
    places = [(i, float(x), float(y), float(i)) for i, (x, y) in enumerate(np.round(rng.normal([-120, 37], 1.5, (400, 2)), 3))]
    asked = (np.array([-120.0, 37.0]) + rng.uniform(0, 1e-3, (300, 2))).tolist()
    # A repeated id at two places, one without an id, one without a place.
    ids = [7, 7, None, *range(100, 397)]
    points = spark.createDataFrame([*zip(ids, *zip(*asked)), (998, None, None)], "request long, longitude double, latitude double")
    looked_at, nearest_cubes = [], neighbours._nearest_cubes
    monkeypatch.setattr(neighbours, "_nearest_cubes", lambda reached, *args: looked_at.append(reached.count()) or nearest_cubes(reached, *args))
    found = nearest_places(points, spark.createDataFrame(places, PLACES), 5, "id").collect()
    assert max(looked_at[:-1]) < len(asked)
    want = [(i, *pair) for i, p in zip(ids, asked) for pair in brute_force_nearest(p, places, 5)]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] or 0, r[2], r[1]))
    for got, row in zip(order([(r["request"], r["distance_km"], r["id"]) for r in found]), order(want), strict=True):
        assert got == (row[0], pytest.approx(row[1]), row[2])


def test_fewer_places_than_wanted(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "request long, longitude double, latitude double")
    places = [(1, 170.0, 0.0, 5.0), (2, 0.0, -80.0, 6.0)]
    assert [(r["rank"], r["id"]) for r in nearest_places(points, spark.createDataFrame(places, PLACES), 5, "id").orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert nearest_places(points, spark.createDataFrame([], PLACES), 5, "id").count() == 0


def test_distribution_shift_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    make = lambda n, mean: [(float(x), "abc"[int(c)]) for x, c in zip(np.round(rng.normal(mean, 1, n), 1), rng.integers(0, 3 if mean else 2, n))]
    a, b = make(700, 0), [*make(300, 1), (None, None)]
    frame = lambda rows: spark.createDataFrame(rows, "x double, t string")
    result = {r["field"]: r for r in distribution_shift(frame(a), frame(b), ["x"], ["t"]).collect()}
    xa, xb = np.array([r[0] for r in a]), np.array([r[0] for r in b[:-1]])
    gaps = [abs((xa <= x).mean() - (xb <= x).mean()) for x in np.union1d(xa, xb)]
    share = lambda rows, t: sum(r[1] == t for r in rows) / len(rows)
    assert result["x"]["distance"] == pytest.approx(max(gaps))
    assert (result["x"]["mean_first"], result["x"]["mean_second"]) == (pytest.approx(xa.mean()), pytest.approx(xb.mean()))
    assert result["t"]["distance"] == pytest.approx(sum(abs(share(a, t) - share(b[:-1], t)) for t in "abc") / 2)
    assert (result["t"]["n_first"], result["t"]["n_second"], result["t"]["mean_first"]) == (700, 300, None)
    assert all(r["distance"] == 0 for r in distribution_shift(frame(a), frame(a), ["x"], ["t"]).collect())
    assert [(r["n_second"], r["distance"]) for r in distribution_shift(frame(a), frame([]), ["x"], ["t"]).collect()] == [(0, None)] * 2
    assert distribution_shift(frame([]), frame([]), ["x"], ["t"]).count() == 2


def test_every_logged_prediction_is_priced_again(spark, sf0001, scratch):
    training.train_price_model(spark, sf0001, scratch + "/bundle", ForestSettings(num_trees=5, max_depth=4))
    bundle = load_bundle(spark, scratch + "/bundle")
    good = [-121.5, 37.25, 20.0, 1000.0, 200.0, 600.0, 250.0, 4.5, "INLAND"]
    change = lambda i, v: tuple(v if k == i else g for k, g in enumerate(good))
    inputs = [tuple(good), tuple(good), None, change(6, 0.0), change(3, 0.0), change(7, 0.0), change(2, None), change(8, None), change(0, float("nan")), change(8, "nowhere"), change(6, 1e-300)]
    at = dt.datetime(2024, 5, 1)
    log = spark.createDataFrame([("p", "a@x.org", at, v, None if i == 1 else 1000.0, i) for i, v in enumerate(inputs)], S.PREDICTION_LOG)
    rows = sorted(scoring.rescored(log, bundle).collect(), key=lambda r: r["request_id"])
    assert [r["request_id"] for r in rows if r["scorable"]] == [0, 1, 9, 10]
    assert all((r["new_price"] is not None) == r["scorable"] for r in rows) and len(rows) == len(inputs)
    assert rows[0]["new_price"] == rows[1]["new_price"] and rows[1]["change"] is None
    assert rows[0]["change"] == rows[0]["new_price"] - 1000.0
    assert bundle.label_min <= rows[9]["new_price"] <= bundle.label_max
    with pytest.raises(FileNotFoundError):
        scoring.rescore_history(spark, sf0001, scratch + "/missing")


def test_comparables_take_only_the_place_of_a_request_along(spark, sf0001, monkeypatch):
    seen = []
    monkeypatch.setattr(scoring, "nearest_places", lambda points, *args: seen.append(points.columns) or nearest_places(points, *args))
    scoring.request_comparables(spark, sf0001)
    assert seen == [["request_id", "longitude", "latitude"]]
