"""Odd requests come first, and price ranges hold for unseen districts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators.features import clean_districts
from estatelens.operators.plausibility import implausibility
from estatelens.plans import price_ranges, scoring
from estatelens.plans.models import ForestSettings
from estatelens.sources.tables import read_districts

SMALL = ForestSettings(num_trees=10, max_depth=6)


def test_score_is_the_mahalanobis_distance(spark):
    rng = np.random.default_rng(2)
    known = np.column_stack([rng.normal(size=300), rng.exponential(50, 300)])
    table = spark.createDataFrame([(*map(float, r), 7.0, "a") for r in known], "x double, y double, same double, kind string")
    asked = [(0.0, 30.0, 7.0, "a"), (9.0, 30.0, 7.0, "a"), (0.0, 1e308, 7.0, "b"), (1e308, 0.0, 7.0, None), (0.0, -5.0, 9.0, "a")]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(asked)], "i int, x double, y double, same double, kind string")
    got = {r["i"]: r["score"] for r in implausibility(rows, table, ["x", "y", "same"], ["y"], "kind").collect()}
    logs = lambda m: np.column_stack([m[:, 0], np.sign(m[:, 1]) * np.log1p(np.abs(m[:, 1]))])
    base, inverse = logs(known), np.linalg.inv(np.cov(logs(known).T, bias=True))
    for i in (0, 1, 4):
        away = logs(np.array([asked[i][:2]]))[0] - base.mean(axis=0)
        assert got[i] == pytest.approx(away @ inverse @ away + (asked[i][2] - 7) ** 2 - 2 * np.log(300.5 / 301))
    assert all(np.isfinite(list(got.values()))) and min(got[2], got[3]) > got[1]


def test_ranges_hold_and_ignore_the_own_price(spark, sf001, scratch):
    got = price_ranges.price_intervals(spark, sf001, path=f"{scratch}/ranges", settings=SMALL).toPandas()
    clean = clean_districts(read_districts(spark, sf001))
    assert len(got) == clean.count() and not got[["predicted", "lower", "upper"]].isna().any().any()
    inside = (got["lower"] <= got["actual"]) & (got["actual"] <= got["upper"])
    assert 0.86 <= inside.mean() <= 0.95 and ((got["lower"] <= got["predicted"]) & (got["predicted"] <= got["upper"])).all()
    for _, of_category in inside.groupby(got[S.CATEGORY]):
        assert len(of_category) < 1000 or 0.86 <= of_category.mean() <= 0.95
    assert (got["upper"] - got["lower"]).mean() < got["actual"].quantile(0.95) - got["actual"].quantile(0.05)
    # Another price for one district leaves its own range as it was.
    changed = f"{scratch}/changed"
    first = int(got["district_id"].min())
    other = F.when(F.col(S.DISTRICT_KEY) == first, 15_000.0).otherwise(F.col(S.LABEL))
    read_districts(spark, sf001).withColumn(S.LABEL, other).write.parquet(f"{changed}/districts.parquet")
    again = price_ranges.price_intervals(spark, changed, settings=SMALL).where(F.col(S.DISTRICT_KEY) == first).first()
    before = got[got["district_id"] == first].iloc[0]
    assert again["actual"] == 15_000 and again["predicted"] == pytest.approx(before["predicted"]) and again["upper"] == pytest.approx(before["upper"])
    # What was saved gives requests a range too.
    bundle, widths = price_ranges.load_range_model(spark, f"{scratch}/ranges/0")
    assert price_ranges.with_range(bundle, widths, clean.limit(5)).where("lower < upper").count() == 5


def test_requests_are_judged_once_before_they_are_ranked(spark, sf0001, monkeypatch):
    seen, number = [], scoring.number_within_groups
    monkeypatch.setattr(scoring, "number_within_groups", lambda df, *args, **named: seen.append(df) or number(df, *args, **named))
    scoring.unusual_requests(spark, sf0001)
    assert "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
