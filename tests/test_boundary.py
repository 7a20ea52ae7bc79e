"""Reports on a small table whose rows sit on the thresholds (rows made up
for the test), plus empty and one-row inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import prices, profile, segments
from estatelens.operators.features import clean_districts

ROWS = [
    (1, -121.0, 36.0, 10, 400, 100, 200, 100, 1.0, 100000, "INLAND"),
    (2, -120.0, 36.5, 15, 500, 100, 300, 100, 2.0, 199999, "INLAND"),
    (3, -118.0, 34.0, 20, 600, 120, 301, 100, 3.0, 200000, "<1H OCEAN"),
    (4, -118.5, 34.5, 25, 450, 90, 250, 100, 4.0, 300000, "<1H OCEAN"),
    (5, -122.0, 37.5, 30, 550, 110, 400, 100, 5.0, 400000, "NEAR BAY"),
    (6, -117.0, 33.0, 35, 700, 140, 280, 100, 6.0, 500001, "NEAR OCEAN"),
    (7, -118.3, 33.4, 52, 800, 160, 220, 100, 7.0, 600000, "ISLAND"),
    (8, -122.5, 37.9, 52, 900, 150, 260, 100, 10.0, 350000, "NEAR BAY"),
    (9, -119.5, 35.5, 5, 1000, 200, 350, 100, 12.0, 150000, "INLAND"),
    (10, -121.5, 38.0, 18, 500, None, 250, 100, 3.5, 180000, "INLAND"),
    (11, -120.5, 37.0, 22, 0, 0, 0, 0, 2.5, 120000, "INLAND"),
    (12, -119.2, 34.2, 28, 300, 60, 150, 0, 4.5, 260000, "NEAR OCEAN"),
]


@pytest.fixture(scope="module")
def clean(spark):
    typed = [tuple(None if v is None else (float(v) if 0 < i < 10 else v) for i, v in enumerate(r)) for r in ROWS]
    return clean_districts(spark.createDataFrame(typed, S.DISTRICTS)).cache()


def test_cleaning_keeps_rows_one_to_nine(clean):
    assert sorted(r[0] for r in clean.select(S.DISTRICT_KEY).collect()) == list(range(1, 10))


def test_income_and_price_stats(clean):
    assert profile.income_stats(clean).first()["n_high_income"] == 1
    p = prices.price_stats(clean).first()
    assert p["price_sum"] == 2_800_000
    assert p["price_mean"] == pytest.approx(311_111.111, abs=0.01)
    assert p["price_median"] == 300_000


def test_bands_and_zones(clean):
    assert [r["n_rows"] for r in prices.price_bands(clean).orderBy("band_order").collect()] == [3, 3, 2, 1]
    z = {r["zone"]: r["mean_price"] for r in prices.price_by_zone(clean).collect()}
    assert z["coastal"] == pytest.approx(416_667.0, abs=0.01)
    assert z["inland"] == pytest.approx(149_999.67, abs=0.01)
    assert z["near_ocean_hour"] == pytest.approx(250_000.0)


def test_income_quartiles(clean):
    rows = prices.income_quartile_prices(clean).orderBy("bin_order").collect()
    assert [r["upper_edge"] for r in rows[:3]] == [3.0, 5.0, 7.0]
    assert [round(r["mean_price"], 2) for r in rows] == [166666.33, 350000.0, 550000.5, 250000.0]


def test_segments_and_opportunities(clean):
    prem = segments.premium_segment(clean).collect()
    total = [r for r in prem if r["level"] == "total"][0]
    assert total["threshold"] == pytest.approx(520_000.8)
    assert total["n_rows"] == 1
    aff = segments.affordable_segment(clean).collect()
    total = [r for r in aff if r["level"] == "total"][0]
    assert total["threshold"] == 199_999 and total["n_rows"] == 2
    o = segments.opportunity_counts(clean).first()
    assert (o["n_spacious"], o["n_growing"], o["n_undervalued"]) == (2, 3, 1)


def test_repeated_quartile_edges_give_zeros(spark):
    rows = [(i, -120.0, 35.0, 10.0, 500.0, 100.0, 300.0, 100.0, 3.0, 100000.0 + i, "INLAND") for i in range(8)]
    clean = clean_districts(spark.createDataFrame(rows, S.DISTRICTS))
    out = prices.income_quartile_prices(clean).collect()
    assert all(r["n_rows"] == 0 and r["mean_price"] == 0.0 for r in out)


def test_empty_input(spark):
    empty = clean_districts(spark.createDataFrame([], S.DISTRICTS))
    p = prices.price_stats(empty).first()
    assert p["price_sum"] == 0 and p["price_mean"] is None and p["price_median"] is None
    assert [r["n_rows"] for r in prices.price_bands(empty).collect()] == [0, 0, 0, 0]
    prem = segments.premium_segment(empty).collect()
    assert len(prem) == 1 and prem[0]["n_rows"] == 0
    m = segments.market_overview(empty).first()
    assert m["n_properties"] == 0 and m["total_value"] == 0 and m["diversity"] is None


def test_one_row(spark):
    one = clean_districts(spark.createDataFrame([ROWS[0][:1] + tuple(float(v) for v in ROWS[0][1:10]) + ROWS[0][10:]], S.DISTRICTS))
    p = prices.price_stats(one).first()
    assert p["price_median"] == 100000.0 and p["price_std"] is None
    assert profile.category_counts(one).first()["rank"] == 1
    assert one.select(F.count("*")).first()[0] == 1
