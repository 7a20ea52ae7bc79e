"""The dashboard's figures against pandas over the clean rows."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators.features import clean_districts
from estatelens.plans import analysis, reports, training
from estatelens.plans.models import ForestSettings
from estatelens.session import fresh_location
from estatelens.sources.tables import read_districts


def test_every_section_matches_pandas(spark, sf0001):
    path = fresh_location(spark, "bundles")
    training.train_price_model(spark, sf0001, path, ForestSettings(num_trees=3, max_depth=3))
    ranking = spark.createDataFrame([("median_income", 0.8, 1), ("latitude", 0.2, 2)], "feature string, importance double, rank int")
    as_of = F.lit(dt.datetime(2024, 1, 2, 3, 4, 5)).cast("timestamp_ntz")
    rows = reports.market_report(spark, sf0001, path, ranking, as_of).collect()
    got = {(r["section"], r["metric"], r["text"]): r["value"] for r in rows}
    texts = {(r["section"], r["metric"]): r["text"] for r in rows if r["value"] is None}
    clean = clean_districts(read_districts(spark, sf0001)).toPandas()
    price, rooms = clean[S.LABEL], clean["rooms_per_household"]

    assert {r["section"] for r in rows} == {"overview", "attributes", "prices", "influences", "insights", "model"}
    assert texts[("overview", "analysis_time")] == "2024-01-02 03:04:05"
    assert got[("overview", "n_rows", None)] == len(clean)
    assert ("overview", "column:latitude", "numeric double") in got
    assert got[("attributes", "lat_min", None)] == clean["latitude"].min()
    assert got[("attributes", "age_median", None)] == clean["housing_median_age"].median()
    for category, n in clean[S.CATEGORY].value_counts().items():
        assert got[("attributes", "category_count", category)] == n
        mean = price[clean[S.CATEGORY] == category].mean()
        assert got[("influences", "location:mean_price", category)] == pytest.approx(mean)
    assert got[("prices", "price_std", None)] == pytest.approx(price.std())
    assert got[("prices", "band:under_200k", None)] == (price < 200_000).sum()
    assert got[("prices", "corr:median_income", None)] == pytest.approx(clean["median_income"].corr(price))
    assert got[("influences", "top_feature:1", "median_income")] == 0.8
    assert got[("insights", "n_spacious", None)] == (rooms > rooms.quantile(0.8)).sum()
    top = clean[price > price.quantile(0.9)]
    assert got[("insights", "premium:mean_income", None)] == pytest.approx(top["median_income"].mean())
    for category, n in top[S.CATEGORY].value_counts().items():
        assert got[("insights", "premium:category_count", category)] == n
    assert texts[("model", "model_type")] == "random_forest"
    assert dt.datetime.fromisoformat(texts[("model", "saved_at")]).tzinfo is not None
    assert got[("model", "n_trees", None)] == 3


def test_influences_match_numpy(spark, sf0001):
    """Correlations with price, the encoded category among the features."""
    clean = clean_districts(read_districts(spark, sf0001)).toPandas()
    price = clean[S.LABEL].to_numpy()
    size, mean = clean.groupby(S.CATEGORY)[S.LABEL].transform("size"), clean.groupby(S.CATEGORY)[S.LABEL].transform("mean")
    weight = 1 / (1 + np.exp(-(size - 20) / 10))
    clean[S.CATEGORY] = weight * mean + (1 - weight) * price.mean()
    want = {c: abs(np.corrcoef(clean[c].astype(float), price)[0, 1]) for c in S.ENCODED_FEATURES}
    got = analysis.abs_feature_correlations(spark, sf0001).collect()
    assert {r["feature"]: r["abs_corr"] for r in got} == pytest.approx(want)
    assert [r["feature"] for r in sorted(got, key=lambda r: r["rank"])] == sorted(want, key=lambda c: -want[c])
    summary = {(r["factor_group"], r["item"]): r["value"] for r in analysis.impact_summary(spark, sf0001).collect()}
    assert summary[("income", "median_income")] == pytest.approx(want["median_income"])


def test_dashboard_documents_nest_the_figures_of_the_single_jobs(spark, sf0001):
    path = fresh_location(spark, "bundles")
    training.train_price_model(spark, sf0001, path, ForestSettings(num_trees=3, max_depth=3))
    rows = reports.dashboard_documents(spark, sf0001, path).collect()
    documents = {r["section"]: json.loads(r["document"]) for r in rows}
    assert list(documents) == list(reports.DASHBOARD)
    only = lambda job: job(spark, sf0001).first().asDict()
    overview, attributes, prices, influences, insights, model = documents.values()
    columns = analysis.dataset_overview(spark, sf0001).collect()
    assert overview["basic_info"] == {"total_properties": columns[0]["n_rows"], "total_features": len(columns)}
    assert overview["categorical_features"] == {"count": 1, "features": [S.CATEGORY]} and len(overview["missing_values"]) == len(columns)
    categories = {r[S.CATEGORY]: r["n_rows"] for r in analysis.price_by_category(spark, sf0001).collect()}
    assert attributes["location_analysis"]["ocean_proximity_distribution"] == categories
    assert sorted(prices["price_statistics"].values()) == pytest.approx(sorted(v for k, v in only(analysis.price_stats).items() if not k.startswith("n_")))
    assert sum(prices["price_distribution"].values()) == columns[0]["n_rows"]
    ranking = influences["feature_importance_ranking"]
    assert [r["feature"] for r in ranking[:5]] == influences["top_5_features"] and sum(r["importance"] for r in ranking) == pytest.approx(1)
    strongest = {r["feature"]: r["abs_corr"] for r in analysis.abs_feature_correlations(spark, sf0001).collect()}
    assert influences["correlation_analysis"] == pytest.approx(strongest) and len(strongest) == 13
    assert influences["location_impact"]["latitude_correlation"] == pytest.approx(strongest["latitude"])
    assert list(influences["income_impact"]["income_quartile_prices"]) == ["Low", "Medium-Low", "Medium-High", "High"]
    assert insights["premium_markets"]["premium_properties_count"] == sum(insights["premium_markets"]["premium_market_characteristics"]["ocean_proximity_dist"].values())
    report = training.model_report(spark, sf0001, path).first()
    assert model["model_performance"]["r2_score"] == report["r2"] and model["model_characteristics"]["n_estimators"] == 3
    with pytest.raises(FileNotFoundError):
        reports.dashboard_documents(spark, sf0001, f"{path}/missing")
