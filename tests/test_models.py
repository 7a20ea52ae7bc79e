"""Model properties: hold-out quality, importances, bundle round trip,
partition independence and least squares against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import encoding as enc
from estatelens.operators.features import clean_districts
from estatelens.operators.linear import fit_least_squares
from estatelens.plans import models as M
from estatelens.plans import training
from estatelens.sources.tables import read_districts


@pytest.fixture(scope="module")
def bundle_dir(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bundle") / "price-model")
    result = training.train_price_model(spark, sf001, bundle_path=path).first()
    return path, result


def test_train_price_model_laws(spark, sf001, bundle_dir):
    _, r = bundle_dir
    n_clean = clean_districts(read_districts(spark, sf001)).count()
    assert r["n_train"] + r["n_test"] == n_clean
    assert 0.18 <= r["n_test"] / n_clean <= 0.22
    assert r["r2"] >= 0.6
    assert r["rmse"] >= r["mae"] >= 0


def test_batch_predict_laws(spark, sf001, bundle_dir):
    path, _ = bundle_dir
    bundle = M.load_bundle(spark, path)
    rows = training.batch_predict(spark, sf001, bundle_path=path).collect()
    pred = np.array([r["predicted"] for r in rows])
    actual = np.array([r["actual"] for r in rows])
    assert pred.min() >= bundle.label_min and pred.max() <= bundle.label_max
    assert 1 - ((actual - pred) ** 2).sum() / ((actual - actual.mean()) ** 2).sum() >= 0.6


def test_model_report_laws(spark, sf001, bundle_dir):
    path, _ = bundle_dir
    r = training.model_report(spark, sf001, bundle_path=path).first()
    assert (r["model_type"], r["n_trees"], r["n_features"]) == ("random_forest", 100, 13)
    assert r["rmse"] >= r["mae"] >= 0 and r["r2"] >= 0.6


def test_missing_bundle_fails(spark, sf001, scratch):
    with pytest.raises(FileNotFoundError):
        training.model_report(spark, sf001, bundle_path=f"{scratch}/nothing-here")


def test_bundle_round_trip_scores_identically(spark, sf0001):
    rows = training.model_save_load(spark, sf0001).collect()
    assert len(rows) == clean_districts(read_districts(spark, sf0001)).count()
    assert all(r["predicted_before"] == r["predicted_after"] for r in rows)


def test_fit_does_not_depend_on_partitioning(spark, sf0001):
    clean = clean_districts(read_districts(spark, sf0001))
    encoding = enc.target_encode_fit(clean)
    settings = M.ForestSettings(num_trees=10)
    a = M.train_bundle(clean.repartition(3), encoding, settings)
    b = M.train_bundle(clean.repartition(11).orderBy(F.rand(5)), encoding, settings)
    pa = sorted(r[0] for r in M.predict_clean(a, clean).select("predicted").collect())
    pb = sorted(r[0] for r in M.predict_clean(b, clean).select("predicted").collect())
    assert pa == pb


def test_feature_importance_laws(spark, sf001):
    rows = training.feature_importance(spark, sf001).collect()
    assert len(rows) == 13
    assert all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    top3 = {r["feature"] for r in rows if r["rank"] <= 3}
    assert top3 & {"median_income", "log_median_income"}
    top = training.top_features(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert all(a["importance"] >= b["importance"] for a, b in zip(top, top[1:]))


def test_ols_matches_numpy(spark, sf001):
    rows = enc.onehot_usable_rows(read_districts(spark, sf001))
    levels = enc.one_hot_levels(rows)
    names = enc.onehot_feature_names(levels)
    feats = enc.onehot_feature_columns(levels)
    fit = fit_least_squares(rows, feats, names, F.col(S.LABEL))
    data = np.array(rows.select(*[f.cast("double") for f in feats], F.col(S.LABEL)).collect(), dtype=float)
    x, y = data[:, :-1], data[:, -1]
    xc = x - x.mean(axis=0)
    beta = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    assert np.allclose(fit.coefficients, beta, rtol=1e-6, atol=1e-6 * np.abs(beta).max())
    out = training.ols_fit(spark, sf001).orderBy("term_order").collect()
    assert [r["term"] for r in out] == ["intercept"] + names
    assert out[0]["r2"] >= 0.6


def test_ols_takes_the_minimum_norm_solution_when_collinear(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=400)
    b = rng.normal(size=400)
    y = 3 * a - 2 * b + rng.normal(scale=0.1, size=400) + 5
    df = spark.createDataFrame([(float(p), float(q), float(p), float(t)) for p, q, t in zip(a, b, y)], "a double, b double, c double, y double")
    fit = fit_least_squares(df, [F.col("a"), F.col("b"), F.col("c")], ["a", "b", "c"], F.col("y"))
    x = np.column_stack([a, b, a])
    expected = np.linalg.pinv(x - x.mean(axis=0)) @ (y - y.mean())
    assert np.allclose(fit.coefficients, expected, atol=1e-8)
    assert fit.coefficients[0] == pytest.approx(fit.coefficients[2])


def test_compare_models_laws(spark, sf001):
    rows = {r["model"]: r for r in training.compare_models(spark, sf001).collect()}
    n = enc.onehot_usable_rows(read_districts(spark, sf001)).count()
    for name in ("ols", "random_forest"):
        r = rows[name]
        assert r["n_train"] + r["n_test"] == n
        assert r["r2"] >= 0.6 and r["rmse"] >= r["mae"]


def test_a_fit_takes_tasks_by_its_rows_not_by_the_shuffle_setting(spark, monkeypatch):
    monkeypatch.setattr(M, "shuffle_partitions", lambda spark: 200)
    assert M.fitting_tasks(spark.range(1000)) == M.FEW_TASKS
    monkeypatch.setattr(M, "ROWS_PER_TASK", 10)
    assert M.fitting_tasks(spark.range(1001)) == 101
    seen = []
    whole = M.deterministic_layout
    monkeypatch.setattr(M, "deterministic_layout", lambda *args: seen.append(whole(*args)) or seen[-1])
    rows = spark.range(300).selectExpr("id", "double(id) as x", "double(id) as y")
    M.fit_forest(rows, ["x"], "y", M.ForestSettings(num_trees=2, max_depth=2), "id")
    assert seen[0].rdd.getNumPartitions() == 30


def test_a_small_fit_sends_the_statistics_of_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(M, "shuffle_partitions", lambda spark: 200)
    assert M.fitting_tasks(spark.range(1000)) <= 12


def test_fits_keep_no_node_ids_per_row_and_tree():
    assert not M.ForestSettings().estimator().getCacheNodeIds()


def test_rows_that_reach_the_same_nodes_lie_together(spark, monkeypatch):
    seen, whole = [], M.deterministic_layout
    monkeypatch.setattr(M, "deterministic_layout", lambda *args: seen.append(whole(*args)) or seen[-1])
    rows = spark.range(400).select("id", (F.col("id") * 7 % 10).cast("double").alias("median_income"), F.col("id").cast("double").alias("y"))
    M.fit_forest(rows, ["median_income"], "y", M.ForestSettings(num_trees=2, max_depth=2), "id")
    for part in seen[0].select("median_income").rdd.glom().collect():
        incomes = [r[0] for r in part]
        assert sum(a != b for a, b in zip(incomes, incomes[1:])) < 10
