"""Shapley values against all subsets of features, effects against a direct computation."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import explanations as X
from estatelens.operators.features import clean_districts
from estatelens.plans import explanations as jobs
from estatelens.plans import training
from estatelens.plans.models import ForestSettings, load_bundle
from estatelens.sources.tables import read_districts

NAMES = ["a", "b", "c", "unused"]


@pytest.fixture(scope="module")
def small_forest(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(c), 1.0, float(a * 3 + b * c)) for a, b, c in rng.integers(0, 9, (400, 3))]
    table = VectorAssembler(inputCols=NAMES, outputCol="features").transform(spark.createDataFrame(rows, [*NAMES, "label"]))
    return RandomForestRegressor(numTrees=4, maxDepth=5, seed=1, featureSubsetStrategy="all").fit(table), table


def expected_value(leaves, n_trees, x, known) -> float:
    """The forest's price for ``x`` if only the features in ``known`` are known."""
    total = 0.0
    for leaf in leaves:
        part = leaf.value
        for feature, low, high, share in zip(leaf.features, leaf.low, leaf.high, leaf.share):
            part *= (low < x[feature] <= high) if feature in known else share
        total += part
    return total / n_trees


def test_shapley_values_equal_all_subsets(spark, small_forest):
    forest, table = small_forest
    leaves = X.forest_leaves(forest)
    assert sum(leaf.share.prod() for leaf in leaves) == pytest.approx(4)
    rows = spark.createDataFrame([(i, [float(i), float(9 - i), i / 2, math.inf]) for i in range(10)], "id long, features array<double>")
    for row in X.contributions(rows, forest, "id").collect():
        x = [float(row["id"]), float(9 - row["id"]), row["id"] / 2, math.inf]
        assert row["predicted_price"] == pytest.approx(forest.predict(Vectors.dense(x)))
        assert row["base_price"] + sum(row["contributions"]) == pytest.approx(row["predicted_price"])
        assert row["contributions"][3] == 0
        for i in range(4):
            others, value = [j for j in range(4) if j != i], 0.0
            for size in range(4):
                weight = math.factorial(size) * math.factorial(3 - size) / math.factorial(4)
                for known in combinations(others, size):
                    value += weight * (expected_value(leaves, 4, x, {*known, i}) - expected_value(leaves, 4, x, {*known}))
            assert row["contributions"][i] == pytest.approx(value, abs=1e-9)


def test_neighbouring_leaves_share_a_table(small_forest):
    leaves = X.forest_leaves(small_forest[0])
    rows = np.random.default_rng(7).uniform(-1, 10, (200, 4))
    price, parts = X.shapley_values(rows, X.bunches(leaves, 1), 4)
    for most_cases in (16, 256, 2048):
        bunched = X.bunches(leaves, most_cases)
        assert len(bunched) < len(leaves) and [leaf for b in bunched for leaf in b.leaves] == leaves
        assert all(math.prod(len(e) + 1 for e in b.edges.values()) <= most_cases for b in bunched if len(b.leaves) > 1)
        together = X.shapley_values(rows, bunched, 4)
        assert together[0] == pytest.approx(price) and together[1] == pytest.approx(parts, abs=1e-9)


def test_effects_of_a_linear_price(spark):
    rng = np.random.default_rng(5)
    rows = spark.createDataFrame([(float(a), float(b), 7.0) for a, b in rng.normal(size=(500, 2))], "a double, b double, c double")
    price = lambda moved: moved.withColumn("predicted", 4 * F.col("a") - F.col("b") * 2 + F.col("c"))
    found = X.accumulated_effects(rows, ["a", "b", "c"], price).orderBy("field", "edge_no").collect()
    first = {r["field"]: r["edge"] for r in reversed(found)}
    slope = {"a": 4, "b": -2, "c": 0}
    assert [r["edge_no"] for r in found] == [*range(21), *range(21), 0]
    for r in found:
        assert r["effect"] == pytest.approx(slope[r["field"]] * (r["edge"] - first[r["field"]]), abs=1e-9)
    assert sum(r["n_rows"] for r in found if r["field"] == "a") == 500


def test_jobs_use_the_saved_model(spark, sf0001, scratch):
    path = f"{scratch}/bundle"
    training.train_price_model(spark, sf0001, path, ForestSettings(num_trees=5, max_depth=4))
    explained = jobs.explain_predictions(spark, sf0001, path)
    wrong = explained.where(F.abs(F.col("base_price") + F.aggregate("contributions", F.lit(0.0), lambda a, b: a + b) - F.col("predicted_price")) > 0.01)
    assert explained.count() > 0 and wrong.isEmpty() and explained.select(F.size("contributions")).distinct().collect() == [(13,)]
    found = jobs.local_effects(spark, sf0001, path).collect()
    clean = clean_districts(read_districts(spark, sf0001)).toPandas()
    bundle = load_bundle(spark, path)
    # Income by hand: ln(1 + income) moves with it.
    income = sorted((r["edge_no"], r["edge"], r["n_rows"], r["effect"]) for r in found if r["field"] == "median_income")
    encoded = {r[S.CATEGORY]: r["encoded"] for r in bundle.encoding.table.collect()}

    def price(row, value):
        x = {**row, S.CATEGORY: encoded[row[S.CATEGORY]], "median_income": value, S.LOG_INCOME: math.log1p(value)}
        return bundle.forest.predict(Vectors.dense([x[c] for c in bundle.feature_names]))

    effect = 0.0
    for (_, low, *_), (_, high, n, got) in list(zip(income, income[1:]))[:3]:
        inside = clean[(clean["median_income"] <= high) & ((clean["median_income"] > low) | (low == income[0][1]))]
        assert len(inside) == n
        effect += np.mean([price(r, high) - price(r, low) for r in inside.to_dict("records")])
        assert got == pytest.approx(effect)
    with pytest.raises(FileNotFoundError):
        jobs.explain_predictions(spark, sf0001, f"{scratch}/missing")
