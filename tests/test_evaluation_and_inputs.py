"""Model quality figures and model inputs against numpy and plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from estatelens import schemas as S
from estatelens.operators import encoding, evaluation
from estatelens.operators.features import clean_districts
from estatelens.sources.tables import read_districts


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(5)
    actual = rng.uniform(1e5, 5e5, 200)
    return actual, actual + rng.normal(0, 2e4, 200)


@pytest.fixture(scope="module")
def frame(spark, scored):
    rows = [(i, float(a), float(p)) for i, (a, p) in enumerate(zip(*scored))]
    return spark.createDataFrame(rows[::-1], f"{S.DISTRICT_KEY} long, actual double, predicted double").repartition(5)


def test_errors_and_residuals(scored, frame):
    actual, predicted = scored
    error = actual - predicted
    mse = (error**2).mean()
    assert tuple(evaluation.regression_metrics(frame).first()) == pytest.approx(
        (200, abs(error).mean(), mse, mse**0.5, 1 - mse / actual.var())
    )
    assert evaluation.accuracy_percentage(frame).first()["accuracy_pct"] == pytest.approx(100 * (1 - abs(error).mean() / actual.mean()))
    assert tuple(evaluation.residual_summary(frame).first()) == pytest.approx(
        (error.mean(), error.std(ddof=1), predicted.min(), predicted.max(), predicted.mean())
    )
    assert {r[0]: r["error"] for r in evaluation.residual_table(frame).collect()} == pytest.approx(dict(enumerate(error)))
    series = sorted(evaluation.residual_series(frame, 7).collect())
    assert [(r[0], r[1]) for r in series] == [(i, i) for i in range(7)]
    assert [r["residual"] for r in series] == pytest.approx(list(error[:7]))
    shown = sorted(evaluation.preview_predictions(frame, 3).collect())
    assert [tuple(r) for r in shown] == [(i + 1, i, actual[i], predicted[i]) for i in range(3)]


def test_no_rows_and_equal_prices(spark, frame):
    assert tuple(evaluation.regression_metrics(frame.limit(0)).first()) == (0, None, None, None, None)
    equal = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "actual double, predicted double")
    assert evaluation.regression_metrics(equal).first()["r2"] is None


def test_indicators_of_two_thousand_categories(spark):
    # Category names made up for the test.
    names = [f"zone {i:04d}" for i in range(2000)]
    rows = [(i, c) for i, c in enumerate([*names, None, encoding.BASELINE_LEVEL])]
    districts = spark.createDataFrame(rows, f"{S.DISTRICT_KEY} long, {S.CATEGORY} string")
    for r in encoding.one_hot_encode(districts).collect():
        assert r["levels"] == names
        assert [i for i, x in enumerate(r["indicators"]) if x] == ([r[0]] if r[0] < 2000 else [])


def test_feature_matrices(spark, sf0001):
    districts = read_districts(spark, sf0001)
    source = {r[S.DISTRICT_KEY]: r for r in clean_districts(districts).collect()}
    clean = clean_districts(districts)
    fitted = encoding.target_encode_fit(clean)
    encoded = {r[S.CATEGORY]: r["encoded"] for r in fitted.table.collect()}
    for r in encoding.encoded_feature_matrix(clean, fitted).collect():
        want = [encoded[source[r[0]][c]] if c == S.CATEGORY else source[r[0]][c] for c in S.ENCODED_FEATURES]
        assert r["features"] == pytest.approx(want)
    matrix, names = encoding.onehot_feature_matrix(districts)
    for r in matrix.collect():
        row = source.get(r[S.DISTRICT_KEY])
        if row is not None:
            value = lambda n: float(row[S.CATEGORY] == n[4:]) if n.startswith("cat:") else row[n]
            assert r["feature_names"] == names and r["features"] == pytest.approx([value(n) for n in names])
