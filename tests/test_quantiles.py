"""Exact quantiles against numpy's linear interpolation, including the
narrowing path and heavily repeated values."""

from __future__ import annotations

import numpy as np
import pytest

from estatelens.operators import quantiles
from estatelens.operators.quantiles import approx_quantiles, exact_quantiles

QS = [0.0, 0.01, 0.25, 0.5, 0.7, 0.75, 0.9, 0.999, 1.0]


def _frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double").repartition(7)


@pytest.mark.parametrize("pieces", [1000, 2])
def test_matches_numpy(spark, pieces):
    rng = np.random.default_rng(7)
    values = list(rng.normal(100, 20, 5000).round(1)) + [None] * 10 + [float("nan")]
    got = exact_quantiles(_frame(spark, values), [("x", q) for q in QS], accuracy=1000, pieces=pieces)
    finite = np.array([v for v in values if v is not None and np.isfinite(v)])
    for q in QS:
        assert got[("x", q)] == pytest.approx(np.quantile(finite, q), rel=1e-12)


def test_one_value_holds_a_third_of_rows(spark):
    rng = np.random.default_rng(3)
    values = list(rng.integers(0, 10**6, 4000)) + [500001] * 2000
    got = exact_quantiles(_frame(spark, values), [("x", q) for q in QS], pieces=5)
    for q in QS:
        assert got[("x", q)] == pytest.approx(np.quantile(np.array(values, dtype=float), q), rel=1e-12)


def test_empty_single_and_constant(spark):
    assert exact_quantiles(_frame(spark, [None, None]), [("x", 0.5)])[("x", 0.5)] is None
    assert exact_quantiles(_frame(spark, [3.0]), [("x", 0.9)])[("x", 0.9)] == 3.0
    assert exact_quantiles(_frame(spark, [2.0] * 50), [("x", 0.25)])[("x", 0.25)] == 2.0


def test_median_of_even_count_interpolates(spark):
    assert exact_quantiles(_frame(spark, [1, 2, 3, 10]), [("x", 0.5)])[("x", 0.5)] == 2.5


def test_approx_within_rank_error(spark):
    rng = np.random.default_rng(11)
    values = np.sort(rng.normal(0, 1, 20000))
    rows = approx_quantiles(_frame(spark, values), [("x", 0.25), ("x", 0.9)], accuracy=10000).collect()
    n = len(values)
    for r in rows:
        below = int(np.sum(values < r["value"]))
        at_or_below = int(np.sum(values <= r["value"]))
        assert below <= np.ceil((r["q"] + 0.001) * n)
        assert at_or_below >= np.floor((r["q"] - 0.001) * n)


def test_jobs_and_fetched_rows_do_not_grow_with_quantiles_or_values(spark, monkeypatch):
    df = _frame(spark, range(4096))
    rounds = []
    cut = quantiles._cut
    monkeypatch.setattr(quantiles, "_cut", lambda vals, pending, pieces: (rounds.append(len(pending)), cut(vals, pending, pieces)))
    for qs in ([0.3], [i / 40 for i in range(41)]):
        rounds.clear()
        got = exact_quantiles(df, [("x", q) for q in qs], accuracy=10, pieces=8)
        assert all(got[("x", q)] == pytest.approx(4095 * q) for q in qs)
        # Each round leaves an eighth of the values at most, and serves all quantiles at once.
        assert len(rounds) <= 5


def test_extreme_range(spark):
    values = [-1.7e308, -1.0, 5e-324, 2.0, 1.7e308]
    got = exact_quantiles(_frame(spark, values), [("x", 0.25), ("x", 0.5), ("x", 0.75)], pieces=4)
    assert [got[("x", q)] for q in (0.25, 0.5, 0.75)] == [-1.0, 5e-324, 2.0]
