"""Top-k search against all inner products (vectors made up for the test)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from estatelens.llm.vector_search import top_k


@pytest.mark.parametrize("per_pass", [3, 1000])
def test_matches_all_products(spark, per_pass):
    rng = random.Random(1)
    rows = [(i, [round(rng.gauss(0, 0.2), 2) for _ in range(40)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(30)]  # ties
    rows += [(400, None), (401, []), (402, [float("nan")] * 40), (410, [None] + [0.1] * 39), (411, [float("inf")] + [0.0] * 39), (420, [0.5, 0.5]), (421, [1e9] * 40), (430, [0.0] * 40)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<double>, rank int").repartition(4)
    got = top_k(frame, F.col("vec_id") % 10 == 0, k=10, queries_per_pass=per_pass)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            expected |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_empty(spark):
    assert top_k(spark.createDataFrame([], "vec_id long, vector array<float>"), F.lit(True)).count() == 0
