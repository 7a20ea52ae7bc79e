"""Category repair, previous valuations, visits and feed profiles against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from estatelens import schemas as S
from estatelens.operators import category_repair as repairs
from estatelens.plans import scoring
from estatelens.sources.tables import read_table
from estatelens.streaming import visits

START = dt.datetime(2025, 3, 1, 12)
GOOD = ["-121.5", "37.25", "20", "1000", "200", "600", "250", "4.5"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repair_equals_plain_edit_distance(spark):
    rng = random.Random(4)
    texts = {*repairs.KNOWN_CATEGORIES, "ILAND", "inland ", " NEAR \t  BAY\n", "", " ", "NİAR BAY", "🙂 NEAR BAY", "x" * 500, "near ocen"}
    for known in repairs.KNOWN_CATEGORIES:
        for _ in range(15):
            text = list(known)
            for _ in range(rng.randrange(4)):
                text.insert(rng.randrange(len(text) + 1), rng.choice("ABNé "))
                del text[rng.randrange(len(text))]
            texts.add("".join(text))
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in " ".join(t.split()))
    for r in repairs.repair(spark.createDataFrame([(t,) for t in texts], "typed string")).collect():
        near = sorted((edits(lower(r["typed"]), lower(k)), k) for k in repairs.KNOWN_CATEGORIES)
        clear = near[0][0] <= 2 and near[0][0] < near[1][0]
        assert (r["edits"], r["meant"]) == (near[0][0], near[0][1] if clear else None), r["typed"]


def made_up_requests(spark, rng: random.Random, n: int = 500):
    """Requests made up for the test; one user has a third of them, some arrive days late."""
    rows = []
    for i in range(n):
        user = rng.choice(["desk", "desk", "a@x", "A@x", "b", None])
        at = START + dt.timedelta(minutes=rng.choice([1, 30, 7.5]) * rng.randrange(300))
        late = at + dt.timedelta(days=rng.choice([0, 0, 0, 3]))
        rows.append((i, user, at, late, *GOOD[:7], rng.choice(["4.5", "abc"]), "INLAND"))
    return spark.createDataFrame(rows + rows[:40], S.SCORE_REQUESTS), rows


def test_previous_valuation(spark, scratch):
    rng = random.Random(7)
    requests, rows = made_up_requests(spark, rng)
    log = []
    for i in range(300):
        at = rng.choice([None, START + dt.timedelta(minutes=30 * rng.randrange(-200, 300))])
        log.append(("id", rng.choice(["desk", "desk", "a@x", "b"]), at, None, rng.choice([None, math.nan, 1.0, 2.0, 3.0 + i]), rng.choice([None, i, 5])))
    requests.repartition(6).write.parquet(f"{scratch}/score_requests.parquet")
    spark.createDataFrame(log + log[:50], S.PREDICTION_LOG).write.parquet(f"{scratch}/prediction_log.parquet")
    got = {r["request_id"]: (r["previous_at"], r["previous_price"]) for r in scoring.previous_valuation(spark, scratch).collect()}
    assert len(got) == len(rows)
    for i, user, at, *_ in rows:
        told = [(t, -1 if k is None else k, p) for _, u, t, _, p, k in log if u == user and t and t < at and p is not None and math.isfinite(p)]
        want = max(told, default=(None, None, None))
        assert got[i] == (want[0], want[2]), i


def test_changed_visits_are_worked_out_once(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    # A late request joins two visits; one of user b begins alone.
    parts = [("a", at(0), at(10), 2, 1, False), ("a", at(50), at(60), 3, 3, False), ("a", at(30), at(30), 1, 0, True), ("b", at(5), at(5), 1, 1, True)]
    changed = visits.joined_visits(spark.createDataFrame(parts, "user_email string, started_at timestamp_ntz, ended_at timestamp_ntz, n_requests long, n_accepted long, fresh boolean"))
    rows = visits.visit_rows(changed, 4)
    assert sorted(map(tuple, rows.collect())) == [("a", at(0), at(60), 6, 4, 4), ("a", at(50), at(60), 0, 0, 4), ("b", at(5), at(5), 1, 1, 4)]
    windows = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
    assert windows(rows) == windows(changed) > 0
