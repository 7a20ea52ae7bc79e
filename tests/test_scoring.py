"""Where scoring requests end up, on requests made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math

import pytest
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import linear, profile
from estatelens.operators.encoding import target_encode_fit
from estatelens.operators.exports import write_csv
from estatelens.operators.features import clean_districts
from estatelens.plans import scoring, training
from estatelens.plans.models import load_bundle
from estatelens.sources.legacy_logs import history_import, rejected_log_files
from estatelens.sources.tables import read_districts

HUGE, TINY = "1" + "0" * 300, "0." + "0" * 20 + "1"
GOOD = ["-121.5", "37.25", "20", "1000", "200", "600", "250", "4.5"]


def made_up_requests(spark):
    at = dt.datetime(2025, 3, 1, 12, 0, 0)
    change = lambda i, text: [text if k == i else v for k, v in enumerate(GOOD)]
    rows = [
        (1, "a@x.org", GOOD, "INLAND"),
        (2, "b@x.org", change(6, "0"), "INLAND"),
        (3, "b@x.org", change(0, "abc"), "INLAND"),
        (4, "c@x.org", change(7, "-1"), "INLAND"),
        (5, "c@x.org", [*GOOD[:3], HUGE, *GOOD[4:6], TINY, GOOD[7]], "DOWNTOWN"),
        (6, None, GOOD, "INLAND"),
        (7, "a@x.org", GOOD, None),
    ]
    rows.append(rows[0])
    return spark.createDataFrame([(i, u, at, at, *v, c) for i, u, v, c in rows], S.SCORE_REQUESTS)


@pytest.fixture(scope="module")
def bundle(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scoring") / "bundle")
    training.train_price_model(spark, sf0001, bundle_path=path)
    return load_bundle(spark, path)


def test_every_request_is_logged_or_quarantined_once(spark, bundle, scratch):
    requests = made_up_requests(spark)
    for _ in range(2):
        scoring.score_requests_to_log(requests, bundle, f"{scratch}/log", f"{scratch}/quarantine")
        logged = [r["request_id"] for r in scoring.read_log(spark, f"{scratch}/log").collect()]
        stopped = {r["request_id"]: r["failed_fields"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
        assert logged == [1] and spark.read.parquet(f"{scratch}/quarantine").count() == len(stopped)
        assert stopped == {
            2: ["households"],
            3: ["longitude"],
            4: ["median_income"],
            5: ["rooms_per_household", "population_per_household"][: 1 + math.isinf(600 / float(TINY))],
            7: ["ocean_proximity"],
        }


def test_malformed_log_files_are_named(spark):
    record = '{"user_email": "a@x.org", "timestamp": "2021-01-01T00:00:00", "predicted_price": 5}'
    bad = {"tail": f"[{record}] garbage", "two": f"[{record}][{record}]", "extra": f"[{record}]]", "quotes": f"[{record}]".replace('"', "'"), "comma": f"[{record}], [{record}]", "cut": f"[{record}", "empty": ""}
    good = {"one": f"[\n {record}\n]", "none": "[]"}
    at = dt.datetime(2022, 1, 1)
    files = spark.createDataFrame([(k, at, v) for k, v in (bad | good).items()], "file_name string, modified_at timestamp_ntz, body string")
    assert {r["file_name"] for r in rejected_log_files(files).collect()} == set(bad)
    assert [r["file_name"] for r in history_import(files).collect()] == ["one"]


def test_csv_reads_back(spark, scratch):
    from estatelens.operators import exports as ex

    odd = 'say "hi", then  go '
    rows = spark.createDataFrame(
        [("a@x.org", i, *[odd if c == ex.CSV_COLUMNS[-2] else f"{i}" for c in ex.CSV_COLUMNS]) for i in range(1, 8)],
        ", ".join(["user_email string", "ordinal int", *(f"{c} string" for c in ex.CSV_COLUMNS)]),
    )
    write_csv(rows, f"{scratch}/csv", rows_per_piece=3)
    parts = [list(csv.reader(open(f, newline=""))) for f in sorted(glob.glob(f"{scratch}/csv/user_email=*/*.csv"))]
    assert len(parts) > 1 and all(p[0] == list(ex.CSV_TITLES) for p in parts)
    lines = [line for p in parts for line in p[1:]]
    assert [line[0] for line in lines] == [str(i) for i in range(1, 8)] and {line[-2] for line in lines} == {odd}


def test_constant_is_added_once(spark):
    matrix = spark.createDataFrame([(1, ["x", "zero"], [2.0, 0.0], 5.0), (2, ["x", "zero"], [3.0, 0.0], 5.0)], "district_id long, feature_names array<string>, features array<double>, label double")
    once = linear.add_constant(matrix)
    assert [(r["feature_names"], r["features"]) for r in once.orderBy("district_id").collect()] == [(["const", "x", "zero"], [1.0, 2.0, 0.0]), (["const", "x", "zero"], [1.0, 3.0, 0.0])]
    assert linear.add_constant(once).collect() == once.collect()


def test_clean_stage_counts_missing_keys(spark, sf0001):
    districts = read_districts(spark, sf0001)
    missing = districts.withColumn(S.DISTRICT_KEY, F.when(F.col(S.DISTRICT_KEY) % 2 == 0, F.col(S.DISTRICT_KEY)))
    got = {(r["stage"], r["column_name"]): r["n_null"] for r in profile.null_counts(missing).collect()}
    assert got["clean", S.DISTRICT_KEY] == clean_districts(missing).where(F.col(S.DISTRICT_KEY).isNull()).count() > 0


def test_log_has_few_files_for_each_bucket(spark, scratch):
    # Records made up for the test, spread over many tasks.
    at = dt.datetime(2025, 3, 1)
    rows = [(i, f"user{i % 3}@x.example", at, None, 1.0, f"id{i}") for i in range(600)]
    records = spark.createDataFrame(rows, "request_id long, user_email string, logged_at timestamp_ntz, input_parameters string, predicted_price double, prediction_id string")
    scoring.in_buckets(records.repartition(16)).write.partitionBy("user_bucket").parquet(f"{scratch}/log")
    buckets = glob.glob(f"{scratch}/log/user_bucket=*")
    assert buckets and all(len(glob.glob(f"{b}/part-*")) <= scoring.TASKS_PER_BUCKET for b in buckets)
    assert spark.read.parquet(f"{scratch}/log").count() == 600
