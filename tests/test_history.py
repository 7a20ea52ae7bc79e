"""History numbering, exports, legacy import and request validation against
brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import exports
from estatelens.operators.ordering import number_within_groups
from estatelens.plans import history_jobs
from estatelens.sources import legacy_logs
from estatelens.sources.tables import read_log_files


def _log_rows():
    # Records made up for the test: one busy user with ties and repeats.
    base = dt.datetime(2023, 5, 1, 12, 0, 0)
    params = (-122.23, 37.88, 41.0, 880.0, 129.0, 322.0, 126.0, 8.3252, "NEAR BAY")
    rows = []
    for i in range(300):
        ts = None if i % 50 == 0 else base + dt.timedelta(seconds=i // 3)
        rows.append((f"busy@desk.example_{i}", "busy@desk.example", ts, params, 1000.0 + i, i if i % 7 else None))
    rows.append(rows[5])
    rows.append(rows[5])
    rows.append(("q@x.example_1", "q@x.example", base, None, None, None))
    rows.append(("q@x.example_2", "Q@x.example", base, params, 5.5, 3))
    return rows


def _check_ordinals(rows):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["user_email"]].append(r)
    for user, rs in by_user.items():
        assert sorted(r["ordinal"] for r in rs) == list(range(1, len(rs) + 1))
        assert all(r["total"] == len(rs) for r in rs)
        for a in rs:
            for b in rs:
                if a["logged_at"] and b["logged_at"] and a["logged_at"] > b["logged_at"]:
                    assert a["ordinal"] < b["ordinal"]
                if a["logged_at"] and b["logged_at"] is None:
                    assert a["ordinal"] < b["ordinal"]


def test_text_report_layout(spark):
    log = spark.createDataFrame(_log_rows(), S.PREDICTION_LOG)
    as_of = F.lit(dt.datetime(2024, 1, 2, 3, 4, 5)).cast("timestamp_ntz")
    lines = exports.text_lines(log, as_of).collect()
    per_user = Counter(r["user_email"] for r in lines)
    totals = Counter(r[1] for r in _log_rows())
    for user, n in totals.items():
        assert per_user[user] == 7 + 14 * n
        nos = sorted(r["line_no"] for r in lines if r["user_email"] == user)
        assert nos == list(range(1, 7 + 14 * n + 1))
    q = sorted((r["line_no"], r["line"]) for r in lines if r["user_email"] == "q@x.example")
    text = [t for _, t in q]
    assert text[:7] == [
        "REAL ESTATE PRICE PREDICTION REPORT", "=" * 50, "User: q@x.example", "Generated: 2024-01-02 03:04:05",
        "Total Predictions: 1", "=" * 50, "",
    ]
    assert text[7:] == [
        "PREDICTION #1", "-" * 20, "ID: q@x.example_1", "Date: 2023-05-01T12:00:00", "Predicted Price: $0.00",
        "Location: N/A, N/A", "Housing Age: N/A years", "Total Rooms: N/A", "Total Bedrooms: N/A",
        "Population: N/A", "Households: N/A", "Median Income: N/A", "Ocean Proximity: N/A", "",
    ]
    Q = [t for _, t in sorted((r["line_no"], r["line"]) for r in lines if r["user_email"] == "Q@x.example")]
    assert Q[12:20] == [
        "Location: 37.88, -122.23", "Housing Age: 41.0 years", "Total Rooms: 880.0", "Total Bedrooms: 129.0",
        "Population: 322.0", "Households: 126.0", "Median Income: $8.33", "Ocean Proximity: NEAR BAY",
    ]


def test_csv_rows_and_written_files(spark, scratch):
    log = spark.createDataFrame(_log_rows(), S.PREDICTION_LOG)
    rows = exports.export_history(log, "csv", f"{scratch}/csv")
    got = {r["prediction_id"]: r for r in rows.collect() if r["user_email"] == "Q@x.example"}
    r = got["q@x.example_2"]
    assert (r["longitude"], r["median_income"], r["predicted_price"], r["timestamp"]) == (
        "-122.23", "8.3252", "$5.50", "2023-05-01T12:00:00"
    )
    written = spark.read.option("header", True).csv(f"{scratch}/csv")
    assert written.count() == len(_log_rows())
    assert written.columns[:2] == ["Prediction ID", "Timestamp"]


def test_requested_users_without_records_get_an_empty_export(spark, scratch):
    # Addresses made up for the test.
    log = spark.createDataFrame(_log_rows(), S.PREDICTION_LOG)
    users = spark.createDataFrame([("new@x.example",), ("q@x.example",), ("q@x.example",), (None,)], "user_email string")
    text = {}
    for fmt in exports.EXPORT_FORMATS:
        exports.export_history(log, fmt, f"{scratch}/{fmt}", users=users)
        folders = {f.name.split("=")[1].replace("%40", "@"): f for f in Path(f"{scratch}/{fmt}").glob("user_email=*")}
        assert set(folders) == {"new@x.example", "q@x.example"}
        text[fmt] = {u: "".join(p.read_text() for p in sorted(f.glob("part-*"))) for u, f in folders.items()}
    assert text["csv"]["new@x.example"].strip() == ",".join(exports.CSV_TITLES)
    assert text["csv"]["q@x.example"].splitlines()[0] == ",".join(exports.CSV_TITLES)
    assert len(text["csv"]["q@x.example"].splitlines()) == 2
    assert "Total Predictions: 0" in text["txt"]["new@x.example"].splitlines()
    assert json.loads(text["json"]["new@x.example"])["predictions"] == []
    assert json.loads(text["json"]["q@x.example"])["total_predictions"] == 1


def test_format_switch_rejects_other_formats(spark, scratch):
    log = spark.createDataFrame(_log_rows(), S.PREDICTION_LOG)
    with pytest.raises(ValueError):
        exports.export_history(log, "xml", f"{scratch}/x")


def test_json_export_is_valid_json_per_user(spark, scratch):
    log = spark.createDataFrame(_log_rows(), S.PREDICTION_LOG)
    lines = exports.json_lines(log, F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")).collect()
    by_user = defaultdict(list)
    for r in lines:
        by_user[r["user_email"]].append((r["line_no"], r["line"]))
    for user, ls in by_user.items():
        doc = json.loads("\n".join(t for _, t in sorted(ls)))
        assert doc["user_email"] == user
        assert doc["total_predictions"] == len(doc["predictions"])


def _python_import(body):
    try:
        data = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(data, list) or not all(isinstance(x, dict) for x in data):
        return None
    return data


def _ts(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    return dt.datetime.fromisoformat(text)


def test_legacy_import_matches_python_json(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        files = pq.read_table(f"{d}/log_files.parquet").to_pylist()
        expected = {}
        for f in files:
            recs = _python_import(f["body"])
            for i, rec in enumerate(recs or [], start=1):
                expected[(f["file_name"], i)] = rec
        got = legacy_logs.history_import(read_log_files(spark, d)).collect()
        assert len(got) == len(expected)
        for r in got:
            rec = expected[(r["file_name"], r["position"])]
            assert r["user_email"] == rec.get("user_email")
            assert r["prediction_id"] == rec.get("prediction_id")
            assert r["logged_at"] == _ts(rec.get("timestamp"))
            price = rec.get("predicted_price")
            assert r["predicted_price"] == (None if price is None else float(price))
            params = rec.get("input_parameters")
            if params is None:
                assert r["input_parameters"] is None
            else:
                assert r["input_parameters"]["median_income"] == params.get("median_income")
                assert r["input_parameters"]["ocean_proximity"] == params.get("ocean_proximity")
        rejected = {r["file_name"] for r in legacy_logs.rejected_log_files(read_log_files(spark, d)).collect()}
        assert rejected == {f["file_name"] for f in files if _python_import(f["body"]) is None}


def test_legacy_import_edge_bodies(spark):
    # Bodies made up for the test, including broken ones.
    bodies = [
        ("empty.json", ""),
        ("none.json", "[]"),
        ("cut.json", '[\n  {"user_email": "a@b.example", "timestamp": "2021-01-01T00:00:00"'),
        ("object.json", '{"user_email": "a@b.example"}'),
        ("numbers.json", "[1, 2]"),
        ("ok.json", '[{"user_email": "a@b.example", "timestamp": "2021-01-01T00:00:00", "predicted_price": 250000}]'),
        ("mixed.json", '[{"user_email": "a@b.example"}, 3]'),
    ]
    df = spark.createDataFrame([(n, dt.datetime(2021, 1, 1), b) for n, b in bodies], S.LOG_FILES)
    got = legacy_logs.history_import(df).collect()
    assert [(r["file_name"], r["position"], r["predicted_price"]) for r in got] == [("ok.json", 1, 250000.0)]
    rejected = sorted(r["file_name"] for r in legacy_logs.rejected_log_files(df).collect())
    assert rejected == ["cut.json", "empty.json", "mixed.json", "numbers.json", "object.json"]


def test_large_user_report_is_written_in_ordered_pieces(spark, scratch):
    import glob
    import os

    log = spark.createDataFrame(_log_rows(), S.PREDICTION_LOG)
    lines = exports.text_lines(log, F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz"))
    exports.write_lines(lines, f"{scratch}/txt", lines_per_piece=500)
    expected = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: (r["user_email"], r["line_no"])):
        expected[r["user_email"]].append(r["line"])
    for user, want in expected.items():
        folder = glob.glob(f"{scratch}/txt/user_email={user.replace('@', '%40')}") or glob.glob(
            f"{scratch}/txt/user_email={user}"
        )
        assert folder, user
        parts = sorted(p for p in os.listdir(folder[0]) if p.startswith("part-"))
        text = []
        for p in parts:
            with open(os.path.join(folder[0], p)) as fh:
                text += fh.read().splitlines()
        assert text == want
        if len(want) <= 500:
            assert len(parts) == 1


def test_files_written_on_disk_equal_those_of_spark(spark, scratch, monkeypatch):
    # Addresses and categories made up for the test.
    users = ["a/b=c@x.example", "it's@x.example", "plain@x.example", "größe@x.example", ""]
    odd = ['say "hi", twice', " spaced ", "two\nlines", "", "#1", "back\\slash"]
    log = spark.createDataFrame(
        [(f"id{i}", u, dt.datetime(2024, 1, 1, 0, i), (*[float(i)] * 8, odd[i]), 1234.5, i) for u in users for i in range(6)],
        S.PREDICTION_LOG,
    )
    wanted = spark.createDataFrame([(u,) for u in [*users, "new@x.example"]], "user_email string")
    as_of = F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")
    written = {}
    for where in ("disk", "spark"):
        for fmt in exports.EXPORT_FORMATS:
            exports.export_history(log, fmt, f"{scratch}/{where}/{fmt}", as_of, wanted)
            for folder in Path(f"{scratch}/{where}/{fmt}").glob("user_email=*"):
                files = sorted(folder.glob("part-*"))
                written[where, fmt, folder.name] = b"".join(f.read_bytes() for f in files), {f.suffix for f in files}
        # Any other storage is left to Spark's writers.
        monkeypatch.setattr(exports, "disk_folder", lambda *_: None)
    on_disk = {k[1:]: v for k, v in written.items() if k[0] == "disk"}
    assert len(on_disk) == 18 and on_disk == {k[1:]: v for k, v in written.items() if k[0] == "spark"}
    # One name for each piece, so that a repeated task replaces its own files.
    assert [f.name for f in Path(f"{scratch}/disk/txt/user_email=plain@x.example").iterdir()] == ["part-00000.txt"]


def test_text_export_hands_on_one_row_per_record(spark, scratch, monkeypatch):
    written, write = [], exports.write_lines
    monkeypatch.setattr(exports, "write_lines", lambda lines, path: written.append(lines) or write(lines, path))
    log = spark.createDataFrame(_log_rows(), S.PREDICTION_LOG)
    lines = exports.export_history(log, "txt", f"{scratch}/txt")
    n_users = len({r[1] for r in _log_rows()})
    assert written[0].count() == n_users + len(_log_rows())
    assert lines.count() == 7 * n_users + 14 * len(_log_rows())


def test_delivered_reports_count_records_once(spark, scratch, monkeypatch):
    # Addresses made up for the test: repeated, in another case, empty, missing, without records, without requests.
    at = lambda day: dt.datetime(2024, 1, day)
    asked = ["a@x.example", "a@x.example", "A@x.example", "", None, "new@x.example"]
    record = lambda i, user, day: (f"id{i}", user, day and at(day), None, 1.0, i)
    logged = [record(1, "a@x.example", 3), record(1, "a@x.example", 3), record(2, "a@x.example", 1), record(3, "a@x.example", None),
              record(4, "A@x.example", None), record(5, "", 2), record(6, None, 4), record(7, "other@x.example", 5)]
    requests = [(i, user, at(1), at(1), *["1"] * 8, "INLAND") for i, user in enumerate(asked)]
    spark.createDataFrame(requests, S.SCORE_REQUESTS).write.parquet(f"{scratch}/score_requests.parquet")
    spark.createDataFrame(logged, S.PREDICTION_LOG).write.parquet(f"{scratch}/prediction_log.parquet")
    plans, totals = [], exports._totals

    def seen(log, users):
        found = totals(log, users)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    monkeypatch.setattr(exports, "_totals", seen)
    listed = history_jobs.history_report_delivery(spark, scratch, f"{scratch}/reports").collect()
    want = {"a@x.example": (4, at(1), at(3)), "A@x.example": (1, None, None), "": (1, at(2), at(2)), "new@x.example": (0, None, None)}
    assert sorted(map(tuple, listed)) == sorted(((u, fmt, *v) for u, v in want.items() for fmt in exports.EXPORT_FORMATS), key=lambda r: r[:2])
    assert len(plans) == 3 and not any("Aggregate" in p or "Join" in p for p in plans)
    for user, (n, *_) in want.items():
        text = {fmt: (Path(scratch, "reports", fmt, exports._folder_name(user.encode())) / f"part-00000.{fmt if fmt == 'csv' else 'txt'}").read_text() for fmt in exports.EXPORT_FORMATS}
        assert len(text["csv"].splitlines()) == 1 + n
        assert json.loads(text["json"])["total_predictions"] == n == len(json.loads(text["json"])["predictions"])
        assert f"Total Predictions: {n}\n" in text["txt"] and text["txt"].count("PREDICTION #") == n
    assert all(len(list(Path(scratch, "reports", fmt).glob("user_email=*"))) == len(want) for fmt in exports.EXPORT_FORMATS)
