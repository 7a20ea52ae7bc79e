"""Report delivery, the monthly trend and the reject monitor."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from estatelens import schemas as S
from estatelens.plans import history_jobs
from estatelens.streaming import reject_monitor


def test_reports_for_everyone_who_asked(spark, scratch):
    at = dt.datetime(2024, 5, 1)
    inputs = (1.0,) * 8 + ("INLAND",)
    request = lambda user: (1, user, at, at, *["1"] * 8, "INLAND")
    spark.createDataFrame([request("a@x.org"), request("new@x.org"), request("a@x.org"), request(None)], S.SCORE_REQUESTS).write.parquet(f"{scratch}/score_requests.parquet")
    log = [("p1", "a@x.org", at, inputs, 5.0, 1), ("p1", "a@x.org", at, inputs, 5.0, 1), ("p2", "a@x.org", None, None, None, 2), ("p3", "log@x.org", at, inputs, 5.0, 3)]
    spark.createDataFrame(log, S.PREDICTION_LOG).write.parquet(f"{scratch}/prediction_log.parquet")
    rows = history_jobs.history_report_delivery(spark, scratch, f"{scratch}/out").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("a@x.org", t, 3, at, at) for t in ("csv", "json", "txt")] + [("new@x.org", t, 0, None, None) for t in ("csv", "json", "txt")], key=str
    )
    text = lambda fmt, user: "".join(open(f).read() for f in sorted(glob.glob(f"{scratch}/out/{fmt}/user_email={user}/part-*")))
    assert json.loads(text("json", "new@x.org"))["predictions"] == [] and json.loads(text("json", "a@x.org"))["total_predictions"] == 3
    assert "Total Predictions: 0" in text("txt", "new@x.org") and text("txt", "a@x.org").count("PREDICTION #") == 3
    assert text("csv", "new@x.org").strip().startswith("Prediction ID,") and len(text("csv", "new@x.org").splitlines()) == 1
    assert len(text("csv", "a@x.org").splitlines()) == 4 and not text("csv", "log@x.org")
    with pytest.raises(ValueError):
        history_jobs.history_report_delivery(spark, scratch, f"{scratch}/other", ("csv", "pdf"))
    assert not glob.glob(f"{scratch}/other*")


def test_monitor_counts_each_request_once_across_restarts(spark, scratch):
    at, good = dt.datetime(2024, 5, 1), ["-121.5", "37.25", "20", "1000", "200", "600", "250", "4.5"]
    change = lambda changes: [changes.get(i, v) for i, v in enumerate(good)]
    row = lambda i, batch, fields, category="INLAND": (i, batch, None, at, *fields, category)
    feed = [
        row(1, 1, good), row(1, 1, good), row(2, 1, change({0: "abc", 7: ""})), row(3, 1, change({6: "0"})),
        row(4, 2, good, None), row(5, 2, change({7: "-1"})), row(6, 2, change({3: "1" + "0" * 300, 6: "0." + "0" * 20 + "1"})),
    ]
    write = lambda rows: spark.createDataFrame(rows, S.REQUEST_FEED).repartition(3).write.mode("append").parquet(f"{scratch}/request_feed.parquet")
    run = lambda: reject_monitor.stream_reject_summary(spark, scratch, f"{scratch}/counts", f"{scratch}/checkpoint").orderBy("batch_no").collect()
    write(feed[:4])
    assert [tuple(r)[:5] for r in run()] == [(1, 3, 1, 1, 1)]
    write([*feed[4:], feed[2]])
    for _ in range(2):
        rows = run()
        assert [tuple(r)[:5] for r in rows] == [(1, 3, 1, 1, 1), (2, 3, 0, 1, 2)]
    assert rows[0]["failed_longitude"] == rows[0]["failed_median_income"] == rows[1]["failed_ocean_proximity"] == 1
    assert rows[0]["failed_latitude"] == 0
