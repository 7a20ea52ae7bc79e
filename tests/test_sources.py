"""Readers and writers: CSV ingest by header name, explicit-schema Parquet
reads, the clean table write and column alignment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators.features import align_columns, clean_districts
from estatelens.plans.reports import write_clean_features
from estatelens.sources.tables import import_housing_csv, read_districts, read_housing_csv


def test_csv_round_trip_binds_by_header(spark, sf0001, scratch):
    districts = read_districts(spark, sf0001)
    # Columns written in a different order; reading must bind them by name.
    reordered = districts.select(*reversed(districts.columns))
    reordered.coalesce(1).write.option("header", True).csv(f"{scratch}/csv")
    back = read_housing_csv(spark, f"{scratch}/csv")
    assert back.columns == districts.columns
    a = sorted(tuple(r) for r in districts.collect())
    b = sorted(tuple(r) for r in back.collect())
    assert a == b


def test_csv_with_bad_numbers_reads_them_as_null(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        # Rows made up for the test.
        fh.write("median_income,longitude,ocean_proximity\n3.5,-122.1,INLAND\nNA,abc,NEAR BAY\n")
    rows = read_housing_csv(spark, path).orderBy(F.col("median_income").asc_nulls_last()).collect()
    assert rows[0]["median_income"] == 3.5 and rows[0]["longitude"] == -122.1
    assert rows[1]["median_income"] is None and rows[1]["longitude"] is None
    assert rows[1]["latitude"] is None and rows[1]["ocean_proximity"] == "NEAR BAY"


def test_clean_table_write_reports_counts(spark, sf0001, scratch):
    report = write_clean_features(read_districts(spark, sf0001), f"{scratch}/clean")
    assert report.rows_read == read_districts(spark, sf0001).count()
    assert report.rows_kept == clean_districts(read_districts(spark, sf0001)).count()
    assert spark.read.parquet(report.path).columns[:2] == [S.DISTRICT_KEY, "longitude"]


def test_align_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "b double, a double, extra double")
    assert align_columns(df, ["a", "b"]).columns == ["a", "b"]
    assert align_columns(df, ["a", "c"], on_missing="zero").first()["c"] == 0.0
    assert align_columns(df, ["a", "c"], on_missing="null").first()["c"] is None
    with pytest.raises(ValueError):
        align_columns(df, ["a", "c"])


def test_csv_import_keeps_text_and_sets_bad_records_aside(spark, scratch):
    # Records made up for the test; the columns stand in no particular order.
    names = ["ocean_proximity", "median_house_value", "district_id", *S.NUMERIC_INPUTS]
    rest = ",1,2,3,4,5,6,7,8"
    good = {
        1: ('"say ""hi"", you"', "100.5"), 2: ('"two\nlines"', "inf"), 3: (" NEAR  BAY ", "1d"), 4: ("NULL", ""), 5: ("", "-3"), 6: ('""', "x"), 7: ("Größe", "1e3"),
    }
    bad = ["INLAND,1,8", "INLAND,1,9" + rest + ",9", "INLAND,1,x" + rest, "INLAND,1," + rest, "INLAND,1,1.5" + rest]
    with open(f"{scratch}/in.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([",".join(names), *[f"{c},{v},{i}{rest}" for i, (c, v) in good.items()], *bad]) + "\n")
    table = import_housing_csv(spark, f"{scratch}/in.csv", f"{scratch}/tables", f"{scratch}/rejected")
    assert table.columns == S.DISTRICTS.names and [r[0] for r in read_districts(spark, f"{scratch}/tables").select("latitude").distinct().collect()] == [2.0]
    got = {r["district_id"]: (r[S.CATEGORY], r[S.LABEL]) for r in table.collect()}
    assert got == {
        1: ('say "hi", you', 100.5), 2: ("two\nlines", None), 3: (" NEAR  BAY ", None), 4: ("NULL", None), 5: (None, -3.0), 6: (None, None), 7: ("Größe", 1000.0),
    }
    assert sorted(r["record"] for r in spark.read.parquet(f"{scratch}/rejected").collect()) == sorted(bad)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_housing_csv(spark, f"{scratch}/missing.csv")


def test_select_by_kind_and_value_counts(spark, sf0001):
    from estatelens.operators.profile import select_by_kind, value_counts

    districts = read_districts(spark, sf0001)
    assert select_by_kind(districts, "numeric").columns == S.NUMERIC_MEASURES
    assert select_by_kind(districts, "text").columns == [S.CATEGORY]
    counts = value_counts(districts, S.CATEGORY).collect()
    assert sum(r["count"] for r in counts) == districts.where(F.col(S.CATEGORY).isNotNull()).count()
    assert all(a["count"] >= b["count"] for a, b in zip(counts, counts[1:]))
