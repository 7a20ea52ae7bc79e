"""Column functions against plain-Python definitions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatelens.functions.numeric import (
    currency_text,
    finite_or_null,
    parse_decimal_text,
    plain_decimal_text,
    safe_ratio,
    with_plain_decimal_texts,
)


def python_parse(text):
    """Reference rule: Python's float() without the words nan/inf/infinity,
    and only finite results."""
    if text is None:
        return None
    stripped = text.strip().lstrip("+-").lower()
    if stripped in ("nan", "inf", "infinity"):
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def python_plain(x):
    if x is None or not math.isfinite(x):
        return None
    r = repr(x)
    if "e" in r:
        s = format(Decimal(r), "f")
        return s if "." in s else s + ".0"
    return r


# Typed form values, including ones the service must reject (made up for the test).
TYPED = [
    "1", "-122.23", " 37.88 ", "\t41\n", "+5", "5.", ".5", "-.5", "1e3", "1E-3", "1_000", "1__000", "_1", "1_",
    "1,250", "7,5", "N/A", "", " ", "-", "—", "nan", "NaN", "inf", "-inf", "Infinity", "0x1F", "abc", "1d", "1f",
    "١٢٣", "١٢٣.٥", "１２３", "1e999", "-0", "0.0", "1e-400", "12e", "e5", "1.2.3", "１_２", None,
]


def _column_values(data_dir: str) -> list[str]:
    table = pq.read_table(f"{data_dir}/score_requests.parquet", columns=["longitude", "median_income", "total_rooms"])
    vals = set()
    for col in table.columns:
        vals.update(v for v in col.to_pylist() if v is not None)
    return sorted(vals)


def test_parse_decimal_text_matches_python(spark, sf001, odd_dir):
    values = TYPED + _column_values(sf001) + _column_values(odd_dir)
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_decimal_text(F.col("t"))).collect()]
    for text, value in zip(values, got):
        expected = python_parse(text)
        assert value == expected or (value is None and expected is None), (text, value, expected)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=20, max_size=200))
def test_plain_decimal_text_is_shortest_round_trip(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()]
    staged = [r[0] for r in with_plain_decimal_texts(df, {"t": F.col("x")}).select("t").collect()]
    for x, a, b in zip(xs, got, staged):
        assert a == python_plain(x) == b, (x, a, b)


def test_plain_decimal_text_examples(spark):
    xs = [52.0, -122.23, 1234567.0, 0.0001, 1e16, 123456789012.5, 2.675, -0.0, 5e-324, 1.7976931348623157e308, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()]
    assert got[:3] == ["52.0", "-122.23", "1234567.0"]
    assert got == [python_plain(x) for x in xs]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=20, max_size=200))
def test_currency_text_matches_python(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(currency_text(F.col("x"))).collect()]
    assert got == [f"${x:,.2f}" for x in xs]


def test_currency_text_null_and_half_even(spark):
    df = spark.createDataFrame([(None,), (2.675,), (0.125,), (1234567.891,)], "x double")
    got = [r[0] for r in df.select(currency_text(F.col("x"))).collect()]
    assert got == ["$0.00", "$2.67", "$0.12", "$1,234,567.89"]


def test_finite_and_ratio_guards(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (1.0, 0.0), (0.0, 0.0), (float("nan"), 1.0), (float("inf"), 1.0), (None, 1.0), (1e308, 1e-308)],
        "a double, b double",
    )
    rows = df.select(finite_or_null(F.col("a")).alias("f"), safe_ratio(F.col("a"), F.col("b")).alias("r")).collect()
    assert [r["f"] for r in rows] == [1.0, 1.0, 0.0, None, None, None, 1e308]
    assert [r["r"] for r in rows] == [0.5, None, None, None, None, None, None]


@pytest.mark.parametrize("mode", ["PERMISSIVE"])
def test_parse_ignores_ansi_mode(spark, mode):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            df = spark.createDataFrame([("abc",), ("1,5",), ("2",)], "t string")
            assert [r[0] for r in df.select(parse_decimal_text(F.col("t"))).collect()] == [None, None, 2.0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
