"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def figures(df: DataFrame, named: dict[str, Column]) -> DataFrame:
    """One row with a column for each named aggregate, from one pass."""
    return df.agg(*[c.alias(name) for name, c in named.items()])


def rows_from_entries(df: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into several rows: each entry is a struct
    built from the aggregate's columns."""
    return df.select(F.inline(F.array(*entries)))


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Number the rows of a small result 1..n in the given order.

    Only for results whose size is bounded by a handful of groups (categories,
    features, bins); large tables are numbered with
    :func:`estatelens.operators.ordering.number_within_groups`.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
