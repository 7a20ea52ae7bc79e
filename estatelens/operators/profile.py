"""Profiles of the housing table: shape, missing values, summary statistics
and per-attribute statistics.

Every statistic of a report is computed in one fused aggregation where the
definitions allow it; medians and quartiles come from
:mod:`estatelens.operators.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas as S
from estatelens.functions.numeric import finite_or_null, is_finite
from estatelens.operators.common import figures, numbered, rows_from_entries
from estatelens.operators.features import CLEAN_COLUMNS, clean_row_flag, finite_measures, with_derived_features
from estatelens.operators.quantiles import exact_quantiles, quantiles_with


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.NumericType):
        return "numeric"
    if isinstance(data_type, T.StringType):
        return "text"
    return "other"


def select_by_kind(df: DataFrame, kind: str, exclude: tuple[str, ...] = (S.DISTRICT_KEY,)) -> DataFrame:
    """Keep the numeric columns (``kind='numeric'``) or the text columns
    (``kind='text'``), leaving out the key."""
    keep = [f.name for f in df.schema.fields if _kind(f.dataType) == kind and f.name not in exclude]
    return df.select(*keep)


def dataset_overview(clean: DataFrame) -> DataFrame:
    """One row per column of the clean table (key excluded): position, name,
    type and kind, beside the row count and column count."""
    fields = [f for f in clean.schema.fields if f.name != S.DISTRICT_KEY]
    kinds = {c: kind for kind in ("numeric", "text", "other") for c in select_by_kind(clean, kind).columns}
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(kinds[f.name]).alias("kind"),
            F.col("n_rows"),
            F.lit(len(fields)).alias("n_columns"),
        )
        for i, f in enumerate(fields, start=1)
    ]
    return rows_from_entries(clean.agg(F.count(F.lit(1)).alias("n_rows")), entries)


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return ~is_finite(c)
    return c.isNull()


def null_counts(districts: DataFrame) -> DataFrame:
    """Missing values (null, NaN or infinite) per column of the raw table and
    of the rows that cleaning keeps, in one pass over the raw table."""
    cols = districts.columns
    derived = with_derived_features(finite_measures(districts))
    flagged = derived.withColumn("_is_clean", clean_row_flag(derived))
    aggs = [F.count(F.lit(1)).alias("n_raw"), F.count_if(F.col("_is_clean")).alias("n_clean")]
    aggs += [F.count_if(_is_missing(districts, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.count_if(F.col("_is_clean") & _is_missing(districts, c)).alias(f"k{i}") for i, c in enumerate(cols)]
    entries = []
    for i, c in enumerate(cols):
        entries.append(F.struct(F.lit("raw").alias("stage"), F.lit(c).alias("column_name"),
                                F.col(f"m{i}").alias("n_null"), F.col("n_raw").alias("n_rows")))
    for i, c in enumerate(cols):
        entries.append(F.struct(F.lit("clean").alias("stage"), F.lit(c).alias("column_name"),
                                F.col(f"k{i}").alias("n_null"), F.col("n_clean").alias("n_rows")))
    return rows_from_entries(flagged.agg(*aggs), entries)


def describe_numeric(districts: DataFrame, columns: list[str] = S.NUMERIC_MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column;
    each statistic skips missing values of its own column only."""
    vals = districts.select(*[finite_or_null(F.col(c)).alias(c) for c in columns])
    quant = exact_quantiles(vals, [(c, q) for c in columns for q in (0.25, 0.5, 0.75)])
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"),
            F.lit(quant[(c, 0.25)]).cast("double").alias("q25"),
            F.lit(quant[(c, 0.5)]).cast("double").alias("q50"),
            F.lit(quant[(c, 0.75)]).cast("double").alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return rows_from_entries(vals.agg(*aggs), entries)


def category_counts(clean: DataFrame) -> DataFrame:
    """Rows per category as stored, most frequent first, ties by text."""
    counts = clean.where(F.col(S.CATEGORY).isNotNull()).groupBy(S.CATEGORY).agg(F.count(F.lit(1)).alias("n_rows"))
    return numbered(counts, "rank", F.desc("n_rows"), F.asc(S.CATEGORY)).select(S.CATEGORY, "n_rows", "rank")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value of any column, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(column))
    )


def geo_figures() -> dict[str, Column]:
    """Latitude and longitude extremes and means, and the number of distinct categories."""
    return {
        "lat_min": F.min("latitude"),
        "lat_max": F.max("latitude"),
        "lat_mean": F.avg("latitude"),
        "lon_min": F.min("longitude"),
        "lon_max": F.max("longitude"),
        "lon_mean": F.avg("longitude"),
        "n_categories": F.count_distinct(S.CATEGORY),
    }


def geo_extent(clean: DataFrame) -> DataFrame:
    return figures(clean, geo_figures())


def geo_extent_by_category(clean: DataFrame) -> DataFrame:
    """Per category as stored: districts, latitude and longitude extremes and
    means, and mean price; the location profile split by proximity zone."""
    return clean.groupBy(S.CATEGORY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.avg("latitude").alias("lat_mean"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
        F.avg("longitude").alias("lon_mean"),
        F.avg(S.LABEL).alias("mean_price"),
    )


def _spread_figures(column: str, prefix: str, median: float | None) -> dict[str, Column]:
    return {
        f"{prefix}_min": F.min(column),
        f"{prefix}_max": F.max(column),
        f"{prefix}_mean": F.avg(column),
        f"{prefix}_median": F.lit(median).cast("double"),
    }


def age_figures(known: dict) -> dict[str, Column]:
    return _spread_figures("housing_median_age", "age", known[("housing_median_age", 0.5)])


def population_figures(known: dict) -> dict[str, Column]:
    return _spread_figures("population", "pop", known[("population", 0.5)])


def age_stats(clean: DataFrame, known=None) -> DataFrame:
    return figures(clean, age_figures(quantiles_with(clean, [("housing_median_age", 0.5)], known)))


def population_stats(clean: DataFrame, known=None) -> DataFrame:
    return figures(clean, population_figures(quantiles_with(clean, [("population", 0.5)], known)))


def room_figures() -> dict[str, Column]:
    """Means of the room counts and of the per-row room ratios (means of
    ratios, not ratios of sums)."""
    return {
        "avg_total_rooms": F.avg("total_rooms"),
        "avg_total_bedrooms": F.avg("total_bedrooms"),
        "avg_rooms_per_household": F.avg("rooms_per_household"),
        "avg_bedrooms_per_room": F.avg("bedrooms_per_room"),
    }


def room_stats(clean: DataFrame) -> DataFrame:
    return figures(clean, room_figures())


def household_figures() -> dict[str, Column]:
    return {
        "hh_min": F.min("households"),
        "hh_max": F.max("households"),
        "hh_mean": F.avg("households"),
        "avg_people_per_household": F.avg("population_per_household"),
    }


def household_stats(clean: DataFrame) -> DataFrame:
    return figures(clean, household_figures())


def income_figures(high_income: float = 10.0) -> dict[str, Column]:
    """Income range and mean; districts with income strictly above ``high_income``."""
    return {
        "income_min": F.min("median_income"),
        "income_max": F.max("median_income"),
        "income_mean": F.avg("median_income"),
        "n_high_income": F.count_if(F.col("median_income") > F.lit(high_income)),
    }


def income_stats(clean: DataFrame, high_income: float = 10.0) -> DataFrame:
    return figures(clean, income_figures(high_income))


def preview_rows(districts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by key (a top-k, not a full sort), numbered from 1."""
    cols = [S.DISTRICT_KEY] + S.SOURCE_COLUMNS
    top = districts.select(*cols).orderBy(S.DISTRICT_KEY, *S.SOURCE_COLUMNS).limit(n)
    return numbered(top, "ordinal", F.asc(S.DISTRICT_KEY), *[F.asc(c) for c in S.SOURCE_COLUMNS]).select(
        "ordinal", *cols
    )


__all__ = [
    "CLEAN_COLUMNS",
    "age_stats",
    "category_counts",
    "dataset_overview",
    "describe_numeric",
    "geo_extent",
    "geo_extent_by_category",
    "household_stats",
    "income_stats",
    "null_counts",
    "population_stats",
    "preview_rows",
    "room_stats",
    "select_by_kind",
    "value_counts",
]
