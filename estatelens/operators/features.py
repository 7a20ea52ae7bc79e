"""Derived district features and the clean feature table.

Cleaning keeps every row whose ten source columns and four derived features
are all present.  A ratio with a zero divisor, and any NaN or infinite value,
counts as missing.  Implausible but finite values stay, and the category is
kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.functions.numeric import finite_or_null, safe_ratio

# Column order of the clean feature table.
CLEAN_COLUMNS = [S.DISTRICT_KEY] + S.SOURCE_COLUMNS + S.DERIVED_FEATURES


def log_income(income: Column, mode: str = "ln1p") -> Column:
    """ln(1 + income) ('ln1p', as in training) or ln(income) ('ln', as the
    form scorer does); null when undefined."""
    if mode == "ln1p":
        return finite_or_null(F.log1p(income))
    if mode == "ln":
        return finite_or_null(F.ln(income))
    raise ValueError(f"income log mode must be 'ln1p' or 'ln', not {mode!r}")


def ratio_columns(
    rooms: Column, bedrooms: Column, population: Column, households: Column
) -> dict[str, Column]:
    """The three per-district ratios; null on a zero divisor."""
    return {
        "rooms_per_household": safe_ratio(rooms, households),
        "bedrooms_per_room": safe_ratio(bedrooms, rooms),
        "population_per_household": safe_ratio(population, households),
    }


def finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values of the nine numeric measures by null."""
    return df.withColumns({c: finite_or_null(F.col(c)) for c in S.NUMERIC_MEASURES})


def with_derived_features(df: DataFrame, income_log: str = "ln1p") -> DataFrame:
    """Add rooms_per_household, bedrooms_per_room, population_per_household and
    log_median_income."""
    derived = ratio_columns(F.col("total_rooms"), F.col("total_bedrooms"), F.col("population"), F.col("households"))
    derived[S.LOG_INCOME] = log_income(F.col("median_income"), income_log)
    return df.withColumns(derived)


def clean_districts(districts: DataFrame) -> DataFrame:
    """The clean feature table: derived features added, incomplete rows dropped.

    Repeated input rows stay as often as they appear.
    """
    complete = F.lit(True)
    for c in S.SOURCE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    for c in S.NUMERIC_MEASURES:
        complete = complete & (F.abs(F.col(c)) < F.lit(float("inf")))
    # Null checks on stored columns reach the Parquet scan as pushed filters.
    derived = with_derived_features(districts.where(complete))
    return derived.where(clean_row_flag(derived)).select(*CLEAN_COLUMNS)


def clean_row_flag(derived: DataFrame) -> Column:
    """True for a row, with derived features, whose ten source columns and four
    derived features are all present."""
    flag = F.lit(True)
    for c in S.SOURCE_COLUMNS + S.DERIVED_FEATURES:
        flag = flag & F.col(c).isNotNull()
    return flag


def align_columns(df: DataFrame, columns: list[str], on_missing: str = "error", fill: float = 0.0) -> DataFrame:
    """Select ``columns`` in that order and drop any others.

    An absent column is an error (``on_missing='error'``), becomes ``fill``
    (``'zero'``) or becomes null (``'null'``).
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing and on_missing == "error":
        raise ValueError(f"missing columns: {', '.join(missing)}")
    if on_missing not in ("error", "zero", "null"):
        raise ValueError("on_missing must be 'error', 'zero' or 'null'")
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(c))
        elif on_missing == "zero":
            out.append(F.lit(fill).cast("double").alias(c))
        else:
            out.append(F.lit(None).cast("double").alias(c))
    return df.select(*out)
