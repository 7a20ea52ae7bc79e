"""Category encodings, model feature matrices and the seeded train/test split.

Target encoding shrinks each category's mean price towards the overall mean
with a sigmoid weight of its row count (Micci-Barreca, 2001):

    weight  = 1 / (1 + exp(-(n - min_samples_leaf) / smoothing))
    encoded = weight * category mean + (1 - weight) * overall mean

Categories are compared as exact text.  The fitted table has one row per
category and is stored, so Spark knows its size: it broadcasts the table up to
``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.functions.numeric import finite_or_null, safe_ratio
from estatelens.session import stored

MIN_SAMPLES_LEAF = 20
SMOOTHING = 10.0
BASELINE_LEVEL = "ISLAND"


@dataclass
class TargetEncoding:
    """A fitted target encoding: one row per category plus the prior."""

    table: DataFrame  # ocean_proximity, n_rows, category_mean, weight, encoded, prior
    prior: float | None
    n_categories: int
    column: str = S.CATEGORY

    def lookup(self) -> DataFrame:
        return self.table.select(F.col(self.column).alias("_enc_key"), F.col("encoded").alias("_enc_value"))


def target_encode_fit(
    df: DataFrame,
    column: str = S.CATEGORY,
    label: str = S.LABEL,
    min_samples_leaf: float = MIN_SAMPLES_LEAF,
    smoothing: float = SMOOTHING,
) -> TargetEncoding:
    """Fit the encoding on ``df`` (all of its rows, repeats counted)."""
    # One pass over the rows; the overall mean follows from the categories' sums.
    groups = stored(
        df.groupBy(column).agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg(label).alias("category_mean"),
            F.sum(F.col(label).cast("double")).alias("_sum"), F.count(label).alias("_n"),
        )
    )
    total = groups.agg(F.sum("_sum").alias("sum"), F.sum("_n").alias("n"), F.count(F.lit(1)).alias("categories")).first()
    prior = total["sum"] / total["n"] if total["n"] else None
    weight = 1.0 / (1.0 + F.exp(-(F.col("n_rows") - F.lit(float(min_samples_leaf))) / F.lit(float(smoothing))))
    table = (
        groups.drop("_sum", "_n")
        .withColumn("weight", weight)
        .withColumn("encoded", F.col("weight") * F.col("category_mean") + (1.0 - F.col("weight")) * F.lit(prior))
        .withColumn("prior", F.lit(prior).cast("double"))
    )
    return TargetEncoding(table, prior, total["categories"], column)


def target_encode_apply(
    df: DataFrame, encoding: TargetEncoding, column: str | None = None, output: str = "encoded"
) -> DataFrame:
    """Add ``output`` (the fitted value for the exact text, or the prior) and
    ``is_seen`` (whether a fitted category matched)."""
    column = column or encoding.column
    joined = df.join(encoding.lookup(), F.col(column) == F.col("_enc_key"), "left")
    return joined.withColumn(output, F.coalesce(F.col("_enc_value"), F.lit(encoding.prior).cast("double"))).withColumn(
        "is_seen", F.col("_enc_key").isNotNull()
    ).drop("_enc_key", "_enc_value")


def encoded_feature_columns(encoded_category: Column) -> list[Column]:
    """The 13 target-encoded features of a clean row, in training order."""
    return [F.col(c) for c in S.NUMERIC_INPUTS] + [encoded_category] + [
        F.col(c) for c in S.RATIO_FEATURES + [S.LOG_INCOME]
    ]


def encoded_feature_matrix(clean: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """district_id, features (13 doubles in training order) and label."""
    enc = target_encode_apply(clean, encoding, output="_encoded")
    feats = encoded_feature_columns(F.col("_encoded"))
    return enc.select(
        S.DISTRICT_KEY, F.array(*[c.cast("double") for c in feats]).alias("features"), F.col(S.LABEL).alias("label")
    )


# ---------------------------------------------------------------------------
# One-hot encoding
# ---------------------------------------------------------------------------


def one_hot_levels(df: DataFrame, column: str = S.CATEGORY, baseline: str = BASELINE_LEVEL) -> list[str]:
    """Distinct non-null values other than the baseline, sorted by code point.

    The list is the model's feature list, so it is brought to the driver; its
    length is the number of distinct categories.
    """
    rows = df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(baseline))).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def one_hot_columns(column: Column, levels: list[str]) -> list[Column]:
    """One 0/1 indicator per level; null and the baseline give zeros."""
    return [F.coalesce((column == F.lit(level)).cast("int"), F.lit(0)) for level in levels]


def one_hot_indicators(column: Column, levels: list[str]) -> Column:
    """The indicators as one array; the expression stays small however many levels there are."""
    known = F.lit(levels).cast("array<string>") if levels else F.array().cast("array<string>")
    return F.transform(known, lambda level: F.coalesce((column == level).cast("int"), F.lit(0)))


def one_hot_encode(districts: DataFrame, column: str = S.CATEGORY, baseline: str = BASELINE_LEVEL) -> DataFrame:
    """district_id, the category as stored, the level list and the aligned indicators."""
    levels = one_hot_levels(districts, column, baseline)
    return districts.select(
        S.DISTRICT_KEY,
        F.col(column),
        F.array(*[F.lit(v) for v in levels]).cast("array<string>").alias("levels"),
        one_hot_indicators(F.col(column), levels).alias("indicators"),
    )


def onehot_usable_rows(districts: DataFrame) -> DataFrame:
    """Rows with the eight inputs and the label present and non-zero room and
    household counts; a null category is kept."""
    df = districts.withColumns({c: finite_or_null(F.col(c)) for c in S.NUMERIC_MEASURES})
    cond = F.lit(True)
    for c in S.NUMERIC_INPUTS + [S.LABEL]:
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.col("households") != 0) & (F.col("total_rooms") != 0)
    return df.where(cond)


def onehot_feature_names(levels: list[str]) -> list[str]:
    return S.NUMERIC_INPUTS + [f"cat:{v}" for v in levels] + S.RATIO_FEATURES


def _ratio_columns() -> list[Column]:
    return [
        safe_ratio(F.col("total_rooms"), F.col("households")),
        safe_ratio(F.col("total_bedrooms"), F.col("total_rooms")),
        safe_ratio(F.col("population"), F.col("households")),
    ]


def onehot_feature_columns(levels: list[str]) -> list[Column]:
    return (
        [F.col(c) for c in S.NUMERIC_INPUTS]
        + [c.cast("double") for c in one_hot_columns(F.col(S.CATEGORY), levels)]
        + _ratio_columns()
    )


def onehot_feature_matrix(districts: DataFrame) -> tuple[DataFrame, list[str]]:
    """district_id, feature_names, features (11 + k doubles) and label, with
    the feature names."""
    rows = onehot_usable_rows(districts)
    levels = one_hot_levels(rows)
    names = onehot_feature_names(levels)
    numbers = lambda columns: F.array(*[c.cast("double") for c in columns])
    indicators = one_hot_indicators(F.col(S.CATEGORY), levels).cast("array<double>")
    out = rows.select(
        S.DISTRICT_KEY,
        F.lit(names).alias("feature_names"),
        F.concat(numbers([F.col(c) for c in S.NUMERIC_INPUTS]), indicators, numbers(_ratio_columns())).alias("features"),
        F.col(S.LABEL).alias("label"),
    )
    return out, names


# ---------------------------------------------------------------------------
# Seeded split
# ---------------------------------------------------------------------------


def hashed_key(key: Column, seed: int) -> Column:
    """A 32-bit hash of '<seed>:<key>', equal for copies of a row wherever they lie."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("bigint")


def is_test_row(key: Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """True for a test row: a hash of '<seed>:<key>' below the share.

    Depends only on the key and the seed, so copies of a row, any
    partitioning and any row order give the same assignment.
    """
    return (hashed_key(key, seed) % F.lit(10000)) < F.lit(int(round(test_share * 10000)))


def train_test_split(df: DataFrame, seed: int = 42, test_share: float = 0.2, key: str = S.DISTRICT_KEY) -> DataFrame:
    """Add ``is_test`` to every row."""
    return df.withColumn("is_test", is_test_row(F.col(key), seed, test_share))
