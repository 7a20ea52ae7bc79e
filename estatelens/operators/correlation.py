"""Pearson correlations with pairwise deletion.

Spark's ``corr`` raises on a constant column under ANSI mode and
``ml.stat.Correlation`` has no pairwise deletion, so each pair is computed here
over the rows where both values are present and finite.  A pair is undefined
(null) with fewer than two rows or a constant side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.functions.numeric import finite_or_null
from estatelens.operators.common import numbered
from estatelens.operators.encoding import TargetEncoding, target_encode_apply


def correlation_matrix(df: DataFrame, columns: list[str] = S.NUMERIC_MEASURES) -> DataFrame:
    """All ordered pairs (col_a, col_b), diagonal included: corr and n_pairs.

    Each task sums products over its rows with matrix products and passes on one
    row per pair, so what is shuffled doesn't grow with the rows.  Values are
    taken relative to their column's mean, which keeps the sums exact enough for
    columns whose mean is large beside their spread.
    """
    vals = df.select(*[finite_or_null(F.col(c).cast("double")).alias(f"x{i}") for i, c in enumerate(columns)])
    means = np.array([m or 0.0 for m in vals.agg(*[F.avg(c) for c in vals.columns]).first()])
    p = len(columns)
    first, second = (k.ravel() for k in np.indices((p, p)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = np.zeros((4, p, p))
        low, high = np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            known = ~np.isnan(values)
            centred, both = np.where(known, values - means, 0.0), known.astype(float)
            n, x = n + both.T @ both, x + centred.T @ both
            xx, xy = xx + (centred**2).T @ both, xy + centred.T @ centred
            for j in range(p):
                rows = values[known[:, j]]
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(rows, axis=0, initial=np.inf))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(rows, axis=0, initial=-np.inf))
        found = {"a": first, "b": second, "n": n.astype(np.int64), "x": x, "y": x.T, "xx": xx, "yy": xx.T, "xy": xy}
        found |= {"low_a": low, "high_a": high, "low_b": low.T, "high_b": high.T}
        yield pa.RecordBatch.from_pydict({k: pa.array(np.ascontiguousarray(found[k]).ravel()) for k in _SUMS})

    schema = ", ".join(f"{k} {t}" for k, t in _SUMS.items())
    total = vals.mapInArrow(sums, schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")],
        *[F.min(c).alias(c) for c in ("low_a", "low_b")],
        *[F.max(c).alias(c) for c in ("high_a", "high_b")],
    )
    # The sums of a constant column may differ from zero by rounding; its extremes don't differ.
    defined = (F.col("n") >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    spread = lambda s, t, st: F.col(st) - F.col(s) * F.col(t) / F.col("n")
    share = F.try_divide(spread("x", "y", "xy"), F.sqrt(spread("x", "x", "xx")) * F.sqrt(spread("y", "y", "yy")))
    corr = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share)))
    name = lambda k: F.element_at(F.lit(columns), (F.col(k) + 1).cast("int"))
    return total.select(name("a").alias("col_a"), name("b").alias("col_b"), F.when(defined, corr).alias("corr"), F.col("n").alias("n_pairs"))


#: What each task passes on for each pair of columns a and b.
_SUMS = {k: "long" for k in ("a", "b", "n")} | {
    k: "double" for k in ("x", "y", "xx", "yy", "xy", "low_a", "high_a", "low_b", "high_b")
}


def correlations_with(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Signed correlation of each column with ``target``: (column_name, corr).

    Each row is unpivoted into one (column, x, y) entry per column inside the
    scan stage; a small grouped aggregate follows."""
    names = list(dict.fromkeys(columns + [target]))
    vals = df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in names])
    y = F.col(target)
    entries = []
    for c in columns:
        x = F.col(c)
        both = x.isNotNull() & y.isNotNull()
        entries.append(F.struct(F.lit(c).alias("column_name"), F.when(both, x).alias("x"), F.when(both, y).alias("y")))
    stats = (
        vals.select(F.inline(F.array(*entries)))
        .groupBy("column_name")
        .agg(
            F.count("x").alias("n"),
            F.covar_samp("x", "y").alias("cov"),
            F.stddev_samp("x").alias("sx"),
            F.stddev_samp("y").alias("sy"),
        )
    )
    defined = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    corr = F.when(
        defined,
        F.when(F.col("column_name") == F.lit(target), F.lit(1.0)).otherwise(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))))
        ),
    )
    # Every requested column appears, even when no row reaches the aggregate.
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return F.broadcast(listed).join(stats.select("column_name", corr.alias("corr")), "column_name", "left")


TARGET_CORRELATION_COLUMNS = S.NUMERIC_INPUTS + [S.LABEL] + S.DERIVED_FEATURES


def target_correlations(clean: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Correlation of every numeric column of the clean table with price,
    ranked by correlation descending (undefined last), ties by name."""
    corr = correlations_with(clean, TARGET_CORRELATION_COLUMNS, label)
    return numbered(corr, "rank", F.desc_nulls_last("corr"), F.asc("column_name"))


def encoded_feature_frame(clean: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """The clean rows with ``ocean_proximity`` replaced by its encoded value."""
    enc = target_encode_apply(clean, encoding, output="_encoded")
    return enc.withColumn(S.CATEGORY, F.col("_encoded")).drop("_encoded", "is_seen")


def abs_feature_correlations(clean: DataFrame, encoding: TargetEncoding, label: str = S.LABEL) -> DataFrame:
    """|corr| of the 13 encoded features with price; undefined ones dropped;
    ranked by |corr| descending, ties by feature name."""
    frame = encoded_feature_frame(clean, encoding)
    corr = correlations_with(frame, S.ENCODED_FEATURES, label)
    kept = corr.where(F.col("corr").isNotNull()).select(
        F.col("column_name").alias("feature"), F.abs("corr").alias("abs_corr")
    )
    return numbered(kept, "rank", F.desc("abs_corr"), F.asc("feature"))


# Factor groups of the price-influence summary and the features in each.
IMPACT_GROUPS = [
    ("location", ["latitude", "longitude"]),
    ("income", ["median_income", "log_median_income"]),
    ("housing", ["housing_median_age", "total_rooms", "rooms_per_household", "bedrooms_per_room"]),
    ("demographic", ["population", "households", "population_per_household"]),
]
