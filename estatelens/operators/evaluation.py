"""Evaluation of price predictions against actual prices.

All metrics of a report come from one aggregation.  R-squared uses the
population variance of the actual prices (numerically stable, merged across
partitions) rather than a raw sum of squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators.common import numbered


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n_rows, mae, mse, rmse = sqrt(mse) and r2 = 1 - SSE / SST.

    r2 is null when every actual value is equal; all metrics are null on an
    empty input.
    """
    e = F.col(actual) - F.col(predicted)
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(F.col(actual)).alias("_var"),
    )
    return agg.select(
        "n_rows",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1.0 - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"),
    )


def accuracy_percentage(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """mae, mean_actual and accuracy_pct = 100 * (1 - mae / mean_actual), or 0
    unless mean_actual > 0.  Not a percentage error; it can be negative."""
    agg = df.agg(
        F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mae"),
        F.avg(actual).alias("mean_actual"),
    )
    return agg.select(
        "mae",
        "mean_actual",
        F.when(F.col("mean_actual") > 0, 100.0 * (1.0 - F.try_divide(F.col("mae"), F.col("mean_actual"))))
        .otherwise(F.lit(0.0))
        .alias("accuracy_pct"),
    )


def residual_summary(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Mean and sample deviation of actual - predicted, and the prediction range."""
    e = F.col(actual) - F.col(predicted)
    return df.agg(
        F.avg(e).alias("residual_mean"),
        F.when(F.count(e) >= 2, F.stddev_samp(e)).alias("residual_std"),
        F.min(predicted).alias("pred_min"),
        F.max(predicted).alias("pred_max"),
        F.avg(predicted).alias("pred_mean"),
    )


def prediction_range(df: DataFrame, predicted: str = "predicted_price") -> DataFrame:
    """n_priced, pred_min, pred_max and pred_mean over the non-null predictions."""
    p = F.col(predicted)
    return df.agg(
        F.count(p).alias("n_priced"), F.min(p).alias("pred_min"), F.max(p).alias("pred_max"), F.avg(p).alias("pred_mean")
    )


def residual_table(df: DataFrame, key: str = S.DISTRICT_KEY, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """key, actual, predicted and error = actual - predicted for every row."""
    return df.select(key, actual, predicted, (F.col(actual) - F.col(predicted)).alias("error"))


def residual_series(
    df: DataFrame, n: int = 50, key: str = S.DISTRICT_KEY, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """The ``n`` rows with the smallest keys, in key order, numbered from 0,
    with their residual.  A top-k: only n rows leave each task."""
    top = df.select(key, (F.col(actual) - F.col(predicted)).alias("residual")).orderBy(key, "residual").limit(n)
    return numbered(top, "_ord", F.asc(key), F.asc("residual")).select(
        (F.col("_ord") - 1).cast("int").alias("position"), key, "residual"
    )


def preview_predictions(df: DataFrame, n: int = 10, key: str = S.DISTRICT_KEY) -> DataFrame:
    """The ``n`` rows with the smallest keys with actual and predicted price, numbered from 1."""
    top = df.select(key, "actual", "predicted").orderBy(key, "actual", "predicted").limit(n)
    return numbered(top, "ordinal", F.asc(key), F.asc("actual"), F.asc("predicted")).select(
        "ordinal", key, "actual", "predicted"
    )
