"""Distributions: equal-width histograms and longitude/latitude grids.

Histograms unpivot the measures inside the scan stage and count per
(column, bin) with map-side partial aggregation, so the shuffle carries at most
50 rows per column per task whatever the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas as S
from estatelens.functions.numeric import finite_or_null

N_BINS = 50
DEFAULT_CELL_DEGREES = 0.5


def histogram_bounds(lo: float, hi: float, n_bins: int = N_BINS) -> tuple[float, float]:
    """(start, width); a constant column is widened to [lo - 0.5, hi + 0.5]."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, (hi - lo) / n_bins


def _bin_expr(x: Column, start: float, width: float, n_bins: int) -> Column:
    """Bin 1..n of x with bin b covering [start + (b-1) w, start + b w) and the
    last bin closed.  The first guess from division is corrected against the
    exact edges so that values on an edge land where the edges say."""
    s, w = F.lit(start), F.lit(width)
    guess = F.least(F.greatest(F.floor((x - s) / w).cast("int") + 1, F.lit(1)), F.lit(n_bins))
    lower = s + (guess - 1).cast("double") * w
    upper = s + guess.cast("double") * w
    adjusted = F.when(x < lower, guess - 1).when((x >= upper) & (guess < n_bins), guess + 1).otherwise(guess)
    return F.when(x.isNotNull(), F.least(F.greatest(adjusted, F.lit(1)), F.lit(n_bins)))


def histograms(df: DataFrame, columns: list[str] = S.NUMERIC_MEASURES, n_bins: int = N_BINS) -> DataFrame:
    """(column_name, bin, lower, upper, n_rows) for every column with at least
    one finite value; empty bins are reported with 0."""
    vals = df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in columns])
    ext = vals.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    bounds = {}
    for i, c in enumerate(columns):
        if ext[f"lo{i}"] is not None:
            bounds[c] = histogram_bounds(ext[f"lo{i}"], ext[f"hi{i}"], n_bins)
    spark = df.sparkSession
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType(), False),
            T.StructField("bin", T.IntegerType(), False),
            T.StructField("lower", T.DoubleType(), False),
            T.StructField("upper", T.DoubleType(), False),
        ]
    )
    skeleton_rows = [
        (c, b, start + (b - 1) * width, start + b * width)
        for c, (start, width) in bounds.items()
        for b in range(1, n_bins + 1)
    ]
    skeleton = spark.createDataFrame(skeleton_rows, schema)
    if not bounds:
        return skeleton.withColumn("n_rows", F.lit(0).cast("bigint"))
    tagged = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), _bin_expr(F.col(c), start, width, n_bins).alias("bin"))
                for c, (start, width) in bounds.items()
            ]
        )
    )
    counts = (
        vals.select(tagged)
        .where(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # Both sides hold at most n_bins rows per column.
    return (
        skeleton.join(F.broadcast(counts), ["column_name", "bin"], "left")
        .withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")))
        .select("column_name", "bin", "lower", "upper", "n_rows")
    )


def _cells(df: DataFrame, cell: float) -> DataFrame:
    if not (cell > 0 and math.isfinite(cell)):
        raise ValueError("cell must be a positive number of degrees")
    lon = finite_or_null(F.col("longitude"))
    lat = finite_or_null(F.col("latitude"))
    return df.where(lon.isNotNull() & lat.isNotNull()).withColumns(
        {
            "cell_lon": F.floor(lon / F.lit(cell)).cast("bigint"),
            "cell_lat": F.floor(lat / F.lit(cell)).cast("bigint"),
        }
    )


def geo_density_grid(df: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Rows per longitude/latitude cell, with each cell's lower corner."""
    return (
        _cells(df, cell)
        .groupBy("cell_lon", "cell_lat")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "cell_lon",
            "cell_lat",
            (F.col("cell_lon") * F.lit(cell)).alias("lon_lower"),
            (F.col("cell_lat") * F.lit(cell)).alias("lat_lower"),
            "n_rows",
        )
    )


def geo_price_grid(df: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Per cell: rows, total population and mean price."""
    return (
        _cells(df, cell)
        .groupBy("cell_lon", "cell_lat")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(finite_or_null(F.col("population"))), F.lit(0.0)).alias("total_population"),
            F.avg(finite_or_null(F.col(S.LABEL))).alias("mean_price"),
        )
    )
