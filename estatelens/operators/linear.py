"""Unregularised least squares from distributed moments.

The executors compute the feature means and the covariance matrix with
MLlib's column summarizer and distributed Gramian (per-partition
cross-products combined by a tree aggregate); only that p x p summary
reaches the driver, where the normal equations are solved.  When features
are collinear the solution with the smallest coefficient norm (intercept
excluded) is returned: the rank is found on the correlation-scaled matrix,
and the particular solution is projected off the null space in the original
units.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_TOLERANCE = 1e-10


@dataclass
class LinearFit:
    feature_names: list[str]
    intercept: float
    coefficients: list[float]
    n_rows: int
    sst: float

    def prediction(self, features: list[Column]) -> Column:
        """The fitted price as a column expression over the given features."""
        expr = F.lit(self.intercept)
        for c, beta in zip(features, self.coefficients):
            expr = expr + c.cast("double") * F.lit(beta)
        return expr


def _min_norm_solve(cov: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    p = cov.shape[0]
    scale = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    live = scale > 0
    beta = np.zeros(p)
    if not live.any():
        return beta
    c = cov[np.ix_(live, live)]
    d = scale[live]
    s = c / np.outer(d, d)
    u, sv, vt = np.linalg.svd(s)
    keep = sv > RANK_TOLERANCE * sv[0]
    # Particular solution of S z = D^-1 rhs, then beta = D^-1 z.
    s_pinv = (vt[keep].T / sv[keep]) @ u[:, keep].T
    z = s_pinv @ (rhs[live] / d)
    b = z / d
    null = vt[~keep].T  # null space of S; of C it is D^-1 times it
    if null.size:
        q, _ = np.linalg.qr(null / d[:, None])
        b = b - q @ (q.T @ b)
    beta[live] = b
    return beta


def _moments(df: DataFrame, features: list[Column], label: Column) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and sample covariance matrix of (features..., label),
    from MLlib's distributed Gramian (a tree aggregate of per-partition
    cross-products) and its column summarizer."""
    p = len(features)
    cols = [f"x{i}" for i in range(p)] + ["y"]
    vals = df.select(*[f.cast("double").alias(c) for f, c in zip(features, cols)], label.cast("double").alias("y"))
    vec = VectorAssembler(inputCols=cols, outputCol="v", handleInvalid="skip").transform(vals).select("v")
    summary = vec.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("v")).alias("s")).first()["s"]
    n = int(summary["count"])
    if n == 0:
        raise ValueError("cannot fit least squares on an empty table")
    means = summary["mean"].toArray()
    var = summary["variance"].toArray()
    if n < 2:
        return n, means, np.zeros((p + 1, p + 1))
    corr = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    sd = np.sqrt(np.clip(var, 0.0, None))
    corr = np.where(np.isfinite(corr), corr, 0.0)
    cov = corr * np.outer(sd, sd)
    np.fill_diagonal(cov, var)
    return n, means, cov


def fit_least_squares(df: DataFrame, features: list[Column], names: list[str], label: Column) -> LinearFit:
    """Fit label = intercept + sum beta_j * feature_j by least squares.

    Rows with a missing feature or label are left out."""
    p = len(features)
    n, means, cov = _moments(df, features, label)
    beta = _min_norm_solve(cov[:p, :p], cov[:p, p])
    intercept = float(means[p] - means[:p] @ beta)
    return LinearFit(list(names), intercept, [float(b) for b in beta], n, float(cov[p, p] * (n - 1)))


def r_squared(df: DataFrame, fit: LinearFit, features: list[Column], label: Column) -> float | None:
    """1 - SSE / SST of the fit on ``df``; None when SST is 0."""
    e = label.cast("double") - fit.prediction(features)
    row = df.agg(F.sum(e * e).alias("sse"), F.var_pop(label).alias("v"), F.count(F.lit(1)).alias("n")).first()
    sst = (row["v"] or 0.0) * row["n"]
    return None if sst <= 0 else 1.0 - row["sse"] / sst


def add_constant(matrix: DataFrame, name: str = "const") -> DataFrame:
    """Put a feature of ones first in a feature matrix (feature_names, features),
    for models without an intercept of their own.

    A matrix in which some feature has one and the same non-zero value on all
    rows has a constant already and stays as it is.
    """
    each = matrix.select(F.posexplode("features").alias("pos", "value"))
    spread = each.groupBy("pos").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    if spread.where("low = high and low <> 0").limit(1).count():
        return matrix
    return matrix.withColumns(
        {
            "feature_names": F.concat(F.array(F.lit(name)), F.col("feature_names")),
            "features": F.concat(F.array(F.lit(1.0)), F.col("features")),
        }
    )
