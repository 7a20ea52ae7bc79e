"""How badly a row of numbers and its category fit the rows of a reference table.

The score is the squared Mahalanobis distance of the numbers from the reference mean.
It knows how the numbers go together, so an odd combination counts as much as an odd
value.  Counts and amounts enter as logarithms, which turns odd ratios into odd
differences.  A rare category adds its surprise.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import stored

#: No single direction adds more than this squared, so that scores stay finite.
FURTHEST = 1e100


def _value(name: str, logs: list[str]) -> Column:
    c = F.col(name)
    return F.signum(c) * F.log1p(F.abs(c)) if name in logs else c


def implausibility(rows: DataFrame, reference: DataFrame, numbers: list[str], logs: list[str], category: str, output: str = "score") -> DataFrame:
    """Add ``output``, never null, to rows with finite ``numbers`` and a category; higher is odder.

    ``logs`` are the numbers to compare by their logarithm.  Categories are compared as
    exact text.
    """
    values = reference.select(category, *[_value(c, logs).alias(c) for c in numbers])
    pairs = [(a, b) for i, a in enumerate(numbers) for b in numbers[: i + 1]]
    row = values.agg(F.count("*"), *[F.avg(c) for c in numbers], *[F.covar_pop(a, b) for a, b in pairs]).first()
    n, means = row[0], np.array([m or 0.0 for m in row[1 : len(numbers) + 1]])
    spread = np.zeros((len(numbers), len(numbers)))
    for (a, b), v in zip(pairs, row[len(numbers) + 1 :]):
        spread[numbers.index(a), numbers.index(b)] = spread[numbers.index(b), numbers.index(a)] = v or 0.0
    # Directions in which the reference rows vary, each scaled to a deviation of one; a constant one counts as it is.
    variances, directions = np.linalg.eigh(spread)
    scales = np.sqrt(np.where(variances > 1e-9 * max(variances.max(), 1e-9), variances, 1.0))
    away = [_value(c, logs) - float(m) for c, m in zip(numbers, means)]
    distance = F.lit(0.0)
    for direction, scale in zip(directions.T, scales):
        step = sum((a * float(w / scale) for a, w in zip(away, direction)), F.lit(0.0))
        distance = distance + F.pow(F.least(F.abs(step), F.lit(FURTHEST)), 2)
    # A category that the reference lacks is as surprising as half a row of it.
    known = stored(values.groupBy(F.col(category).alias("_category")).agg((-2 * F.ln((F.count("*") + 0.5) / (n + 1.0))).alias("_surprise")))
    scored = rows.join(known, F.col(category) == F.col("_category"), "left")
    return scored.withColumn(output, distance + F.coalesce("_surprise", F.lit(-2 * math.log(0.5 / (n + 1.0))))).drop("_category", "_surprise")
