"""Local spatial autocorrelation of mean prices: which cells are like their surroundings.

For each cell, local Moran's I relates its own price to that of its neighbours.  How
likely chance alone explains such neighbours is found by drawing as many other cells
at random, again and again.  All cells share the same draws; where a draw holds the cell
itself, the next cell drawn takes its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import is_finite
from estatelens.session import stored

AROUND = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
#: The error of a probability is below 0.01, save for one in ten thousand.
DRAWS = 40_000
CENT = 0.01


def _draws(n: int, seed: int) -> np.ndarray:
    """Rows of up to nine different numbers below ``n``, in random order."""
    rng, width = np.random.default_rng(seed), min(n, len(AROUND) + 1)
    if n <= 200:
        return np.argsort(rng.random((DRAWS, n)), axis=1)[:, :width]
    drawn = rng.integers(0, n, (DRAWS, width))
    while True:
        again = np.flatnonzero((np.diff(np.sort(drawn, axis=1), axis=1) == 0).any(axis=1))
        if not len(again):
            return drawn
        drawn[again] = rng.integers(0, n, (len(again), width))


def price_hotspots(grid: DataFrame, seed: int = 42) -> DataFrame:
    """Each cell with a neighbour: cell_lon, cell_lat, mean_price, n_neighbours,
    neighbour_price (their plain mean), local_i and p_value.

    ``grid`` has a row for each cell; those without a finite mean_price take no part.
    local_i is positive for a cell like its surroundings, negative for one unlike them,
    and null if all prices are equal.  The prices of all cells go to the tasks, so the
    cell size bounds them.
    """
    cells = stored(grid.where(is_finite(F.col("mean_price"))).select("cell_lon", "cell_lat", "mean_price"))
    known = cells.orderBy("cell_lon", "cell_lat").toPandas()
    prices, mean = known["mean_price"].to_numpy(float), F.lit(float(known["mean_price"].mean())) if len(known) else F.lit(None).cast("double")
    variance = float(prices.var()) if len(prices) and (prices != prices[0]).any() else 0.0
    step = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in AROUND]))
    around = cells.select("cell_lon", "cell_lat", F.col("mean_price").alias("_price"), step.alias("d"))
    around = around.select((F.col("cell_lon") + F.col("d.i")).alias("cell_lon"), (F.col("cell_lat") + F.col("d.j")).alias("cell_lat"), "_price")
    around = around.groupBy("cell_lon", "cell_lat").agg(F.count("*").cast("int").alias("n_neighbours"), F.avg("_price").alias("neighbour_price"))
    found = cells.join(around, ["cell_lon", "cell_lat"])
    local = (F.col("mean_price") - mean) * (F.col("neighbour_price") - mean) / F.lit(variance or None).cast("double")
    shipped = grid.sparkSession.sparkContext.broadcast((known[["cell_lon", "cell_lat"]].to_numpy(), prices, _draws(len(prices), seed) if len(prices) else None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, prices, drawn = shipped.value
        number = {tuple(p): i for i, p in enumerate(places.tolist())}
        values = prices[drawn] if drawn is not None else np.zeros((0, 1))
        sums = np.cumsum(values, axis=1)
        for batch in batches:
            chance = []
            for lon, lat, k, around in zip(batch["cell_lon"], batch["cell_lat"], batch["n_neighbours"], batch["neighbour_price"]):
                own = number[(lon, lat)]
                total = sums[:, k - 1].copy()
                itself = np.flatnonzero((drawn[:, :k] == own).any(axis=1))
                total[itself] += values[itself, k] - prices[own]
                off = np.abs(total / k - prices.mean())
                chance.append(float((off >= abs(around - prices.mean()) - CENT).mean()))
            yield batch.assign(p_value=chance)

    shape = "cell_lon long, cell_lat long, mean_price double, n_neighbours int, neighbour_price double, local_i double, p_value double"
    return found.withColumn("local_i", local).mapInPandas(run, shape)
