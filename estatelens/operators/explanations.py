"""What a price forest makes of each feature.

:func:`contributions` splits a single price into Shapley values.  If only some features
of a row are known, a tree expects the mean of its leaves: at a split on a known feature
it follows the row, at any other one it takes both branches, weighted by the training rows in
each.  Along the path to a leaf, a feature either agrees with the row or not, and has a share
of the training rows.  The leaf's part in a Shapley value is then an integral of a
polynomial, which a few points give exactly, so no sets of features are enumerated.
Neighbouring leaves share most of their path, so their parts are added up in one table
before rows look them up.

:func:`accumulated_effects` shows how the price moves with one input over the rows as they are.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.operators.quantiles import exact_quantiles
from estatelens.session import fresh_location


#: Rows that pass the leaves together, and cases that a bunch of leaves may tell apart.
ROWS_AT_ONCE, MOST_CASES = 100_000, 2048


@dataclass
class Leaf:
    """A leaf with, for each feature on its path, the range of values that leads there
    (above ``low``, up to ``high``) and the share of training rows that go the same way."""

    value: float
    features: list[int]
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def forest_leaves(forest: RandomForestRegressionModel) -> list[Leaf]:
    """All leaves of a fitted forest; their number is bounded by its settings."""
    spark = SparkSession.active()
    path = fresh_location(spark, "forests")
    forest.write().save(path)
    n = F.col("nodeData")
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", n["id"], n["prediction"], n["rawCount"], n["leftChild"], n["rightChild"], n["split"]["featureIndex"], n["split"]["leftCategoriesOrThreshold"]
    )
    trees: dict[int, dict[int, tuple]] = {}
    for tree, node, *rest in nodes.collect():
        trees.setdefault(tree, {})[node] = tuple(rest)
    leaves = []
    for tree in trees.values():
        waiting = [(0, {})]
        while waiting:
            node, ranges = waiting.pop()
            value, rows, left, right, feature, threshold = tree[node]
            if left < 0:
                bounds = np.array(list(ranges.values())).reshape(-1, 3)
                leaves.append(Leaf(value, list(ranges), *bounds.T))
                continue
            low, high, share = ranges.get(feature, (-np.inf, np.inf, 1.0))
            for child, to in ((left, (low, min(high, threshold[0]))), (right, (max(low, threshold[0]), high))):
                waiting.append((child, ranges | {feature: (*to, share * tree[child][1] / rows)}))
    return leaves


@cache
def _sets(m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every set of ``m`` features, and the points and weights that integrate over 0 to 1."""
    points, weights = np.polynomial.legendre.leggauss(m // 2 + 1)
    return (np.arange(1 << m)[:, None] >> np.arange(m) & 1).astype(float), (points + 1) / 2, weights / 2


def _leaf_table(leaf: Leaf) -> np.ndarray:
    """The leaf's part in the Shapley value of each of its features, for every set of features that agree."""
    agrees, points, weights = _sets(len(leaf.features))
    # Known with probability u, a feature lets a row pass with u * agrees + (1 - u) * share.
    passes = agrees[..., None] * points + leaf.share[None, :, None] * (1 - points)
    others = passes.prod(axis=1, keepdims=True) / passes
    return np.ascontiguousarray((leaf.value * (agrees - leaf.share) * (others @ weights)).T)


@dataclass
class Bunch:
    """Neighbouring leaves, with the values at which the features on their paths are split."""

    leaves: list[Leaf]
    edges: dict[int, list[float]]


def bunches(leaves: list[Leaf], most_cases: int = MOST_CASES) -> list[Bunch]:
    """The leaves in bunches whose features can fall between the edges in at most
    ``most_cases`` ways, so that a row looks up its part in all of them at once."""
    found: list[Bunch] = []
    for leaf in leaves:
        own = {f: {low, high} - {-np.inf, np.inf} for f, low, high in zip(leaf.features, leaf.low.tolist(), leaf.high.tolist())}
        if found:
            edges = found[-1].edges
            joined = edges | {f: sorted({*edges.get(f, ()), *values}) for f, values in own.items()}
            if math.prod(len(e) + 1 for e in joined.values()) <= most_cases:
                found[-1].leaves.append(leaf)
                found[-1].edges = joined
                continue
        found.append(Bunch([leaf], {f: sorted(values) for f, values in own.items()}))
    return found


def _bunch_table(bunch: Bunch) -> np.ndarray:
    """For every case, the bunch's part in the price and in the Shapley value of each of its features."""
    edges = bunch.edges
    cells = dict(zip(edges, np.indices([len(e) + 1 for e in edges.values()]).reshape(len(edges), -1)))
    place = {f: i for i, f in enumerate(edges, 1)}
    table = np.zeros((len(edges) + 1, math.prod(len(e) + 1 for e in edges.values())))
    for leaf in bunch.leaves:
        code = np.zeros(table.shape[1], np.int64)
        for k, (f, low, high) in enumerate(zip(leaf.features, leaf.low.tolist(), leaf.high.tolist())):
            cell = cells[f]
            code += ((cell >= bisect_right(edges[f], low)) & (cell <= bisect_left(edges[f], high))).astype(np.int64) << k
        table[0] += leaf.value * (code == (1 << len(leaf.features)) - 1)
        for f, of_code in zip(leaf.features, _leaf_table(leaf)):
            table[place[f]] += of_code.take(code)
    return table


def shapley_values(x: np.ndarray, bunched: list[Bunch], n_trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Price and contributions (feature by row) for feature vectors ``x`` (row by feature)."""
    columns = np.ascontiguousarray(x.T)
    price, parts = np.zeros(len(x)), np.zeros(columns.shape)
    # Neighbouring bunches share most of their edges.
    cells: dict[tuple, np.ndarray] = {}
    for bunch in bunched:
        case, old, cells = np.zeros(len(x), np.int64), cells, {}
        for f, edges in bunch.edges.items():
            at = (f, *edges)
            cell = old.get(at)
            if cell is None:
                cell = sum((columns[f] > edge).astype(np.int64) for edge in edges)
            cells[at] = cell
            case *= len(edges) + 1
            case += cell
        of_price, *of_parts = _bunch_table(bunch)
        price += of_price.take(case)
        for f, of_case in zip(bunch.edges, of_parts):
            parts[f] += of_case.take(case)
    return price / n_trees, parts / n_trees


def _in_runs(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The batches joined to runs of at least ``rows`` rows, save for the last."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield pd.concat(waiting)
            waiting = []
    if any(map(len, waiting)):
        yield pd.concat(waiting)


def contributions(rows: DataFrame, forest: RandomForestRegressionModel, key: str) -> DataFrame:
    """``key``, predicted_price, base_price and contributions of rows with an array of features.

    base_price is what the forest expects without knowing a feature, the same for all
    rows; with the contributions added it is the price.
    """
    leaves, n_trees = forest_leaves(forest), forest.getNumTrees
    base = float(sum(leaf.value * leaf.share.prod() for leaf in leaves) / n_trees)
    shipped = rows.sparkSession.sparkContext.broadcast(bunches(leaves))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_runs(batches, ROWS_AT_ONCE):
            price, parts = shapley_values(np.stack(batch["features"]), shipped.value, n_trees)
            yield pd.DataFrame({key: batch[key].to_numpy(), "predicted_price": price, "base_price": base, "contributions": list(parts.T)})

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "features").mapInPandas(run, f"{key} {kind}, predicted_price double, base_price double, contributions array<double>")


def _edges_around(name: str, edges: list[float]) -> list[Column]:
    """The upper and the lower edge of the interval that a row's value lies in."""
    values = F.lit(edges).cast("array<double>")
    interval = F.greatest(F.size(F.filter(values, lambda e: e < F.col(name))), F.lit(1))
    return [
        F.struct(F.lit(name).alias("field"), interval.alias("edge_no"), F.get(values, interval - i).alias("value"), F.lit(1 - 2 * i).alias("sign")) for i in (0, 1)
    ]


def accumulated_effects(rows: DataFrame, inputs: list[str], price: Callable[[DataFrame], DataFrame], steps: int = 20) -> DataFrame:
    """How the price moves as each input grows: field, edge_no, edge, n_rows and effect.

    The edges are the distinct values among an input's ``steps`` + 1 evenly spaced
    quantiles.  Each row is priced with its input at both edges around it, everything
    else as it is; the mean differences add up from the first edge.  ``price`` adds a column
    predicted to rows with the inputs and keeps the others.
    """
    spark = rows.sparkSession
    known = exact_quantiles(rows, [(c, i / steps) for c in inputs for i in range(steps + 1)])
    edges = {c: sorted({known[(c, i / steps)] for i in range(steps + 1)} - {None}) for c in inputs}
    kind = "field string, edge_no int, edge double"
    table = spark.createDataFrame([(c, k, float(e)) for c in inputs for k, e in enumerate(edges[c])], kind)
    moves = [m for c in inputs if len(edges[c]) > 1 for m in _edges_around(c, edges[c])]
    if not moves:
        return table.withColumns({"n_rows": F.lit(0).cast("long"), "effect": F.lit(0.0)})
    moved = rows.select("*", F.inline(F.array(*moves)))
    moved = moved.withColumns({c: F.when(F.col("field") == c, F.col("value")).otherwise(F.col(c)) for c in inputs})
    sums = price(moved).groupBy("field", "edge_no").agg(F.count_if(F.col("sign") > 0).alias("n"), F.sum(F.col("sign") * F.col("predicted")).alias("total"))
    so_far = Window.partitionBy("field").orderBy("edge_no")
    step = F.coalesce(F.try_divide("total", "n"), F.lit(0.0))
    return table.join(sums, ["field", "edge_no"], "left").select(
        "field", "edge_no", "edge", F.coalesce("n", F.lit(0)).alias("n_rows"), F.sum(step).over(so_far).alias("effect")
    )
