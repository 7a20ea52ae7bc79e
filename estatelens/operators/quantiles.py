"""Exact and approximate quantiles that scale.

Exact quantiles use linear interpolation at position ``q * (n - 1)`` of the
sorted non-null values, the definition of pandas and DuckDB's
``quantile_cont``.  Spark's ``percentile`` aggregate is exact but merges every
distinct value into one buffer in one task, which does not survive billions of
distinct values.  Here the order statistics are found by bracketing instead:

1. one aggregation gives the counts and a ``percentile_approx`` bracket around
   every wanted rank (the sketch guarantees a rank error of ``n / accuracy``);
2. one aggregation counts the rows below and inside every bracket; a bracket
   that missed its rank is widened to all values;
3. one grouped aggregation cuts every bracket into equal ranges of values and
   gives each range's count, smallest and largest value (with map-side combine).
   The range that holds the rank is the next bracket, until it is one value.

Each step is one job, however many quantiles are wanted.  At most ``pieces``
rows per quantile reach the driver at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import finite_or_null

DEFAULT_ACCURACY = 10000
DEFAULT_PIECES = 1000


@dataclass
class _Target:
    """The order statistics ``k_lo`` and ``k_hi`` (equal or neighbours) of a
    column; both lie between ``lo`` and ``hi``, with ``below`` rows under ``lo``."""

    column: str
    q: float
    n: int
    k_lo: int
    k_hi: int
    lo: float
    hi: float
    below: int = 0
    found: tuple[float, float] | None = None

    def narrow(self, lo: float, hi: float, below: int) -> None:
        self.lo, self.hi, self.below = lo, hi, below
        if lo == hi:
            self.found = lo, hi

    def value(self) -> float:
        x_lo, x_hi = self.found
        frac = self.q * (self.n - 1) - self.k_lo
        return x_lo if frac == 0 or x_lo == x_hi else x_lo + (x_hi - x_lo) * frac


def exact_quantiles(
    df: DataFrame,
    specs: list[tuple[str, float]],
    accuracy: int = DEFAULT_ACCURACY,
    pieces: int = DEFAULT_PIECES,
) -> dict[tuple[str, float], float | None]:
    """Exact linear-interpolation quantiles of several (column, q) pairs.

    Nulls and non-finite values are skipped.  A column with no values gives
    None.  Returns {(column, q): value}.
    """
    for _, q in specs:
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile {q} outside [0, 1]")
    if pieces < 2:
        raise ValueError("a bracket is cut into at least two pieces")
    wanted: dict[str, list[float]] = {}
    for c, q in dict.fromkeys(specs):
        wanted.setdefault(c, []).append(q)
    vals = df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in wanted])
    targets = _bracketed(vals, wanted, accuracy)
    pending = [t for t in targets if not t.found]
    while pending:
        _cut(vals, pending, pieces)
        pending = [t for t in pending if not t.found]
    return dict.fromkeys(specs) | {(t.column, t.q): t.value() for t in targets}


def _bracketed(vals: DataFrame, wanted: dict[str, list[float]], accuracy: int) -> list[_Target]:
    """A bracket, with the number of rows below it, for every quantile that exists."""
    margin = 3.0 / accuracy
    aggs = []
    for i, (c, qs) in enumerate(wanted.items()):
        # One sketch per column serves every quantile of it.
        edges = [e for q in qs for e in (max(0.0, q - margin), min(1.0, q + margin))]
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}")]
        aggs.append(F.percentile_approx(c, edges, accuracy).alias(f"edges{i}"))
    row = vals.agg(*aggs).first()
    targets, extremes = [], {}
    for i, (c, qs) in enumerate(wanted.items()):
        n, extremes[c] = row[f"n{i}"], (row[f"min{i}"], row[f"max{i}"])
        for k, q in enumerate(qs if n else []):
            pos, (lo, hi) = q * (n - 1), row[f"edges{i}"][2 * k : 2 * k + 2]
            targets.append(_Target(c, q, n, math.floor(pos), math.ceil(pos), lo, hi))
    if not targets:
        return []
    counts = []
    for j, t in enumerate(targets):
        x = F.col(t.column)
        counts += [F.count_if(x < F.lit(t.lo)).alias(f"below{j}"), F.count_if(x <= F.lit(t.hi)).alias(f"upto{j}")]
    row = vals.agg(*counts).first()
    for j, t in enumerate(targets):
        if row[f"below{j}"] <= t.k_lo and t.k_hi < row[f"upto{j}"]:
            t.narrow(t.lo, t.hi, row[f"below{j}"])
        else:
            t.narrow(*extremes[t.column], 0)
    return targets


def _cut(vals: DataFrame, pending: list[_Target], pieces: int) -> None:
    """Narrow every bracket to the piece of it that holds the wanted ranks."""
    entries = []
    for j, t in enumerate(pending):
        x = F.col(t.column)
        scale = 0.5 if math.isinf(t.hi - t.lo) else 1.0
        share = (x * scale - F.lit(t.lo * scale)) / F.lit(t.hi * scale - t.lo * scale)
        piece = F.least(F.floor(share * pieces), F.lit(pieces - 1))
        inside = (x >= F.lit(t.lo)) & (x <= F.lit(t.hi))
        entries.append(F.when(inside, F.struct(F.lit(j).alias("t"), piece.alias("piece"), x.alias("x"))))
    inside = vals.select(F.explode(F.array(*entries)).alias("e")).where("e is not null").select("e.*")
    counted = inside.groupBy("t", "piece").agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    found: dict[int, list] = {j: [] for j in range(len(pending))}
    for r in sorted(counted.collect(), key=lambda r: r["piece"]):
        found[r["t"]].append(r)
    for j, t in enumerate(pending):
        below = t.below
        for r, after in zip(found[j], [*found[j][1:], None]):
            if t.k_hi < below + r["n"]:
                t.narrow(r["lo"], r["hi"], below)
                break
            if t.k_lo < below + r["n"]:
                # The two ranks are neighbours on either side of a cut.
                t.found = r["hi"], after["lo"]
                break
            below += r["n"]


def quantiles_with(
    df: DataFrame, specs: list[tuple[str, float]], known: dict[tuple[str, float], float | None] | None = None
) -> dict[tuple[str, float], float | None]:
    """Exact quantiles of ``specs``, taking any already in ``known`` (values
    computed earlier over the same rows) and computing the rest in one go."""
    known = known or {}
    missing = [s for s in specs if s not in known]
    out = {s: known[s] for s in specs if s in known}
    if missing:
        out.update(exact_quantiles(df, missing))
    return out


def exact_quantile(df: DataFrame, column: str, q: float, **kw) -> float | None:
    return exact_quantiles(df, [(column, q)], **kw)[(column, q)]


def approx_quantiles(
    df: DataFrame, specs: list[tuple[str, float]], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Quantiles by the ``percentile_approx`` sketch, one pass, rank error at
    most ``n / accuracy``.  One row per (column_name, q, value)."""
    columns = sorted({c for c, _ in specs})
    vals = df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in columns])
    aggs = [
        F.percentile_approx(c, [q for cc, q in specs if cc == c], accuracy).alias(f"p{i}")
        for i, c in enumerate(columns)
    ]
    entries = []
    for i, c in enumerate(columns):
        for k, q in enumerate([q for cc, q in specs if cc == c]):
            entries.append(
                F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(f"p{i}")[k].alias("value"))
            )
    return vals.agg(*aggs).select(F.inline(F.array(*entries)))
