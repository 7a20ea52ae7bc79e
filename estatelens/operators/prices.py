"""Price reports over the clean table: summary, fixed bands, coastal zones,
categories and income quartiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators.common import figures, rows_from_entries
from estatelens.operators.quantiles import quantiles_with

# Price bands: (name, lower bound inclusive or None, upper bound exclusive or None).
PRICE_BANDS = [
    ("under_200k", None, 200_000.0),
    ("200k_400k", 200_000.0, 400_000.0),
    ("400k_600k", 400_000.0, 600_000.0),
    ("over_600k", 600_000.0, None),
]

# Coastal zones and the exact category texts each one holds.
PRICE_ZONES = [
    ("coastal", ["NEAR OCEAN", "NEAR BAY"]),
    ("inland", ["INLAND"]),
    ("near_ocean_hour", ["<1H OCEAN"]),
]

# Income quartile bin names, lowest first.
INCOME_BINS = ["Low", "Medium-Low", "Medium-High", "High"]


def price_figures(median: float | None, label: str = S.LABEL) -> dict[str, Column]:
    """Min, max, mean, median, sample deviation and sum of price.  An empty
    input gives a sum of 0 and nulls elsewhere."""
    p = F.col(label)
    return {
        "price_min": F.min(p),
        "price_max": F.max(p),
        "price_mean": F.avg(p),
        "price_median": F.lit(median).cast("double"),
        "price_std": F.when(F.count(p) > 0, F.stddev_samp(p)),
        "price_sum": F.coalesce(F.sum(p), F.lit(0.0)),
    }


def price_stats(clean: DataFrame, label: str = S.LABEL, known=None) -> DataFrame:
    return figures(clean, price_figures(quantiles_with(clean, [(label, 0.5)], known)[(label, 0.5)], label))


def band_figures(bands=PRICE_BANDS, label: str = S.LABEL) -> dict[str, Column]:
    """Rows per fixed price band."""
    p, counts = F.col(label), {}
    for name, lo, hi in bands:
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (p >= F.lit(lo))
        if hi is not None:
            inside = inside & (p < F.lit(hi))
        counts[name] = F.count_if(inside)
    return counts


def price_bands(clean: DataFrame, bands=PRICE_BANDS, label: str = S.LABEL) -> DataFrame:
    """Rows per fixed price band; every band is reported, empty ones with 0."""
    entries = [
        F.struct(F.lit(i).alias("band_order"), F.lit(name).alias("band"), F.col(name).alias("n_rows"))
        for i, (name, _, _) in enumerate(bands, start=1)
    ]
    return rows_from_entries(figures(clean, band_figures(bands, label)), entries)


def zone_figures(zones=PRICE_ZONES, label: str = S.LABEL) -> dict[str, Column]:
    """Mean price per coastal zone (exact category match); 0 for an empty zone."""
    inside = lambda members: F.when(F.col(S.CATEGORY).isin(members), F.col(label))
    return {name: F.coalesce(F.avg(inside(members)), F.lit(0.0)) for name, members in zones}


def price_by_zone(clean: DataFrame, zones=PRICE_ZONES, label: str = S.LABEL) -> DataFrame:
    """Mean price and rows per coastal zone; an empty zone reports 0."""
    counts = {f"n:{name}": F.count_if(F.col(S.CATEGORY).isin(members)) for name, members in zones}
    entries = [
        F.struct(F.lit(name).alias("zone"), F.col(name).alias("mean_price"), F.col(f"n:{name}").alias("n_rows"))
        for name, _ in zones
    ]
    return rows_from_entries(figures(clean, zone_figures(zones, label) | counts), entries)


def price_by_category(clean: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Mean price and row count per category as stored."""
    return clean.groupBy(S.CATEGORY).agg(
        F.avg(label).alias("mean_price"), F.count(F.lit(1)).alias("n_rows")
    )


INCOME_EDGE_QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def income_quartile_edges(clean: DataFrame, income: str = "median_income", known=None) -> list[float | None]:
    """e0 = min, e1..e3 = quartiles (linear interpolation), e4 = max."""
    q = quantiles_with(clean, [(income, p) for p in INCOME_EDGE_QUANTILES], known)
    return [q[(income, p)] for p in (0.0, 0.25, 0.5, 0.75, 1.0)]


def income_quartile_prices(
    clean: DataFrame, income: str = "median_income", label: str = S.LABEL, known=None
) -> DataFrame:
    """Mean price per right-closed income quartile bin (the first bin holds
    the minimum).  Repeated edges make every bin report 0 rows and mean 0."""
    edges = income_quartile_edges(clean, income, known)
    x, p = F.col(income), F.col(label)
    degenerate = any(e is None for e in edges) or len(set(edges)) < len(edges)
    aggs = []
    for i in range(4):
        lower_ok = (x >= F.lit(edges[0])) if i == 0 else (x > F.lit(edges[i]))
        inside = lower_ok & (x <= F.lit(edges[i + 1]))
        aggs += [F.avg(F.when(inside, p)).alias(f"m{i}"), F.count_if(inside).alias(f"n{i}")]
    entries = []
    for i, name in enumerate(INCOME_BINS):
        mean = F.lit(0.0) if degenerate else F.coalesce(F.col(f"m{i}"), F.lit(0.0))
        n = F.lit(0).cast("bigint") if degenerate else F.col(f"n{i}")
        entries.append(
            F.struct(
                F.lit(i + 1).alias("bin_order"),
                F.lit(name).alias("bin"),
                F.lit(edges[i + 1]).cast("double").alias("upper_edge"),
                mean.alias("mean_price"),
                n.alias("n_rows"),
            )
        )
    return rows_from_entries(clean.agg(*aggs), entries)
