"""Market insights: quantile thresholds, market overview, premium and
affordable segments and opportunity counts.

Thresholds are exact quantiles computed once and passed to the next pass as
literals (a scalar broadcast); the segment filters then run inside the scan's
code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas as S
from estatelens.operators.common import figures
from estatelens.operators.quantiles import approx_quantiles, quantiles_with

# The quantiles the market insights use: (column, q).
INSIGHT_QUANTILES = [
    (S.LABEL, 0.25),
    (S.LABEL, 0.5),
    (S.LABEL, 0.9),
    ("median_income", 0.7),
    ("rooms_per_household", 0.8),
]

PREMIUM_Q = 0.9
AFFORDABLE_Q = 0.25
CROWDED_PEOPLE_PER_HOUSEHOLD = 3.0

_THRESHOLD_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("q", T.DoubleType(), False),
        T.StructField("value", T.DoubleType()),
    ]
)


def quantile_thresholds(clean: DataFrame, specs=INSIGHT_QUANTILES, known=None) -> DataFrame:
    """Exact thresholds: one row per (column_name, q, value)."""
    values = quantiles_with(clean, list(specs), known)
    spark = SparkSession.getActiveSession() or clean.sparkSession
    return spark.createDataFrame([(c, float(q), values[(c, q)]) for c, q in specs], _THRESHOLD_SCHEMA)


def approx_quantile_thresholds(clean: DataFrame, specs=INSIGHT_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """The same thresholds from one sketch pass; rank error at most n / accuracy."""
    return approx_quantiles(clean, list(specs), accuracy)


def market_figures(label: str = S.LABEL) -> dict[str, Column]:
    """Count, total and mean price, and diversity = sample deviation / mean."""
    p = F.col(label)
    varied = (F.count(F.lit(1)) >= 2) & (F.avg(p) != 0)
    return {
        "n_properties": F.count(F.lit(1)),
        "total_value": F.coalesce(F.sum(p), F.lit(0.0)),
        "mean_price": F.avg(p),
        "diversity": F.when(varied, F.try_divide(F.stddev_samp(p), F.avg(p))),
    }


def market_overview(clean: DataFrame, label: str = S.LABEL) -> DataFrame:
    return figures(clean, market_figures(label))


def in_segment(threshold: float | None, above: bool, label: str = S.LABEL) -> Column:
    """Whether the price lies strictly beyond the threshold."""
    return (F.col(label) > F.lit(threshold)) if above else (F.col(label) < F.lit(threshold))


def segment_figures(threshold: float | None, above: bool, label: str = S.LABEL) -> dict[str, Column]:
    inside = in_segment(threshold, above, label)
    return {
        "threshold": F.lit(threshold).cast("double"),
        "n_rows": F.count_if(inside),
        "mean_income": F.avg(F.when(inside, F.col("median_income"))),
        "mean_age": F.avg(F.when(inside, F.col("housing_median_age"))),
    }


def _segment(clean: DataFrame, q: float, above: bool, label: str, known=None) -> DataFrame:
    threshold = quantiles_with(clean, [(label, q)], known)[(label, q)]
    inside, thr = in_segment(threshold, above, label), F.lit(threshold).cast("double")
    names = {"level": F.lit("total"), S.CATEGORY: F.lit(None).cast("string")}
    total = figures(clean, names | segment_figures(threshold, above, label))
    per_category = (
        clean.where(inside)
        .groupBy(S.CATEGORY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit("category").alias("level"),
            S.CATEGORY,
            thr.alias("threshold"),
            "n_rows",
            F.lit(None).cast("double").alias("mean_income"),
            F.lit(None).cast("double").alias("mean_age"),
        )
    )
    return total.unionByName(per_category)


def premium_segment(clean: DataFrame, label: str = S.LABEL, known=None) -> DataFrame:
    """Rows priced strictly above the 0.9 quantile: a total row and one row per category."""
    return _segment(clean, PREMIUM_Q, True, label, known)


def affordable_segment(clean: DataFrame, label: str = S.LABEL, known=None) -> DataFrame:
    """Rows priced strictly below the 0.25 quantile: a total row and one row per category."""
    return _segment(clean, AFFORDABLE_Q, False, label, known)


OPPORTUNITY_QUANTILES = [("rooms_per_household", 0.8), ("median_income", 0.7), (S.LABEL, 0.5)]


def opportunity_figures(known: dict) -> dict[str, Column]:
    """Spacious homes (rooms per household above its 0.8 quantile), crowded
    households (more than 3 people per household) and undervalued districts
    (income above its 0.7 quantile and price below its median).  Overlapping."""
    rooms, income, price = (F.lit(known[q]) for q in OPPORTUNITY_QUANTILES)
    return {
        "n_spacious": F.count_if(F.col("rooms_per_household") > rooms),
        "n_growing": F.count_if(F.col("population_per_household") > F.lit(CROWDED_PEOPLE_PER_HOUSEHOLD)),
        "n_undervalued": F.count_if((F.col("median_income") > income) & (F.col(S.LABEL) < price)),
    }


def opportunity_counts(clean: DataFrame, known=None) -> DataFrame:
    return figures(clean, opportunity_figures(quantiles_with(clean, OPPORTUNITY_QUANTILES, known)))


def segment_income_profile(clean: DataFrame, label: str = S.LABEL, known=None) -> DataFrame:
    """Size, mean price and mean income per segment ('affordable' below the
    0.25 price quantile, 'premium' above the 0.9 one) and category."""
    q = quantiles_with(clean, [(label, AFFORDABLE_Q), (label, PREMIUM_Q)], known)
    p = F.col(label)
    segment = F.when(p < F.lit(q[(label, AFFORDABLE_Q)]), F.lit("affordable")).when(
        p > F.lit(q[(label, PREMIUM_Q)]), F.lit("premium")
    )
    return (
        clean.withColumn("segment", segment)
        .where(F.col("segment").isNotNull())
        .groupBy("segment", S.CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(label).alias("mean_price"),
            F.avg("median_income").alias("mean_income"),
        )
    )
