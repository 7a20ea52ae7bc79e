"""Small summaries of typed numbers, one for each day and field, that answer any period.

A summary holds the exact count, smallest and largest value and two mergeable sketches:
KLL for quantiles and HyperLogLog for distinct values.  Its size doesn't depend on the
number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import requests as R

#: Sketch sizes for a rank error well below 0.01 and a distinct count within 5 %.
KLL_K, HLL_LOG_K = 1000, 15
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def daily_profiles(feed: DataFrame, fields: list[str] = S.NUMERIC_INPUTS) -> DataFrame:
    """One summary per day of received_at and field over the distinct requests of ``feed``."""
    typed = R.validate_requests(feed)
    values = typed.select(
        F.to_date("received_at").alias("day"), F.inline(F.array(*[F.struct(F.lit(c).alias("field"), (F.col(c) + 0.0).alias("value")) for c in fields]))
    ).where("value is not null")
    return values.groupBy("day", "field").agg(
        F.count("value").alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", KLL_K).alias("ranks"), F.hll_sketch_agg(F.col("value").cast("string"), HLL_LOG_K).alias("distincts"),
    )


def profile_periods(profiles: DataFrame, period: Column) -> DataFrame:
    """Count, extremes, distinct values and quantiles per ``period`` (of day) and field, from
    summaries alone."""
    merged = profiles.groupBy(period.alias("period"), "field").agg(
        F.sum("n_values").alias("n_values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.hll_sketch_estimate(F.hll_union_agg("distincts")).alias("n_distinct"), F.kll_merge_agg_double("ranks", KLL_K).alias("ranks"),
    )
    found = {name: F.kll_sketch_get_quantile_double("ranks", F.lit(q)) for name, q in QUANTILES.items()}
    return merged.withColumns(found).drop("ranks")
