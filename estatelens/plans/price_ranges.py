"""Prices with a range that holds for a stated share of unseen districts.

Districts fall into three groups by their key.  Each group is priced by a model that
learned from the second group; how far that model is off in the third group gives the
width of the range.  So no district has a part in its own price or range, and the
promise holds whatever the model is like (split conformal prediction).
Categories with enough districts have a width of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators.encoding import hashed_key, target_encode_fit
from estatelens.operators.features import clean_districts
from estatelens.plans import models as M
from estatelens.session import fresh_location, stored
from estatelens.sources.tables import read_districts

GROUPS = 3
#: Districts of a category, in the group that gives the width, for a width of its own.
ENOUGH = 200
#: Rank error of a width is one in so many.
ACCURACY = 100_000
FOREST = M.ForestSettings(num_trees=50)


def interval_widths(scored: DataFrame, level: float) -> DataFrame:
    """The distance from the predicted price that ``level`` of unseen districts stay within.

    ``scored`` has ocean_proximity, the actual price and predicted.  A row for each category
    with enough rows, and one with a null category for all others.
    """
    error = F.abs(F.col(S.LABEL) - F.col("predicted"))
    rows = scored.select(F.explode(F.array(F.col(S.CATEGORY), F.lit(None).cast("string"))).alias("category"), error.alias("error"))
    # One more row, the unseen one, counts as further off than all.
    counts = rows.groupBy("category").agg(F.count("*").alias("n"), F.percentile_approx("error", [level + (1 - level) * k / 100 for k in range(101)], ACCURACY).alias("errors"))
    rank = F.least(F.ceil((F.lit(level) / F.col("n")) / (1 - level) * 100), F.lit(100)).cast("int")
    return counts.where(F.col("category").isNull() | (F.col("n") >= ENOUGH)).select("category", F.get("errors", rank).alias("width"))


def with_range(bundle: M.PriceModelBundle, widths: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean rows with predicted, lower and upper."""
    width = widths.where("category is null").first()
    # Without a district to measure by, the range is as wide as prices are.
    other = width["width"] if width else (bundle.label_max or 0.0) - (bundle.label_min or 0.0)
    priced = M.predict_clean(bundle, clean).join(widths.where("category is not null"), F.col("_category_text") == F.col("category"), "left")
    half = F.coalesce("width", F.lit(float(other)))
    return priced.withColumns({S.CATEGORY: F.col("_category_text"), "lower": F.col("predicted") - half, "upper": F.col("predicted") + half})


def load_range_model(spark: SparkSession, path: str) -> tuple[M.PriceModelBundle, DataFrame]:
    """A saved model and its widths, for :func:`with_range`."""
    return M.load_bundle(spark, path), spark.read.parquet(f"{path}/widths")


def price_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.9, seed: int = 42, path: str | None = None, settings: M.ForestSettings = FOREST
) -> DataFrame:
    """A price and a range for every clean district, by models that don't know it.

    Each group's model, encoding and widths are saved together below ``path``, in folders
    0 to 2; :func:`load_range_model` reads one.  Needs districts in every group.
    """
    path = path or fresh_location(spark, "price_ranges")
    group = (hashed_key(F.col(S.DISTRICT_KEY), seed) % GROUPS).cast("int")
    clean = stored(clean_districts(read_districts(spark, data_dir)).withColumn("_group", group))
    sizes = {r["_group"] for r in clean.select("_group").distinct().collect()}
    if sizes and len(sizes) < GROUPS:
        raise ValueError("too few districts to learn and check prices on different ones")
    parts = []
    for g in sorted(sizes):
        of = lambda k: clean.where(F.col("_group") == (g + k) % GROUPS).drop("_group")
        bundle = M.train_bundle(of(1), target_encode_fit(of(1)), settings)
        M.save_bundle(bundle, f"{path}/{g}")
        checked = M.predict_clean(bundle, of(2)).withColumn(S.CATEGORY, F.col("_category_text"))
        interval_widths(checked, level).coalesce(1).write.parquet(f"{path}/{g}/widths")
        parts.append(with_range(*load_range_model(spark, f"{path}/{g}"), of(0)))
    columns = [S.DISTRICT_KEY, S.CATEGORY, F.col(S.LABEL).alias("actual"), "predicted", "lower", "upper"]
    if not parts:
        return clean.withColumns(dict.fromkeys(["predicted", "lower", "upper"], F.lit(0.0))).select(*columns)
    out = parts[0].select(*columns)
    for part in parts[1:]:
        out = out.unionByName(part.select(*columns))
    return out
