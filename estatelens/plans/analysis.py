"""Analysis jobs over the housing table.

Each job takes a session and the folder holding the tables, reads what it
needs and returns the report as a DataFrame.  Jobs that describe the clean
table derive it in the same plan: the feature derivation is a projection and
a filter that Catalyst fuses into the scan stage, and only the columns a
report uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import areas, correlation, distributions, encoding, hotspots, linear, prices, profile, segments
from estatelens.operators.features import clean_districts
from estatelens.sources.tables import read_districts


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_districts(read_districts(spark, data_dir))


# --- profiles -------------------------------------------------------------


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the clean table: each column's position, type and kind."""
    return profile.dataset_overview(clean_table(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, raw and after cleaning."""
    return profile.null_counts(read_districts(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every raw measure."""
    return profile.describe_numeric(read_districts(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per category, most frequent first."""
    return profile.category_counts(clean_table(spark, data_dir))


def geo_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.geo_extent(clean_table(spark, data_dir))


def geo_extent_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each proximity category lies and what it costs, over the clean districts."""
    return profile.geo_extent_by_category(clean_table(spark, data_dir))


def age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.age_stats(clean_table(spark, data_dir))


def room_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.room_stats(clean_table(spark, data_dir))


def population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.population_stats(clean_table(spark, data_dir))


def household_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.household_stats(clean_table(spark, data_dir))


def income_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.income_stats(clean_table(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` districts by key, all columns as stored."""
    return profile.preview_rows(read_districts(spark, data_dir), n)


# --- prices ---------------------------------------------------------------


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_stats(clean_table(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_bands(clean_table(spark, data_dir))


def price_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_by_zone(clean_table(spark, data_dir))


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_by_category(clean_table(spark, data_dir))


def income_quartile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.income_quartile_prices(clean_table(spark, data_dir))


# --- market insights ------------------------------------------------------


def quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.quantile_thresholds(clean_table(spark, data_dir))


def approx_quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.approx_quantile_thresholds(clean_table(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.market_overview(clean_table(spark, data_dir))


def premium_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.premium_segment(clean_table(spark, data_dir))


def affordable_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.affordable_segment(clean_table(spark, data_dir))


def opportunity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.opportunity_counts(clean_table(spark, data_dir))


def segment_income_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where premium and affordable districts are and what people there earn."""
    return segments.segment_income_profile(clean_table(spark, data_dir))


# --- correlation and distributions -----------------------------------------


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_matrix(read_districts(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.target_correlations(clean_table(spark, data_dir))


def abs_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return correlation.abs_feature_correlations(clean, encoding.target_encode_fit(clean))


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price influences by factor group, with category and income-quartile effects."""
    clean = clean_table(spark, data_dir)
    return price_impact_summary(clean)


def price_impact_summary(clean: DataFrame, known=None, by_category: DataFrame | None = None) -> DataFrame:
    """Correlation items per factor group, plus mean price per category
    (location; ``by_category`` if known) and per income quartile (income)."""
    spark = clean.sparkSession
    enc = encoding.target_encode_fit(clean)
    corr = correlation.abs_feature_correlations(clean, enc).select("feature", "abs_corr")
    groups = spark.createDataFrame(
        [(g, f, i) for g, feats in correlation.IMPACT_GROUPS for i, f in enumerate(feats)],
        "factor_group string, item string, item_order int",
    )
    corr_items = groups.join(F.broadcast(corr), groups["item"] == corr["feature"], "left").select(
        "factor_group", "item", F.lit("abs_corr").alias("kind"), F.col("abs_corr").alias("value")
    )
    by_category = prices.price_by_category(clean) if by_category is None else by_category
    category_items = by_category.select(
        F.lit("location").alias("factor_group"),
        F.col(S.CATEGORY).alias("item"),
        F.lit("mean_price").alias("kind"),
        F.col("mean_price").alias("value"),
    )
    quartile_items = prices.income_quartile_prices(clean, known=known).select(
        F.lit("income").alias("factor_group"),
        F.col("bin").alias("item"),
        F.lit("mean_price").alias("kind"),
        F.col("mean_price").alias("value"),
    )
    return corr_items.unionByName(category_items).unionByName(quartile_items)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histograms(read_districts(spark, data_dir))


def geo_density_grid(spark: SparkSession, data_dir: str, cell: float = distributions.DEFAULT_CELL_DEGREES) -> DataFrame:
    return distributions.geo_density_grid(read_districts(spark, data_dir), cell)


def geo_price_grid(spark: SparkSession, data_dir: str, cell: float = distributions.DEFAULT_CELL_DEGREES) -> DataFrame:
    return distributions.geo_price_grid(read_districts(spark, data_dir), cell)


def price_hotspots(spark: SparkSession, data_dir: str, cell: float = 0.25) -> DataFrame:
    """Grid cells that are dear or cheap together with, or unlike, their surroundings."""
    return hotspots.price_hotspots(distributions.geo_price_grid(read_districts(spark, data_dir), cell))


def market_areas(spark: SparkSession, data_dir: str, radius_km: float = 5.0, min_districts: int = 10) -> DataFrame:
    """The connected housing area of every district, if it lies in one."""
    return areas.connected_areas(read_districts(spark, data_dir), S.DISTRICT_KEY, radius_km, min_districts)


# --- encodings and model inputs --------------------------------------------


def target_encode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category encoding fitted on all clean rows."""
    return encoding.target_encode_fit(clean_table(spark, data_dir)).table


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.one_hot_encode(read_districts(spark, data_dir))


def encoded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return encoding.encoded_feature_matrix(clean, encoding.target_encode_fit(clean))


def onehot_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.onehot_feature_matrix(read_districts(spark, data_dir))[0]


def add_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot model input with an intercept column, unless it has a constant."""
    return linear.add_constant(onehot_feature_matrix(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Training/test flag of every clean row."""
    return encoding.train_test_split(clean_table(spark, data_dir), seed, test_share).select(S.DISTRICT_KEY, "is_test")



