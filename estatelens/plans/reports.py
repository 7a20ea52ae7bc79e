"""The analysis dashboard and the clean feature table job."""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.functions.text import report_timestamp_text
from estatelens.operators import correlation, prices, profile, segments
from estatelens.operators.common import rows_from_entries
from estatelens.operators.encoding import target_encode_fit
from estatelens.operators.features import clean_districts
from estatelens.operators.quantiles import exact_quantiles
from estatelens.plans.analysis import price_impact_summary
from estatelens.plans.training import feature_importance, model_performance, served_bundle
from estatelens.session import fresh_location, shared_dir, stored
from estatelens.sources.tables import read_districts

log = logging.getLogger(__name__)


@dataclass
class CleanTableReport:
    path: str
    rows_read: int
    rows_kept: int


def write_clean_features(districts: DataFrame, path: str) -> CleanTableReport:
    """Derive features, drop incomplete rows and write the clean table."""
    clean_districts(districts).write.mode("errorifexists").parquet(path)
    spark = districts.sparkSession
    report = CleanTableReport(path, districts.count(), spark.read.parquet(path).count())
    log.info("clean feature table %s: %d rows read, %d kept", path, report.rows_read, report.rows_kept)
    return report


def district_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the clean feature table every analysis reads and return it."""
    report = write_clean_features(read_districts(spark, data_dir), out_path or fresh_location(spark, "district_features"))
    return spark.read.parquet(report.path)


def _scalar_rows(clean: DataFrame, sections: list[tuple[str, str, dict[str, Column]]]) -> DataFrame:
    """All single figures (section, metric prefix, named aggregates) from one pass."""
    flat = [(section, prefix + name, c) for section, prefix, named in sections for name, c in named.items()]
    row = clean.agg(*[c.cast("double").alias(f"v{i}") for i, (_, _, c) in enumerate(flat)])
    return rows_from_entries(row, [_row(section, F.lit(metric), F.col(f"v{i}")) for i, (section, metric, _) in enumerate(flat)])


def _row(section: str, metric: Column, value: Column | None = None, text: Column | None = None) -> Column:
    value, text = (F.lit(None) if c is None else c for c in (value, text))
    return F.struct(
        F.lit(section).alias("section"), metric.alias("metric"), value.cast("double").alias("value"), text.cast("string").alias("text")
    )


def _rows(df: DataFrame, *args) -> DataFrame:
    return df.select(_row(*args).alias("r")).select("r.*")


def market_report(
    spark: SparkSession,
    data_dir: str,
    bundle_path: str | None = None,
    ranking: DataFrame | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """Overview, attributes, prices, price influences, market insights and
    model performance as (section, metric, value, text) rows.

    ``ranking`` is a table of ranked feature importances; without one, a forest
    is fitted for it.  ``as_of`` is the time of the analysis, by default now.
    """
    shared_dir(spark)
    raw = read_districts(spark, data_dir)
    clean = clean_districts(raw).persist()
    try:
        # Every quantile the report uses, computed together over the clean rows.
        known = exact_quantiles(
            clean,
            [("housing_median_age", 0.5), ("population", 0.5)]
            + [("median_income", p) for p in prices.INCOME_EDGE_QUANTILES]
            + list(segments.INSIGHT_QUANTILES),
        )
        premium, affordable = known[(S.LABEL, segments.PREMIUM_Q)], known[(S.LABEL, segments.AFFORDABLE_Q)]
        scalars = _scalar_rows(
            clean,
            [
                ("overview", "", {"n_rows": F.count(F.lit(1)), "n_columns": F.lit(len(clean.columns) - 1)}),
                ("attributes", "", profile.geo_figures() | profile.age_figures(known) | profile.population_figures(known)),
                ("attributes", "", profile.room_figures() | profile.household_figures() | profile.income_figures()),
                ("prices", "", prices.price_figures(known[(S.LABEL, 0.5)])),
                ("prices", "band:", prices.band_figures()),
                ("prices", "zone_mean:", prices.zone_figures()),
                ("insights", "", segments.market_figures() | segments.opportunity_figures(known)),
                ("insights", "threshold:", {f"{c}@{q}": F.lit(known[(c, q)]) for c, q in segments.INSIGHT_QUANTILES}),
                ("insights", "premium:", segments.segment_figures(premium, True)),
                ("insights", "affordable:", segments.segment_figures(affordable, False)),
            ],
        )
        by_category = stored(
            clean.groupBy(S.CATEGORY).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.avg(S.LABEL).alias("mean_price"),
                F.count_if(segments.in_segment(premium, True)).alias("premium"),
                F.count_if(segments.in_segment(affordable, False)).alias("affordable"),
            )
        )
        category = F.col(S.CATEGORY)
        ranking = feature_importance(spark, data_dir) if ranking is None else ranking
        bundle = served_bundle(spark, data_dir, bundle_path)
        performance = model_performance(bundle, clean)
        measures = [f for f in performance.columns if f != "model_type"]
        as_of = F.localtimestamp() if as_of is None else as_of
        parts = [
            _rows(spark.range(1), "overview", F.lit("analysis_time"), None, report_timestamp_text(as_of)),
            _rows(
                profile.dataset_overview(clean), "overview", F.concat(F.lit("column:"), "column_name"), F.col("position"),
                F.concat_ws(" ", "kind", "data_type"),
            ),
            _rows(profile.null_counts(raw), "overview", F.concat_ws(":", F.lit("missing"), "stage", "column_name"), F.col("n_null")),
            _rows(by_category, "attributes", F.lit("category_count"), F.col("n_rows"), category),
            _rows(correlation.target_correlations(clean), "prices", F.concat(F.lit("corr:"), "column_name"), F.col("corr")),
            _rows(
                ranking.where(F.col("rank") <= 5), "influences", F.concat(F.lit("top_feature:"), F.col("rank").cast("string")),
                F.col("importance"), F.col("feature"),
            ),
            _rows(
                price_impact_summary(clean, known, by_category), "influences", F.concat_ws(":", "factor_group", "kind"),
                F.col("value"), F.col("item"),
            ),
            _rows(by_category.where("premium > 0"), "insights", F.lit("premium:category_count"), F.col("premium"), category),
            _rows(by_category.where("affordable > 0"), "insights", F.lit("affordable:category_count"), F.col("affordable"), category),
            _rows(performance, "model", F.lit("model_type"), None, F.col("model_type")),
            _rows(spark.range(1), "model", F.lit("saved_at"), None, F.lit(bundle.saved_at)),
            rows_from_entries(performance, [_row("model", F.lit(m), F.col(m)) for m in measures]),
        ]
        out = scalars
        for p in parts:
            out = out.unionByName(p)
        return out.checkpoint(eager=True)
    finally:
        clean.unpersist()


def _document(section: str, figure: dict, named: dict, ranking: list, correlations: dict) -> dict:
    """One section of the dashboard, nested as its page shows it."""
    f = figure.get
    count = lambda key: None if f(key) is None else int(f(key))
    spread = lambda prefix, *names: {n: f(f"{prefix}_{n}") for n in names}
    counts = lambda key: {name: int(n) for name, n in named.get(key, {}).items()}
    if section == "dataset_overview":
        kinds = {c: text.split(" ", 1) for c, (text, _) in sorted(named["columns"].items(), key=lambda item: item[1][1])}
        of_kind = lambda kind: [c for c, (k, _) in kinds.items() if k == kind]
        return {
            "basic_info": {"total_properties": count("n_rows"), "total_features": count("n_columns")},
            "numerical_features": {"count": len(of_kind("numeric")), "features": of_kind("numeric")},
            "categorical_features": {"count": len(of_kind("text")), "features": of_kind("text")},
            # The report is about clean rows, which have no gaps; derived columns included.
            "missing_values": {c: int(figure.get(f"missing:clean:{c}", 0)) for c in kinds},
            "data_types": {c: data_type for c, (_, data_type) in kinds.items()},
        }
    if section == "property_attributes":
        return {
            "location_analysis": {
                "latitude_range": spread("lat", "min", "max", "mean"),
                "longitude_range": spread("lon", "min", "max", "mean"),
                "ocean_proximity_distribution": counts("category_count"),
            },
            "housing_characteristics": {
                "median_age_stats": spread("age", "min", "max", "mean", "median"),
                "room_statistics": {f"{c}_avg": f(f"avg_{c}") for c in ("total_rooms", "total_bedrooms", "rooms_per_household", "bedrooms_per_room")},
            },
            "demographic_data": {
                "population_stats": spread("pop", "min", "max", "mean", "median"),
                "household_stats": spread("hh", "min", "max", "mean") | {"population_per_household_avg": f("avg_people_per_household")},
                "income_analysis": {
                    "median_income_min": f("income_min"), "median_income_max": f("income_max"),
                    "median_income_avg": f("income_mean"), "high_income_areas": count("n_high_income"),
                },
            },
        }
    if section == "selling_prices":
        bands = {"under_200k": "under_200k", "200k_to_400k": "200k_400k", "400k_to_600k": "400k_600k", "over_600k": "over_600k"}
        statistics = {"min_price": "min", "max_price": "max", "mean_price": "mean", "median_price": "median", "std_price": "std", "total_value": "sum"}
        zones = {"coastal_avg": "coastal", "inland_avg": "inland", "ocean_1h_avg": "near_ocean_hour"}
        return {
            "price_statistics": {name: f(f"price_{key}") for name, key in statistics.items()},
            "price_distribution": {name: count(f"band:{key}") for name, key in bands.items()},
            "price_by_location": {name: f(f"zone_mean:{key}") for name, key in zones.items()},
            "price_correlations": {k.removeprefix("corr:"): v for k, v in figure.items() if k.startswith("corr:")},
        }
    if section == "price_influences":
        effect = lambda group, **names: {f"{name}_correlation": named[f"{group}:abs_corr"].get(c) for name, c in names.items()}
        return {
            "feature_importance_ranking": [{"feature": c, "importance": v} for c, v in ranking],
            "correlation_analysis": correlations,
            "top_5_features": [c for c, _ in ranking[:5]],
            "location_impact": {"ocean_proximity_effect": named.get("location:mean_price", {})} | effect("location", latitude="latitude", longitude="longitude"),
            "income_impact": effect("income", income="median_income", log_income="log_median_income")
            | {"income_quartile_prices": named.get("income:mean_price", {})},
            "housing_characteristics_impact": effect(
                "housing", age="housing_median_age", rooms="total_rooms", rooms_per_household="rooms_per_household", bedrooms_per_room="bedrooms_per_room"
            ),
            "demographic_impact": effect("demographic", population="population", households="households", population_per_household="population_per_household"),
        }
    if section == "market_insights":
        segment = lambda name, threshold: {
            threshold: f(f"{name}:threshold"),
            f"{name}_properties_count": count(f"{name}:n_rows"),
            f"{name}_market_characteristics": {
                "avg_income": f(f"{name}:mean_income"), "avg_age": f(f"{name}:mean_age"), "ocean_proximity_dist": counts(f"{name}:category_count"),
            },
        }
        return {
            "market_overview": {
                "total_properties_analyzed": count("n_properties"), "total_market_value": f("total_value"),
                "average_property_value": f("mean_price"), "market_diversity_score": f("diversity"),
            },
            "premium_markets": segment("premium", "top_10_percent_threshold"),
            "affordable_markets": segment("affordable", "bottom_25_percent_threshold"),
            "investment_opportunities": {
                "high_room_density_areas": count("n_spacious"), "growing_population_areas": count("n_growing"),
                "undervalued_high_income_areas": count("n_undervalued"),
            },
        }
    return {
        "model_performance": {
            "r2_score": f("r2"), "mean_absolute_error": f("mae"), "mean_squared_error": f("mse"),
            "root_mean_squared_error": f("rmse"), "accuracy_percentage": f("accuracy_pct"),
        },
        "prediction_analysis": {
            "prediction_range": spread("pred", "min", "max", "mean"),
            "residual_analysis": {"mean_residual": f("residual_mean"), "residual_std": f("residual_std")},
        },
        "model_characteristics": {"model_type": named["model_type"], "n_estimators": count("n_trees"), "feature_count": count("n_features")},
    }


#: Sections of the dashboard and of the market report that they show.
DASHBOARD = {
    "dataset_overview": "overview",
    "property_attributes": "attributes",
    "selling_prices": "prices",
    "price_influences": "influences",
    "market_insights": "insights",
    "model_analysis": "model",
}


def report_documents(report: DataFrame, ranking: DataFrame, correlations: DataFrame) -> DataFrame:
    """The dashboard as JSON: section and document, one row per section.

    ``report`` is a :func:`market_report`, ``ranking`` all features by importance and
    ``correlations`` the absolute correlation of each with price.  A report has a fixed
    number of figures and a row for each category, so it is put together on the driver.
    """
    figures, named = {s: {} for s in DASHBOARD.values()}, {s: {} for s in DASHBOARD.values()}
    for r in report.collect():
        value = r["value"] if r["value"] is not None and math.isfinite(r["value"]) else None
        if r["metric"].startswith("column:"):
            named[r["section"]].setdefault("columns", {})[r["metric"].removeprefix("column:")] = r["text"], value
        elif r["metric"] == "model_type":
            named[r["section"]]["model_type"] = r["text"]
        elif r["text"] is not None:
            named[r["section"]].setdefault(r["metric"], {})[r["text"]] = value
        else:
            figures[r["section"]][r["metric"]] = value
    ranked = [(r["feature"], r["importance"]) for r in ranking.orderBy("rank").collect()]
    strongest = {r["feature"]: r["abs_corr"] for r in correlations.orderBy(F.desc("abs_corr"), "feature").collect()}
    documents = [
        (name, json.dumps(_document(name, figures[s], named[s], ranked, strongest), ensure_ascii=False, allow_nan=False)) for name, s in DASHBOARD.items()
    ]
    return report.sparkSession.createDataFrame(documents, "section string, document string")


def dashboard_documents(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """The analysis dashboard over the clean districts and the saved price model, as one
    JSON document per section.  Fails if there is no bundle at ``bundle_path``; without
    one, the model kept for these tables is used."""
    served_bundle(spark, data_dir, bundle_path)
    ranking = stored(feature_importance(spark, data_dir))
    clean = clean_districts(read_districts(spark, data_dir))
    correlations = correlation.abs_feature_correlations(clean, target_encode_fit(clean))
    return report_documents(market_report(spark, data_dir, bundle_path, ranking), ranking, correlations)
