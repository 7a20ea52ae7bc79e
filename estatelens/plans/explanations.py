"""Jobs that explain the saved price model."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators import explanations
from estatelens.operators import requests as R
from estatelens.operators.features import clean_districts, with_derived_features
from estatelens.plans import models as M
from estatelens.plans.training import served_bundle
from estatelens.sources.tables import read_districts, read_score_requests


def explain_predictions(spark: SparkSession, data_dir: str, bundle_path: str | None = None, income_log: str = "ln") -> DataFrame:
    """How many dollars each of the 13 features adds to or takes off the price of every
    scorable request.  Fails if there is no bundle at ``bundle_path``, or if it holds
    another model than a forest; without a path, the model kept for these tables is used."""
    bundle = served_bundle(spark, data_dir, bundle_path)
    if not isinstance(bundle.forest, RandomForestRegressionModel):
        raise ValueError(f"only forests can be explained, not {bundle.kind}")
    features = R.request_features(R.validate_requests(read_score_requests(spark, data_dir)), bundle.encoding, income_log)
    return explanations.contributions(features, bundle.forest, "request_id")


def local_effects(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """How the model's price moves as each numeric input grows, over the clean districts.
    Ratios and log income follow the input.  The bundle is found as in
    :func:`explain_predictions`; it may hold any model."""
    bundle = served_bundle(spark, data_dir, bundle_path)
    # The encoding joined once, before rows multiply.
    rows = M.encoded_frame(clean_districts(read_districts(spark, data_dir)), bundle.encoding).select(*S.NUMERIC_INPUTS, S.CATEGORY)

    def price(moved: DataFrame) -> DataFrame:
        derived = with_derived_features(moved, bundle.income_log)
        # An input may be moved to zero, where a ratio has no value.
        return M.predict(bundle, derived.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in S.DERIVED_FEATURES}))

    return explanations.accumulated_effects(rows, S.NUMERIC_INPUTS, price)
