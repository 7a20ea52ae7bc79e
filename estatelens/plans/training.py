"""Model jobs: train and save the served price model, rank features, compare
least squares with a forest, score districts and report on the saved model.

Jobs that need the served model take a bundle folder.  When none is given
they use the bundle trained from the same tables, training it once and
keeping it in the shared folder (``spark.checkpoint.dir``) keyed by the input
rows, so that a series of reports over one table fits the forest once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas as S
from estatelens.operators import encoding as enc
from estatelens.operators import evaluation
from estatelens.operators.features import clean_districts
from estatelens.operators.linear import fit_least_squares, r_squared
from estatelens.plans import models as M
from estatelens.session import fresh_location, path_exists, shared_dir
from estatelens.sources.tables import read_districts

TRAIN_SEED = 42
OLS_SEED = 1984
TEST_SHARE = 0.2

_TRAIN_RESULT = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_districts(read_districts(spark, data_dir))


def _input_key(spark: SparkSession, data_dir: str, purpose: str, settings: M.ForestSettings) -> str:
    """Folder of a model trained from exactly these districts with these settings.
    The key covers the rows themselves, whatever files they lie in."""
    rows = read_districts(spark, data_dir)
    content = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    key = f"{purpose} {content[0]} {content[1]} {sorted(settings.__dict__.items())}"
    return f"{shared_dir(spark)}/estatelens/models/{purpose}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


# --- training --------------------------------------------------------------


def fit_price_model(
    clean: DataFrame,
    settings: M.ForestSettings | None = None,
    seed: int = TRAIN_SEED,
    test_share: float = TEST_SHARE,
    encode_on: str = "all",
) -> tuple[M.PriceModelBundle, DataFrame]:
    """Encode, split, fit and evaluate.  Returns the bundle and the one-row
    hold-out result (n_train, n_test, mae, mse, rmse, r2).

    ``encode_on='all'`` fits the encoding on all clean rows before the split,
    as the served model was trained; ``'train'`` fits it on the training rows
    only, which keeps test labels out of the encoding.
    """
    split = enc.train_test_split(clean, seed, test_share)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    if encode_on == "all":
        encoding = enc.target_encode_fit(clean)
    elif encode_on == "train":
        encoding = enc.target_encode_fit(train)
    else:
        raise ValueError("encode_on must be 'all' or 'train'")
    bundle = M.train_bundle(train, encoding, settings)
    scored = M.predict_clean(bundle, test).select(F.col(S.LABEL).alias("actual"), "predicted")
    metrics = evaluation.regression_metrics(scored).first()
    counts = split.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if(F.col("is_test")).alias("te")).first()
    result = clean.sparkSession.createDataFrame(
        [(counts["tr"], counts["te"], metrics["mae"], metrics["mse"], metrics["rmse"], metrics["r2"])], _TRAIN_RESULT
    )
    return bundle, result


def train_price_model(
    spark: SparkSession, data_dir: str, bundle_path: str | None = None, settings: M.ForestSettings | None = None
) -> DataFrame:
    """Train the served price model and save its bundle; return hold-out metrics.

    Without ``bundle_path`` the bundle goes to the folder kept for this input,
    or to a fresh folder when that one is already taken.
    """
    bundle, result = fit_price_model(_clean(spark, data_dir), settings)
    if bundle_path is None:
        keyed = _input_key(spark, data_dir, "price-model", settings or M.ForestSettings())
        bundle_path = keyed if not path_exists(spark, keyed) else fresh_location(spark, "bundles")
    M.save_bundle(bundle, bundle_path)
    return result


def served_bundle(
    spark: SparkSession, data_dir: str, bundle_path: str | None = None, settings: M.ForestSettings | None = None
) -> M.PriceModelBundle:
    """The bundle at ``bundle_path``; without one, the bundle trained from
    ``data_dir`` (trained and saved on first use)."""
    if bundle_path is not None:
        return M.load_bundle(spark, bundle_path)
    settings = settings or M.ForestSettings()
    path = _input_key(spark, data_dir, "price-model", settings)
    if not M.bundle_exists(spark, path):
        train_price_model(spark, data_dir, path, settings)
    return M.load_bundle(spark, path)


# --- feature importance ----------------------------------------------------

def importance_forest(
    spark: SparkSession, data_dir: str, settings: M.ForestSettings | None = None
) -> tuple[list[str], list[float]]:
    """Impurity importances of a forest fitted on all clean rows (encoding on
    all of them)."""
    clean = _clean(spark, data_dir)
    bundle = M.train_bundle(clean, enc.target_encode_fit(clean), settings or M.ForestSettings())
    return bundle.feature_names, [float(v) for v in bundle.forest.featureImportances.toArray()]


def feature_importance(spark: SparkSession, data_dir: str, settings: M.ForestSettings | None = None) -> DataFrame:
    """The 13 encoded features ranked by forest importance (sums to 1)."""
    names, values = importance_forest(spark, data_dir, settings)
    return rank_importances(spark, names, values)


def rank_importances(spark: SparkSession, names: list[str], values: list[float]) -> DataFrame:
    total = sum(values)
    norm = [v / total if total > 0 else 0.0 for v in values]
    ordered = sorted(zip(names, norm), key=lambda t: (-t[1], t[0]))
    rows = [(f, imp, r) for r, (f, imp) in enumerate(ordered, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def top_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most important features of the ranking."""
    return feature_importance(spark, data_dir).where(F.col("rank") <= k).select("rank", "feature", "importance")


# --- least squares and model comparison -------------------------------------


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of price on the one-hot features over all usable rows:
    one row per term with its coefficient and the training R-squared."""
    rows = enc.onehot_usable_rows(read_districts(spark, data_dir))
    levels = enc.one_hot_levels(rows)
    names = enc.onehot_feature_names(levels)
    feats = enc.onehot_feature_columns(levels)
    fit = fit_least_squares(rows, feats, names, F.col(S.LABEL))
    r2 = r_squared(rows, fit, feats, F.col(S.LABEL))
    out = [(0, "intercept", fit.intercept, r2)] + [
        (i, n, b, r2) for i, (n, b) in enumerate(zip(names, fit.coefficients), start=1)
    ]
    return spark.createDataFrame(out, "term_order int, term string, coefficient double, r2 double")


_COMPARE = T.StructType([T.StructField("model", T.StringType())] + list(_TRAIN_RESULT.fields))


def compare_models(spark: SparkSession, data_dir: str, settings: M.ForestSettings | None = None) -> DataFrame:
    """Least squares (split seed 1984) against a forest (split seed 42) on the
    one-hot features, each scored on its own hold-out fifth."""
    rows = enc.onehot_usable_rows(read_districts(spark, data_dir))
    levels = enc.one_hot_levels(rows)
    names = enc.onehot_feature_names(levels)
    cols = [f"f{i}" for i in range(len(names))]
    frame = rows.select(
        S.DISTRICT_KEY,
        *[c.alias(a) for c, a in zip(enc.onehot_feature_columns(levels), cols)],
        F.col(S.LABEL),
    )
    out = []

    ols_split = enc.train_test_split(frame, OLS_SEED, TEST_SHARE)
    ols_train = ols_split.where(~F.col("is_test"))
    ols_test = ols_split.where(F.col("is_test"))
    fcols = [F.col(c) for c in cols]
    fit = fit_least_squares(ols_train, fcols, names, F.col(S.LABEL))
    scored = ols_test.select(F.col(S.LABEL).alias("actual"), fit.prediction(fcols).alias("predicted"))
    out.append(("ols", ols_split, scored))

    rf_split = enc.train_test_split(frame, TRAIN_SEED, TEST_SHARE)
    rf_train = rf_split.where(~F.col("is_test")).drop("is_test")
    rf_test = rf_split.where(F.col("is_test")).drop("is_test")
    main = [cols[names.index(name)] for name in M.MAIN_FEATURES if name in names]
    model = M.fit_forest(rf_train, cols, S.LABEL, settings, main_features=main)
    scored_rf = model.transform(rf_test).select(F.col(S.LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    out.append(("random_forest", rf_split, scored_rf))

    result = []
    for name, split, scored_df in out:
        m = evaluation.regression_metrics(scored_df).first()
        c = split.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if(F.col("is_test")).alias("te")).first()
        result.append((name, c["tr"], c["te"], m["mae"], m["mse"], m["rmse"], m["r2"]))
    return spark.createDataFrame(result, _COMPARE)


# --- scoring with the saved bundle ------------------------------------------


def batch_predict(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """A predicted price for every clean district, beside the actual one."""
    bundle = served_bundle(spark, data_dir, bundle_path)
    return M.predict_clean(bundle, _clean(spark, data_dir)).select(
        S.DISTRICT_KEY, F.col(S.LABEL).alias("actual"), "predicted"
    )


def preview_predictions(spark: SparkSession, data_dir: str, bundle_path: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` training districts with the smallest keys, actual beside predicted."""
    bundle = served_bundle(spark, data_dir, bundle_path)
    clean = enc.train_test_split(_clean(spark, data_dir), TRAIN_SEED, TEST_SHARE)
    train = clean.where(~F.col("is_test")).drop("is_test")
    first = train.orderBy(S.DISTRICT_KEY, *S.SOURCE_COLUMNS).limit(n)
    scored = M.predict_clean(bundle, first).select(S.DISTRICT_KEY, F.col(S.LABEL).alias("actual"), "predicted")
    return evaluation.preview_predictions(scored, n)


_REPORT = T.StructType(
    [
        T.StructField("model_type", T.StringType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("accuracy_pct", T.DoubleType()),
        T.StructField("pred_min", T.DoubleType()),
        T.StructField("pred_max", T.DoubleType()),
        T.StructField("pred_mean", T.DoubleType()),
        T.StructField("residual_mean", T.DoubleType()),
        T.StructField("residual_std", T.DoubleType()),
    ]
)


def model_performance(bundle: M.PriceModelBundle, clean: DataFrame) -> DataFrame:
    """Score every clean row (training rows included) and report error,
    accuracy, prediction range and residuals with the model's facts, from one
    aggregation."""
    scored = M.predict_clean(bundle, clean).select(F.col(S.LABEL).alias("actual"), "predicted")
    y, p = F.col("actual"), F.col("predicted")
    e = y - p
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(y).alias("vy"),
        F.avg(y).alias("my"),
        F.min(p).alias("pmin"),
        F.max(p).alias("pmax"),
        F.avg(p).alias("pmean"),
        F.avg(e).alias("rmean"),
        F.stddev_samp(e).alias("rstd"),
    ).first()
    mse = row["mse"]
    r2 = None if not row["vy"] else 1.0 - mse / row["vy"]
    acc = 100.0 * (1.0 - row["mae"] / row["my"]) if row["my"] and row["my"] > 0 else 0.0
    spark = clean.sparkSession
    return spark.createDataFrame(
        [
            (
                bundle.kind,
                int(getattr(bundle.forest, "getNumTrees", 0)),
                len(bundle.feature_names),
                row["n"],
                row["mae"],
                mse,
                None if mse is None else mse**0.5,
                r2,
                acc,
                row["pmin"],
                row["pmax"],
                row["pmean"],
                row["rmean"],
                row["rstd"] if row["n"] >= 2 else None,
            )
        ],
        _REPORT,
    )


def model_report(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """In-sample performance of the saved model over every clean district;
    fails if there is no bundle at ``bundle_path``."""
    return model_performance(M.load_bundle(spark, bundle_path), _clean(spark, data_dir))


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model, save it to a new folder and report on what was saved."""
    path = fresh_location(spark, "bundles")
    train_price_model(spark, data_dir, path)
    return model_report(spark, data_dir, path)


def model_save_load(spark: SparkSession, data_dir: str, settings: M.ForestSettings | None = None) -> DataFrame:
    """Fit the bundle, save it to a fresh folder, load it back and score every
    clean row with both: district_id, predicted_before, predicted_after."""
    clean = _clean(spark, data_dir)
    bundle, _ = fit_price_model(clean, settings)
    path = fresh_location(spark, "bundles")
    M.save_bundle(bundle, path)
    loaded = M.load_bundle(spark, path)
    if (loaded.feature_names, loaded.encoding.prior) != (bundle.feature_names, bundle.encoding.prior):
        raise AssertionError("reloaded bundle changed the feature order or the encoding")
    before = M.predict_clean(bundle, clean, "predicted_before")
    restored = before.withColumn(S.CATEGORY, F.col("_category_text")).drop("_category_text")
    after = M.predict_clean(loaded, restored, "predicted_after")
    return after.select(S.DISTRICT_KEY, "predicted_before", "predicted_after")
