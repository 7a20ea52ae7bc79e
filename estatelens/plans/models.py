"""The price model bundle: a fitted MLlib pipeline, the ordered feature
names, the category encoding and the income log mode, saved and loaded as one
folder so that training and scoring can never disagree about features.

Layout of a bundle folder:

* ``model/``    -- ``PipelineModel`` (VectorAssembler + regression model, normally a forest)
* ``encoding/`` -- Parquet table: category, n_rows, category_mean, weight, encoded, prior
* ``meta/``     -- one JSON row: feature names, income log mode, prior, label range
                   and forest settings; written last, so its presence marks a
                   complete bundle.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.operators.encoding import TargetEncoding, target_encode_apply
from estatelens.session import shuffle_partitions, path_exists


#: Rows per task of a fit, and tasks that even a small table may take.
ROWS_PER_TASK, FEW_TASKS = 500_000, 12

#: Features that trees split on most, an amount first.
MAIN_FEATURES = ["median_income", S.CATEGORY, "longitude", "latitude"]


@dataclass
class ForestSettings:
    """Forest hyper-parameters.  The trees are grown on all features (as the
    served model does); depth is bounded because MLlib caps it at 30 and the
    cost grows with it."""

    num_trees: int = 100
    seed: int = 42
    max_depth: int = 8
    max_bins: int = 32
    min_instances_per_node: int = 1
    feature_subset: str = "all"
    max_memory_mb: int = 1024

    def estimator(self, features_col: str = "features", label_col: str = "label") -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=features_col,
            labelCol=label_col,
            predictionCol="prediction",
            numTrees=self.num_trees,
            seed=self.seed,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_instances_per_node,
            featureSubsetStrategy=self.feature_subset,
            subsamplingRate=1.0,
            bootstrap=True,
            maxMemoryInMB=self.max_memory_mb,
            # Kept ids take a number per row and tree, written anew at each level once memory is full.
            cacheNodeIds=False,
        )


@dataclass
class PriceModelBundle:
    model: PipelineModel
    feature_names: list[str]
    encoding: TargetEncoding
    income_log: str = "ln1p"
    label_min: float | None = None
    label_max: float | None = None
    settings: dict = field(default_factory=dict)
    #: When the bundle was saved (UTC); None for one that never was.
    saved_at: str | None = None

    @property
    def forest(self):
        return self.model.stages[-1]

    @property
    def kind(self) -> str:
        """What kind of regressor the bundle holds."""
        return self.settings.get("kind", "random_forest")


def deterministic_layout(df: DataFrame, key: str, order: list[str | Column], n_parts: int | None = None) -> DataFrame:
    """Hash-partition by key and sort within partitions, so a seeded fit sees
    the same rows in the same order whatever the input's partitioning."""
    n_parts = n_parts or shuffle_partitions(df.sparkSession)
    return df.repartition(n_parts, key).sortWithinPartitions(*order)


def alike_first(main_features: list[str]) -> list[Column]:
    """Sort order that brings rows together which reach the same nodes of a tree.

    Their statistics then stay in the processor's cache.  The first feature counts in
    bands, so that the others matter too.
    """
    return [F.floor(8 * F.log1p(c)) if i == 0 else F.col(c) for i, c in enumerate(main_features)]


def fitting_tasks(rows: DataFrame) -> int:
    """Number of tasks that fit a model on ``rows``.

    For each node of its trees, every task sends statistics whose size doesn't depend on
    its rows.  So the tasks follow the rows, and not the partitions that the
    session's other shuffles need.
    """
    return min(shuffle_partitions(rows.sparkSession), max(FEW_TASKS, -(-rows.count() // ROWS_PER_TASK)))


def encoded_frame(clean: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """Clean rows with the category column replaced by its encoded value."""
    enc = target_encode_apply(clean, encoding, output="_encoded").drop("is_seen")
    return enc.withColumn("_category_text", F.col(S.CATEGORY)).withColumn(S.CATEGORY, F.col("_encoded")).drop("_encoded")


def fit_forest(
    rows: DataFrame,
    feature_names: list[str],
    label: str = S.LABEL,
    settings: ForestSettings | None = None,
    key: str = S.DISTRICT_KEY,
    main_features: list[str] = MAIN_FEATURES,
) -> PipelineModel:
    """Fit VectorAssembler + forest on ``rows`` (one column per feature)."""
    return fit_regressor(rows, feature_names, (settings or ForestSettings()).estimator("features", label), key, main_features)


def fit_regressor(
    rows: DataFrame, feature_names: list[str], regressor: Estimator, key: str = S.DISTRICT_KEY, main_features: list[str] = MAIN_FEATURES
) -> PipelineModel:
    """Fit VectorAssembler + ``regressor`` on ``rows`` (one column per feature).

    ``main_features`` are those that trees split on most; they only affect the speed and
    which rows a forest's random samples hold.
    """
    label = regressor.getLabelCol()
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features", handleInvalid="error")
    order = [*alike_first([c for c in main_features if c in feature_names]), key, *feature_names, label]
    laid_out = deterministic_layout(rows.select(key, *feature_names, label), key, order, fitting_tasks(rows))
    laid_out = laid_out.persist()
    try:
        return Pipeline(stages=[assembler, regressor]).fit(laid_out)
    finally:
        laid_out.unpersist()


def train_bundle(
    train_clean: DataFrame,
    encoding: TargetEncoding,
    settings: ForestSettings | None = None,
    income_log: str = "ln1p",
) -> PriceModelBundle:
    """Fit the forest on clean training rows with the given encoding."""
    settings = settings or ForestSettings()
    frame = encoded_frame(train_clean, encoding)
    model = fit_forest(frame, S.ENCODED_FEATURES, S.LABEL, settings)
    lo, hi = train_clean.agg(F.min(S.LABEL), F.max(S.LABEL)).first()
    return PriceModelBundle(
        model=model,
        feature_names=list(S.ENCODED_FEATURES),
        encoding=encoding,
        income_log=income_log,
        label_min=lo,
        label_max=hi,
        settings=settings.__dict__.copy(),
    )


def predict(bundle: PriceModelBundle, features: DataFrame, output: str = "predicted") -> DataFrame:
    """Score rows that carry the bundle's feature columns (category already
    encoded).  Adds ``output``."""
    scored = bundle.model.transform(features)
    return scored.withColumnRenamed("prediction", output).drop("features")


def predict_clean(bundle: PriceModelBundle, clean: DataFrame, output: str = "predicted") -> DataFrame:
    """Encode the category of clean rows with the bundle's encoding and score them."""
    return predict(bundle, encoded_frame(clean, bundle.encoding), output)


def save_bundle(bundle: PriceModelBundle, path: str) -> str:
    """Write model, encoding table and metadata under ``path``, which must not
    hold a bundle yet (nothing is ever overwritten)."""
    spark = bundle.encoding.table.sparkSession
    bundle.model.write().save(f"{path}/model")
    bundle.encoding.table.coalesce(1).write.mode("errorifexists").parquet(f"{path}/encoding")
    meta = {
        "feature_names": bundle.feature_names,
        "income_log": bundle.income_log,
        "prior": bundle.encoding.prior,
        "category_column": bundle.encoding.column,
        "n_categories": bundle.encoding.n_categories,
        "label_min": bundle.label_min,
        "label_max": bundle.label_max,
        "settings": bundle.settings,
        "saved_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "saved_id": uuid.uuid4().hex,
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")
    return path


def bundle_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/meta/_SUCCESS")


_LOADED: dict[tuple[str, str], PriceModelBundle] = {}


def load_bundle(spark: SparkSession, path: str) -> PriceModelBundle:
    """Load a bundle written by :func:`save_bundle`; raises when it is missing.

    Loaded bundles are kept per process, keyed by folder and metadata, so a
    series of jobs on one model reads its trees once.
    """
    meta_text = spark.read.text(f"{path}/meta").first() if path_exists(spark, f"{path}/meta") else None
    if meta_text is None:
        raise FileNotFoundError(f"no price model bundle at {path}")
    key = (path, meta_text[0])
    if key in _LOADED and _LOADED[key].encoding.table.sparkSession is spark:
        return _LOADED[key]
    meta = json.loads(meta_text[0])
    model = PipelineModel.load(f"{path}/model")
    table = spark.read.parquet(f"{path}/encoding")
    encoding = TargetEncoding(table, meta["prior"], meta["n_categories"], meta["category_column"])
    bundle = PriceModelBundle(
        model=model,
        feature_names=meta["feature_names"],
        encoding=encoding,
        income_log=meta["income_log"],
        label_min=meta["label_min"],
        label_max=meta["label_max"],
        settings=meta["settings"],
        saved_at=meta.get("saved_at"),
    )
    _LOADED[key] = bundle
    return bundle
