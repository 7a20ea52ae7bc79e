"""Scoring jobs: validate typed requests, build the model input, score with
the saved bundle and append one record per request to the prediction log.

The log is a Parquet table partitioned by a hash bucket of the address, so a
user's history is read from one folder and no path is ever built from an
address.  Appends are idempotent: records whose request_id is already in the
log are left out, so rerunning a job (or re-running a failed one) adds no
record twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelens import schemas as S
from estatelens.functions.numeric import is_finite
from estatelens.functions.text import prediction_id
from estatelens.operators import encoding as enc
from estatelens.operators import requests as R
from estatelens.operators.history import user_bucket
from estatelens.plans import models as M
from estatelens.plans.training import served_bundle, train_price_model
from estatelens.session import fresh_location, path_exists, stored
from estatelens.operators import category_repair as repairs
from estatelens.operators.daily_profiles import daily_profiles, profile_periods
from estatelens.operators.drift import distribution_shift
from estatelens.operators.features import align_columns, clean_districts, log_income
from estatelens.operators.latest_before import latest_before
from estatelens.operators.neighbours import nearest_places
from estatelens.operators.ordering import number_within_groups
from estatelens.operators.plausibility import implausibility
from estatelens.sources.tables import read_districts, read_prediction_log, read_score_requests, read_table

QUARANTINE_COLUMNS = S.QUARANTINE.names

#: Tasks that share the records of one bucket, which may hold a very busy user.
TASKS_PER_BUCKET = 4


def unscorable_reasons() -> Column:
    """What makes an accepted request unscorable: fields that are a zero divisor
    or a non-positive income, in column order, then ratios too large for a double."""
    finite = {name: F.abs(F.col(above) / F.nullif(F.col(below), F.lit(0.0))) < float("inf") for name, (above, below) in R.RATIOS.items()}
    return F.array_compact(
        F.array(
            F.when(F.col("total_rooms") == 0, F.lit("total_rooms")),
            F.when(F.col("households") == 0, F.lit("households")),
            F.when(F.col("median_income") <= 0, F.lit("median_income")),
            *[F.when(~ok, F.lit(name)) for name, ok in finite.items()],
        )
    ).cast("array<string>")


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Requests that cannot be scored, with the fields that stopped them."""
    reasons = F.when(F.col("accepted"), unscorable_reasons()).otherwise(F.col("failed_fields"))
    return validated.withColumn("failed_fields", reasons).where(F.size("failed_fields") > 0).select(*QUARANTINE_COLUMNS)


def scored_records(validated: DataFrame, bundle: M.PriceModelBundle, income_log: str = "ln") -> DataFrame:
    """Prediction records for scorable requests with a signed-in user."""
    frame = R.request_feature_frame(validated.where(F.col("user_email").isNotNull()), bundle.encoding, income_log)
    # A model sees exactly the columns it was trained on; one that needs others can't score requests.
    frame = align_columns(frame, ["request_id", "user_email", "requested_at", "_category_text", *dict.fromkeys(S.NUMERIC_INPUTS + bundle.feature_names)])
    scored = M.predict(bundle, frame, "predicted_price")
    params = F.struct(*[F.col(c) for c in S.NUMERIC_INPUTS], F.col("_category_text").alias(S.CATEGORY))
    return scored.select(
        "request_id",
        "user_email",
        F.col("requested_at").alias("logged_at"),
        params.cast(S.INPUT_PARAMETERS).alias("input_parameters"),
        "predicted_price",
        prediction_id(F.col("user_email"), F.col("requested_at")).alias("prediction_id"),
    )


def rescored(log: DataFrame, bundle: M.PriceModelBundle, income_log: str = "ln") -> DataFrame:
    """Every record of a prediction log with its logged price, the bundle's price
    for the same inputs and the change.

    ``scorable`` is false for records without inputs, with a null or non-finite
    one, with zero households or rooms, or without a positive income; they have
    no new price.
    """
    given = {c: F.col("input_parameters")[c] for c in S.NUMERIC_INPUTS}
    usable = F.col("input_parameters")[S.CATEGORY].isNotNull() & (given["median_income"] > 0)
    for value in given.values():
        usable = usable & is_finite(value)
    for divisor in ("households", "total_rooms"):
        usable = usable & (given[divisor] != 0)
    rows = log.select(
        "prediction_id", "user_email", "logged_at", "request_id", F.coalesce(usable, F.lit(False)).alias("scorable"),
        F.col("predicted_price").alias("old_price"), "input_parameters",
    )
    # Unscorable records pass through the model with ones as inputs, so that no row is lost or joined back.
    rows = rows.select(
        "*", *[F.when(F.col("scorable"), v).otherwise(1.0).alias(c) for c, v in given.items()],
        F.col("input_parameters")[S.CATEGORY].alias("_category"),
    )
    rows = enc.target_encode_apply(rows, bundle.encoding, "_category", S.CATEGORY)
    rows = rows.withColumns({name: F.col(above) / F.col(below) for name, (above, below) in R.RATIOS.items()})
    rows = rows.withColumn(S.LOG_INCOME, log_income(F.col("median_income"), income_log))
    priced = M.predict(bundle, rows, "_price").withColumn("new_price", F.when(F.col("scorable"), F.col("_price")))
    return priced.select(
        "prediction_id", "user_email", "logged_at", "request_id", "scorable", "old_price", "new_price",
        (F.col("new_price") - F.col("old_price")).alias("change"),
    )


def _not_yet_in(rows: DataFrame, path: str, schema: StructType, time: str, span: tuple) -> DataFrame:
    """Rows whose request_id the table at ``path`` does not have; all if there is no table.

    A request's copies have one time, in column ``time``, so only what the table
    holds between the two ends of ``span`` is read.  A run without a row leaves a table
    without a file; its ``schema`` makes it readable all the same.
    """
    if not path_exists(rows.sparkSession, path):
        return rows
    known = rows.sparkSession.read.schema(schema).parquet(path).where(F.col("request_id").isNotNull())
    known = known.where(F.col(time).between(*[F.lit(t and t.isoformat()).cast("timestamp_ntz") for t in span]) | F.col(time).isNull())
    return rows.join(known.select("request_id"), "request_id", "left_anti")


def in_buckets(records: DataFrame) -> DataFrame:
    """Records with their user's bucket, each bucket dealt to few tasks.

    A task writes a file for each bucket that it has, so otherwise the number of files
    would be that of tasks times that of buckets.
    """
    out = records.withColumn("user_bucket", user_bucket(F.col("user_email")))
    return out.repartition("user_bucket", F.pmod("request_id", F.lit(TASKS_PER_BUCKET)))


def append_to_log(records: DataFrame, log_path: str, span: tuple) -> DataFrame:
    """Append records not yet in the log (by request_id); return what was appended.
    ``span`` holds the records' earliest and latest logged_at."""
    new = _not_yet_in(records, log_path, S.PREDICTION_RECORDS, "logged_at", span)
    in_buckets(new).write.mode("append").partitionBy("user_bucket").parquet(log_path)
    return new


def score_requests_to_log(
    requests: DataFrame,
    bundle: M.PriceModelBundle,
    log_path: str,
    quarantine_path: str,
    income_log: str = "ln",
) -> None:
    """Validate, quarantine, score and append, for a batch of requests."""
    validated = R.validate_requests(requests).persist()
    try:
        span = tuple(validated.agg(F.min("requested_at"), F.max("requested_at")).first())
        rejected = _not_yet_in(quarantine_rows(validated), quarantine_path, S.QUARANTINE, "requested_at", span)
        rejected.write.mode("append").parquet(quarantine_path)
        append_to_log(scored_records(validated, bundle, income_log), log_path, span)
    finally:
        validated.unpersist()


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The records of a prediction log, which may be empty."""
    return spark.read.schema(S.PREDICTION_RECORDS).parquet(log_path).select(*S.PREDICTION_RECORDS.names)


def score_and_log(
    spark: SparkSession,
    data_dir: str,
    bundle_path: str | None = None,
    log_path: str | None = None,
    quarantine_path: str | None = None,
    income_log: str = "ln",
) -> DataFrame:
    """Score the request table with the served bundle and log the records;
    return the log's records."""
    bundle = served_bundle(spark, data_dir, bundle_path)
    run = fresh_location(spark, "scoring")
    log_path = log_path or f"{run}/prediction_log"
    quarantine_path = quarantine_path or f"{run}/quarantine"
    score_requests_to_log(read_score_requests(spark, data_dir), bundle, log_path, quarantine_path, income_log)
    return read_log(spark, log_path)


def rescore_history(spark: SparkSession, data_dir: str, bundle_path: str) -> DataFrame:
    """Every logged prediction priced again with the saved model; fails if there
    is no bundle at ``bundle_path``.  The log stays as it is."""
    return rescored(read_prediction_log(spark, data_dir), M.load_bundle(spark, bundle_path))


def retrain_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model, save it to a new folder and price the history again with it."""
    path = fresh_location(spark, "bundles")
    train_price_model(spark, data_dir, path)
    return rescore_history(spark, data_dir, path)


# --- request jobs ----------------------------------------------------------


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the inputs of accepted requests have moved from the clean districts
    the model learned from, field by field."""
    districts = clean_districts(read_districts(spark, data_dir))
    accepted = R.validate_requests(read_score_requests(spark, data_dir)).where("accepted")
    return distribution_shift(districts, accepted, S.NUMERIC_INPUTS, [S.CATEGORY]).toDF(
        "field", "n_districts", "n_requests", "district_mean", "request_mean", "distance"
    )


def request_comparables(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` districts nearest to every accepted request, with distance and price."""
    districts = clean_districts(read_districts(spark, data_dir)).dropDuplicates([S.DISTRICT_KEY])
    accepted = R.validate_requests(read_score_requests(spark, data_dir)).where("accepted")
    found = nearest_places(accepted.select("request_id", "longitude", "latitude"), districts.select(S.DISTRICT_KEY, "longitude", "latitude", S.LABEL), k, S.DISTRICT_KEY)
    return found.select("request_id", "rank", S.DISTRICT_KEY, "distance_km", S.LABEL)


def request_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Parse and accept or reject every distinct request; rejected ones are
    written to the quarantine table."""
    # Validated once: the quarantine write and the returned frame share the rows.
    validated = stored(R.request_validation(read_score_requests(spark, data_dir)))
    path = quarantine_path or fresh_location(spark, "quarantine")
    R.rejected_requests(validated).select(*QUARANTINE_COLUMNS).write.mode("append").parquet(path)
    return validated


def request_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.request_reject_summary(read_score_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str, income_log: str = "ln") -> DataFrame:
    """The scorer's 13-feature input for every scorable request."""
    encoding = enc.target_encode_fit(clean_districts(read_districts(spark, data_dir)))
    return R.request_features(R.validate_requests(read_score_requests(spark, data_dir)), encoding, income_log)


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request's category with the encoding fitted on the districts."""
    encoding = enc.target_encode_fit(clean_districts(read_districts(spark, data_dir)))
    requests = R.distinct_requests(read_score_requests(spark, data_dir)).select("request_id", S.CATEGORY)
    return enc.target_encode_apply(requests, encoding).select("request_id", S.CATEGORY, "encoded", "is_seen")


def category_repair(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Every category typed in districts or requests, how often, and the known one that was meant."""
    districts = repairs.distinct_ids(read_districts(spark, data_dir), S.DISTRICT_KEY, S.CATEGORY, "n_districts")
    requests = repairs.distinct_ids(read_score_requests(spark, data_dir), "request_id", S.CATEGORY, "n_requests")
    typed = districts.join(requests, "typed", "full").na.fill(0, ["n_districts", "n_requests"])
    return repairs.repair(typed, max_edits=max_edits)


def previous_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with what its user was told last time: the latest earlier logged prediction."""
    log = read_prediction_log(spark, data_dir).where(F.col("logged_at").isNotNull() & is_finite(F.col("predicted_price")))
    # Of records at one time, the one with the largest request_id; nulls are smallest in a struct.
    told = log.groupBy("user_email", F.col("logged_at").alias("requested_at")).agg(F.max(F.struct("request_id", "predicted_price"))["predicted_price"].alias("price"))
    told = told.withColumn("previous", F.struct(F.col("requested_at").alias("at"), "price"))
    requests = R.distinct_requests(read_score_requests(spark, data_dir)).select("request_id", "user_email", "requested_at")
    found = latest_before(requests, told, "user_email", "requested_at", "previous")
    return found.select("request_id", "user_email", "requested_at", F.col("previous.at").alias("previous_at"), F.col("previous.price").alias("previous_price"))


def feed_profile(spark: SparkSession, data_dir: str, profiles_path: str | None = None) -> DataFrame:
    """Store a summary of each day and field of the request feed, and profile every month from these.

    Later runs can answer any other period from ``profiles_path`` without reading requests
    (:func:`estatelens.operators.daily_profiles.profile_periods`).
    """
    path = profiles_path or fresh_location(spark, "feed_profiles")
    daily_profiles(read_table(spark, data_dir, "request_feed")).write.parquet(path)
    months = profile_periods(spark.read.parquet(path), F.trunc("day", "month"))
    return months.select(F.col("period").alias("month"), "field", "n_values", "min_value", "max_value", "n_distinct", "q05", "q50", "q95")


def unusual_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests ranked by how badly their inputs, taken together, fit the clean districts."""
    districts = clean_districts(read_districts(spark, data_dir))
    accepted = R.validate_requests(read_score_requests(spark, data_dir)).where("accepted").select("request_id", *R.REQUEST_FIELDS)
    amounts = ["total_rooms", "total_bedrooms", "population", "households", "median_income"]
    scored = implausibility(accepted, districts, S.NUMERIC_INPUTS, amounts, S.CATEGORY).select("request_id", "score")
    # Stored first: ranking reads its rows twice, to sample them and to sort them.
    everyone = stored(scored).withColumn("_all", F.lit(0))
    ranked = number_within_groups(everyone, "_all", [F.desc("score"), F.col("request_id")], "rank", total=None)
    return ranked.select("request_id", "score", F.col("rank").cast("long").alias("rank"))
